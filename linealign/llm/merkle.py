"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

The documents of each source form a tree, and the roots of the sources form the tree above
them. A document's proof lists the digests beside its path to the root. Whoever trusts the
root can thus tell from one document and its proof whether the document is unchanged.

Leaves are dealt into blocks of neighbours. A block works out which nodes all its proofs need
together and cannot derive from each other (the multiproof), fetches each of them once, computes
the nodes that its leaves share, and writes out the single proofs without further reading.
Neighbours share most of their paths, so a block fetches a few nodes a level, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linealign.llm.batches import map_groups, stored
from linealign.operators.numbering import number_rows
from linealign.session import ship_by_value

ship_by_value(__name__)

ARITY = 3  # nodes that share a parent
_STEPS = 7  # levels computed at once from one group of ARITY ** _STEPS neighbours
_BLOCK = 5_000  # leaves whose proofs are made together
_TOP = -1  # number of the tree over the sources
_FIELDS = ("doc_id", "source", "lang", "n_chars")

_NODES = "tree bigint, level int, pos bigint, digest string"
_PROOFS = "doc_id bigint, leaf string, subroot string, root string, proof array<string>, folded_root string"


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 over the fields, each with its length in bytes, so no two rows are written alike."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def parent_digest(children: Iterable[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def missing_nodes(leaves: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The nodes, as (level, position), that the proofs of ``leaves`` need together and cannot derive.

    ``leaves`` are positions in a tree of ``size`` leaves.
    """
    missing, level, known = [], 0, np.unique(leaves)
    while size > 1:
        parents = np.unique(known // ARITY)
        needed = (parents[:, None] * ARITY + np.arange(ARITY)).ravel()
        missing += [(level, int(pos)) for pos in np.setdiff1d(needed[needed < size], known, assume_unique=True)]
        known, size, level = parents, -(-size // ARITY), level + 1
    return missing


class _Tree:
    """The part of a tree that is known from some leaves and the nodes fetched for them."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int):
        self.levels, self.widths, known = [], [size], dict(leaves)
        while True:
            known |= {pos: digest for (level, pos), digest in fetched.items() if level == len(self.levels)}
            self.levels.append(known)
            if size <= 1:
                break
            # fetched nodes stand beside known ones, so every group here is complete
            known = {
                group: parent_digest(known[p] for p in range(group * ARITY, min(size, group * ARITY + ARITY)))
                for group in {pos // ARITY for pos in known}
            }
            size = -(-size // ARITY)
            self.widths.append(size)
        self.root = self.levels[-1][0]
        self._above: dict[tuple[int, int], list[tuple[list[str], list[str]]]] = {}

    def path(self, pos: int, level: int = 0) -> list[tuple[list[str], list[str]]]:
        """The siblings left and right of the path from a node up to the root, level by level."""
        if level == len(self.levels) - 1:
            return []
        found = self._above.get((level, pos))
        if found is None:
            first = pos - pos % ARITY
            nodes = self.levels[level]
            left = [nodes[p] for p in range(first, pos)]
            right = [nodes[p] for p in range(pos + 1, min(first + ARITY, self.widths[level]))]
            found = [(left, right), *self.path(pos // ARITY, level + 1)]
            if level:  # leaves are asked for once, the nodes above them by all leaves below
                self._above[level, pos] = found
        return found


def fold(digest: str, path: Iterable[tuple[list[str], list[str]]]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    return reduce(lambda node, sides: parent_digest([*sides[0], node, *sides[1]]), path, digest)


def _grow(nodes: DataFrame, level: int) -> DataFrame:
    """The next ``_STEPS`` levels over all nodes of one level; ``width`` is their number in the tree."""

    def climb(table: pa.Table, starts: np.ndarray) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in ("tree", "level", "pos", "digest", "width")}
        trees, widths, positions = (table[name].to_numpy() for name in ("tree", "width", "pos"))
        digests = table["digest"].to_pylist()
        for start, end in zip(starts[:-1], starts[1:]):
            order = start + np.argsort(positions[start:end])
            now, first, width = [digests[i] for i in order], int(positions[order[0]]), int(widths[start])
            for step in range(1, _STEPS + 1):
                if width <= 1:
                    break
                now = [parent_digest(now[i:i + ARITY]) for i in range(0, len(now), ARITY)]
                first, width = first // ARITY, -(-width // ARITY)
                out["tree"] += [int(trees[start])] * len(now)
                out["level"] += [level + step] * len(now)
                out["pos"] += range(first, first + len(now))
                out["digest"] += now
                out["width"] += [width] * len(now)
        return out

    chunk = F.concat_ws(":", "tree", F.expr(f"pos div {ARITY ** _STEPS}"))
    return map_groups(nodes.select(chunk.alias("chunk"), "tree", "pos", "digest", "width"), "chunk", climb, _NODES + ", width bigint")


def _interior(leaves: DataFrame, largest: int) -> DataFrame:
    """All nodes above the leaves ``tree, pos, digest, width`` of trees with at most ``largest`` leaves."""
    parts, now, level = [], leaves.where("width > 1"), 0
    while largest > 1:
        grown = stored(_grow(now, level), "merkle-nodes")
        parts.append(grown)
        level, largest = level + _STEPS, -(-largest // ARITY ** _STEPS)
        now = grown.where((F.col("level") == level) & (F.col("width") > 1))
    none = leaves.select("tree", F.lit(0).alias("level"), "pos", "digest", "width").where("false")
    return reduce(DataFrame.unionByName, parts, none)


def _wanted(table: pa.Table, starts: np.ndarray) -> dict[str, list]:
    """The nodes that each block of leaves has to fetch."""
    out: dict[str, list] = {name: [] for name in ("block", "tree", "level", "pos")}
    blocks, trees, positions, sizes, n_trees = (table[c].to_numpy() for c in ("block", "tree", "pos", "width", "n_trees"))
    for start, end in zip(starts[:-1], starts[1:]):
        here = trees[start:end]
        wanted = [(_TOP, *node) for node in missing_nodes(here, int(n_trees[start]))]
        for tree in np.unique(here):
            rows = start + np.flatnonzero(here == tree)
            wanted += [(int(tree), *node) for node in missing_nodes(positions[rows], int(sizes[rows[0]]))]
        for tree, level, pos in wanted:
            for name, value in zip(out, (int(blocks[start]), tree, level, pos)):
                out[name].append(value)
    return out


def _expand(table: pa.Table, starts: np.ndarray) -> dict[str, list]:
    """The single proofs of all leaves of a block, from its leaves and the nodes fetched for it."""
    out: dict[str, list] = {name: [] for name in ("doc_id", "leaf", "subroot", "root", "proof", "folded_root")}
    for start, end in zip(starts[:-1], starts[1:]):
        leaves: dict[int, list[dict]] = {}
        fetched: dict[int, dict[tuple[int, int], str]] = {}
        for row in table.slice(start, end - start).to_pylist():
            if row["level"] is None:
                leaves.setdefault(row["tree"], []).append(row)
            else:
                fetched.setdefault(row["tree"], {})[row["level"], row["pos"]] = row["digest"]
        trees = {
            tree: _Tree({row["pos"]: row["digest"] for row in rows}, fetched.get(tree, {}), rows[0]["width"])
            for tree, rows in leaves.items()
        }
        n_trees = next(iter(leaves.values()))[0]["n_trees"]
        top = _Tree({tree: part.root for tree, part in trees.items()}, fetched.get(_TOP, {}), n_trees)
        for tree, rows in leaves.items():
            above = top.path(tree)
            for row in rows:
                path = trees[tree].path(row["pos"]) + above
                values = (row["doc_id"], row["digest"], trees[tree].root, top.root,
                          [digest for sides in path for side in sides for digest in side], fold(row["received"], path))
                for name, value in zip(out, values):
                    out[name].append(value)
    return out


def document_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """The leaf, roots and proof of every document, and whether its text as received still fits them.

    ``docs`` holds the documents of the manifest (``doc_id``, ``source``, ``lang``, ``n_chars``,
    ``text``); the column ``received`` holds each text as it is found in the copy to be checked.
    ``folded_root`` is what follows from that text and the original siblings, and ``verified``
    whether it is the root. Nulls are fields of their own kind, unlike empty texts. Within a
    source, leaves ascend by ``doc_id``, null first; rows that share one are ordered by their
    digests, so repeated rows have leaves of their own. An empty table has no proofs.
    """
    fields = [F.col(name) for name in _FIELDS]
    # stored first, as sorting by range reads its input twice
    rows = stored(docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"),  # joins lose nulls
        leaf_digest([*fields, F.col("text")]).alias("digest"),
        leaf_digest([*fields, F.col(received)]).alias("received"),
    ), "merkle-digests")
    rows = stored(number_rows(rows, [], [F.col("name"), F.col("doc_id").asc_nulls_first(), F.col("digest")]), "merkle-rows")
    sources = rows.groupBy("name").agg(F.min("n").alias("first"), F.count("*").alias("width"))
    sources = stored(number_rows(sources, [], [F.col("name")], "tree"), "merkle-sources")
    n_trees, largest = sources.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    leaves = stored(rows.join(sources, "name").select(
        F.expr(f"n div {_BLOCK}").alias("block"), (F.col("tree") - 1).alias("tree"), (F.col("n") - F.col("first")).alias("pos"),
        "digest", "width", F.lit(n_trees).cast("bigint").alias("n_trees"), "doc_id", "received",
    ), "merkle-leaves")

    level_0 = leaves.select("tree", F.lit(0).alias("level"), "pos", "digest", "width")
    nodes = level_0.unionByName(_interior(leaves, largest))
    # the last level of a tree is one node wide
    subroots = stored(nodes.where("width = 1").select(
        F.lit(_TOP).cast("bigint").alias("tree"), F.col("tree").alias("pos"), "digest", F.lit(n_trees).cast("bigint").alias("width")
    ), "merkle-subroots")
    nodes = nodes.unionByName(subroots.withColumn("level", F.lit(0))).unionByName(_interior(subroots, n_trees))

    wanted = map_groups(leaves.select("block", "tree", "pos", "width", "n_trees"), "block", _wanted, "block bigint, tree bigint, level int, pos bigint")
    fetched = wanted.join(nodes.drop("width"), ["tree", "level", "pos"])
    found = map_groups(leaves.unionByName(fetched, allowMissingColumns=True), "block", _expand, _PROOFS)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
