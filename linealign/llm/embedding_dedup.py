"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it when it points nearly that way. Two similar
vectors pass many of the same filters, two unrelated ones hardly ever share one. The
directions are products of two codebooks, one for each half of a randomly rotated space: with
``CODES`` entries each there are ``CODES`` squared directions, yet the ones that exceed a
vector's threshold are listed from two short sorted lists. The threshold is set for each
vector so that it passes the same number of filters, which keeps outliers from passing none.

Vectors are joined on their filters and every pair in a filter is verified by its cosine in
double precision. A pair counts in the first filter that it shares only, so links can be
counted without listing pairs. Of pairs right at the threshold about one in a thousand shares no
filter at 16 dimensions, and fewer at more; the more similar a pair, the surer it is found.
"""

from __future__ import annotations

from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.llm.batches import map_columns, map_groups, stored
from linealign.llm.components import connected_components

CODES = 4096
ROTATIONS = 6
FILTERS = 8  # that a vector passes in each rotation
TILE_VECTORS = 1024
_FOUND = "vec_id bigint, n_links bigint, linked bigint"


@lru_cache(maxsize=8)
def _codes(dimensions: int, rotation: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation of the space, cut in halves, times the codebook of each half."""
    draw = np.random.default_rng([dimensions, rotation])
    turn = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
    half = (dimensions + 1) // 2
    books = []
    for part in (turn[:, :half], turn[:, half:]):
        book = draw.standard_normal((part.shape[1], CODES))
        books.append((part @ (book / np.maximum(np.linalg.norm(book, axis=0), 1e-12))).astype(np.float32))
    return books[0], books[1]


def passed_filters(vectors: np.ndarray) -> np.ndarray:
    """The keys of the filters that each vector (a row of length 1) passes, in ascending order."""
    keys = []
    for rotation in range(ROTATIONS):
        best, scores = [], []
        for book in _codes(vectors.shape[1], rotation):
            score = vectors.astype(np.float32) @ book
            top = np.argpartition(-score, FILTERS, axis=1)[:, :FILTERS]
            best.append(top)
            scores.append(np.take_along_axis(score, top, axis=1))
        sums = (scores[0][:, :, None] + scores[1][:, None, :]).reshape(len(vectors), -1)
        chosen = np.argpartition(-sums, FILTERS, axis=1)[:, :FILTERS]
        first = np.take_along_axis(best[0], chosen // FILTERS, axis=1)
        second = np.take_along_axis(best[1], chosen % FILTERS, axis=1)
        keys.append((rotation * CODES + first) * CODES + second)
    return np.sort(np.concatenate(keys, axis=1), axis=1) + (vectors.shape[1] << 40)


def _directions(vectors: list) -> list[np.ndarray | None]:
    """The vectors in double precision with length 1; None where a component is missing or not finite, or all are 0."""
    out: list[np.ndarray | None] = []
    for vector in vectors:
        values = np.array(vector or [], float)  # a missing component becomes NaN
        length = np.linalg.norm(values / (np.abs(values).max(initial=0) or 1)) if len(values) else 0
        usable = bool(len(values)) and np.isfinite(values).all() and length > 0
        out.append(values / (np.abs(values).max() * length) if usable else None)
    return out


def _prepare(ids: list, vectors: list) -> dict[str, list]:
    directions = _directions(vectors)
    keys: list[list[int]] = [[] for _ in ids]
    for dimensions in {len(d) for d in directions if d is not None}:
        rows = [i for i, d in enumerate(directions) if d is not None and len(d) == dimensions]
        for i, passed in zip(rows, passed_filters(np.stack([directions[i] for i in rows])).tolist()):
            keys[i] = passed
    data = [None if d is None else d.tobytes() for d in directions]
    same = [d and blake2b(d, digest_size=16).digest() for d in data]
    return {"vec_id": ids, "same": same, "direction": data, "filters": keys}


def _verify(table: pa.Table, starts: np.ndarray, cosine: float) -> dict[str, list]:
    """Count and join the similar vectors of each tile."""
    ids, blocks, copies = (table[name].to_numpy() for name in ("vec_id", "block", "copies"))
    here = table["filter"].to_numpy()
    directions, filters = table["direction"].to_pylist(), table["filters"].to_pylist()
    out: dict[str, list] = {"vec_id": [], "n_links": [], "linked": []}
    for start, end in zip(starts[:-1], starts[1:]):
        vectors = np.stack([np.frombuffer(d) for d in directions[start:end]])
        similar = vectors @ vectors.T >= cosine
        np.fill_diagonal(similar, False)
        if not similar.any():
            continue
        block = blocks[start:end]
        if block[0] != block[-1] or (block != block[0]).any():  # pairs within a block have a tile of their own
            similar &= block[:, None] != block[None, :]
        passed = np.array(filters[start:end])
        earlier = np.unique(passed[passed < here[start]])
        if len(earlier):
            has = np.zeros((end - start, len(earlier)), np.float32)
            rows, columns = np.nonzero(passed < here[start])
            has[rows, np.searchsorted(earlier, passed[rows, columns])] = 1
            similar &= has @ has.T == 0
        label = np.arange(end - start)
        while True:
            least = np.minimum(label, np.where(similar, label[None, :], end - start).min(axis=1))
            if (least == label).all():
                break
            label = least
        found = np.flatnonzero(similar.any(axis=1))
        out["vec_id"] += ids[start:end][found].tolist()
        out["n_links"] += (similar[found] @ copies[start:end]).tolist()
        out["linked"] += ids[start:end][label[found]].tolist()
    return out


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per vector: how many others have at least this cosine with it, and the smallest id that links lead to.

    ``vectors`` has the columns ``vec_id`` and ``embedding``. Vectors that are null, zero, or
    hold null or non-finite components are linked with nothing, nor are vectors of different
    length. Equal vectors are compared once and count as often as they occur.
    """
    schema = "vec_id bigint, same binary, direction binary, filters array<bigint>"
    prepared = stored(map_columns(vectors, ["vec_id", "embedding"], _prepare, schema), "vectors")
    usable = prepared.where("same is not null and vec_id is not null")
    classes = usable.groupBy("same").agg(
        F.min(F.struct("vec_id", "direction", "filters")).alias("first"), F.count("*").alias("copies")
    )
    classes = stored(classes.select("same", "first.*", "copies"), "distinct-vectors")

    keyed = classes.select("vec_id", F.explode("filters").alias("filter"))
    shared = keyed.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select("filter", F.ceil(F.col("n") / TILE_VECTORS).alias("blocks"))
    joined = classes.select("vec_id", "direction", "filters", "copies", F.explode("filters").alias("filter"))
    joined = joined.join(shared, "filter").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    # A vector meets every block: tile (i, j) compares blocks i and j.
    tiles = joined.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn(
        "tile", F.xxhash64("filter", F.least("block", "other"), F.greatest("block", "other"))
    )
    found = stored(map_groups(tiles, "tile", partial(_verify, cosine=cosine), _FOUND), "similar")

    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    known = classes.select("same", "vec_id", "copies").join(links, "vec_id", "left")
    known = known.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "same",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    result = prepared.select("vec_id", "same").join(known, "same", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
