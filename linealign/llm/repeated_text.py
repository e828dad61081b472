"""Removing passages that occur more than once anywhere in a corpus, by sorting suffixes.

A byte goes if some string of ``SPAN`` bytes that covers it also starts somewhere else. Only
suffixes that can have such a partner are ever sorted:

1. *Anchors.* In every window of ``SPAN`` bytes the shorter string with the least hash is its
   anchor. Equal windows have equal anchors at equal places, so windows are compared only with
   those that share their anchor. Neighbouring windows mostly have the same one; together they
   are a stretch, of about a hundred windows on average.
2. *Counting.* Stretches that occur more than once as a whole are settled by counting, which
   deals with copied documents and the inside of copied passages.
3. *Suffix sort.* Where an anchor has several different stretches, the edges of passages lie
   there. Their suffixes from the anchor on are sorted by mergesort. Two suffixes are compared
   by finding their common extension with a binary search over prefix hashes. The order of the
   suffixes that start one byte earlier follows from that byte and the order so far. In each
   order, equal windows are neighbours, and their bytes are compared.
"""

from __future__ import annotations

from functools import cmp_to_key, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.llm.batches import map_columns, map_groups, stored

SPAN = 400
GRAM = SPAN // 2
SORTED_TOGETHER = 4000  # stretches of one anchor; beyond it, each window is counted by itself
_BLOCK = 1 << 20  # windows of a text whose hashes are held at once
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(3).integers(0, 2**63, 256, np.uint64)
_LAST = np.uint64(2**64 - 1)
_PLACE = np.uint64(2**24 - 1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base and of its inverse, modulo 2**64."""
    steps = (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64)))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, step)]) for step in steps)


class PrefixHashes:
    """Polynomial hashes of all prefixes; any substring's hash follows from two of them."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = _powers(1 << int(len(data) + 1).bit_length())
        self.sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * self.powers[: len(data)])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def stretches(data: np.ndarray) -> dict[str, np.ndarray]:
    """The stretches of windows with a common anchor in a text given as bytes.

    ``start`` is a stretch's first window and ``windows`` their number, ``before`` how far the
    anchor lies behind the first window's start.
    """
    parts = []
    for first in range(0, len(data) - SPAN + 1, _BLOCK):
        block = data[first : first + _BLOCK + SPAN - 1]
        hashes, width = PrefixHashes(block), SPAN - GRAM + 1
        at = np.arange(len(block) - GRAM + 1)
        grams = hashes.of(at, at + GRAM)
        ranked = (grams & ~_PLACE) | at.astype(np.uint64)
        rows = np.r_[ranked, np.full(-len(ranked) % width, _LAST)].reshape(-1, width)
        so_far = np.minimum.accumulate(rows, axis=1).ravel()
        to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(to_come[: len(ranked) - width + 1], so_far[width - 1 : len(ranked)])
        start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        end = np.r_[start[1:], len(least)]
        anchor = (least[start] & _PLACE).astype(np.int64)
        before = anchor - start
        whole = hashes.of(start, end + SPAN - 1) ^ (before.astype(np.uint64) * np.uint64(_BASE))
        parts.append((grams[anchor].view(np.int64), whole.view(np.int64), start + first, end - start, before))
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    return dict(zip(("anchor", "stretch", "start", "windows", "before"), columns))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _list_stretches(keys: list, texts: list) -> dict[str, list]:
    found = [stretches(_bytes(text)) for text in texts]
    out = {name: np.concatenate([one[name] for one in found]) for name in found[0]}
    return {"row": np.repeat(np.array(keys, np.int64), [len(one["start"]) for one in found])} | out


def _cut_out(texts: list, stretches_of: list) -> dict[str, list]:
    """The bytes of the chosen stretches."""
    out: dict[str, list] = {name: [] for name in ("anchor", "stretch", "windows", "before", "data")}
    for text, chosen in zip(texts, stretches_of):
        data = (text or "").encode()
        for one in chosen:
            for name in ("anchor", "stretch", "windows", "before"):
                out[name].append(one[name])
            out["data"].append(data[one["start"] : one["start"] + one["windows"] + SPAN - 1])
    return out


def sort_suffixes(data: np.ndarray, sums: np.ndarray) -> list[int]:
    """The order of strings of equal length, the rows of ``data``, given their prefix hash sums.

    Python's sort is a mergesort. A comparison takes logarithmic time: a binary search over
    the prefix hashes finds how far two strings agree, and the next byte decides.
    """
    length, prefixes = data.shape[1], sums.tolist()

    def compare(i: int, j: int) -> int:
        first, second = prefixes[i], prefixes[j]
        same, most = 0, length
        while same < most:
            middle = (same + most + 1) // 2
            if (first[middle] - first[0] - second[middle] + second[0]) & (2**64 - 1):
                most = middle - 1
            else:
                same = middle
        return 0 if same == length else int(data[i, same]) - int(data[j, same])

    return sorted(range(len(data)), key=cmp_to_key(compare))


def repeated_windows(data: list[bytes], before: np.ndarray, windows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which windows of each stretch also occur in another of its group; a column per distance from the anchor.

    ``groups`` is in ascending order.
    """
    table = np.zeros((len(data), GRAM + SPAN), np.uint8)
    for row, one, left in zip(table, data, (GRAM - before).tolist()):
        row[left : left + len(one)] = np.frombuffer(one, np.uint8)
    powers, inverse = _powers(1024)
    sums = np.zeros((len(data), GRAM + SPAN + 1), np.uint64)
    np.cumsum(_VALUES[table] * powers[: GRAM + SPAN], axis=1, out=sums[:, 1:])
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    order = np.concatenate(
        [start + np.array(sort_suffixes(table[start:end, GRAM:], sums[start:end, GRAM:])) for start, end in zip(starts, np.r_[starts[1:], len(data)])]
    )
    number = np.searchsorted(groups[starts], groups) << 8
    found = np.zeros((len(data), GRAM + 1), bool)
    for distance in range(int(before.max()) + 1):
        first = GRAM - distance
        if distance:
            order = order[np.argsort(number[order] | table[order, first], kind="stable")]
        present = order[(distance <= before[order]) & (distance > before[order] - windows[order])]
        window = (sums[present, first + SPAN] - sums[present, first]) * inverse[first]
        pairs = np.flatnonzero((window[1:] == window[:-1]) & (number[present[1:]] == number[present[:-1]]))
        one, other = present[pairs], present[pairs + 1]
        equal = (table[one, first : first + SPAN] == table[other, first : first + SPAN]).all(axis=1)
        found[one[equal], distance] = found[other[equal], distance] = True
    return found


def _compare(table: pa.Table, starts: np.ndarray) -> dict[str, list]:
    """The runs of repeated windows in stretches that share an anchor."""
    out: dict[str, list] = {name: [] for name in ("anchor", "stretch", "skip", "n")}
    anchors, stretch, windows, before = (table[name].to_numpy() for name in ("anchor", "stretch", "windows", "before"))
    first = 0
    while first < len(starts) - 1:
        # As many anchors at a time as have SORTED_TOGETHER stretches, one at least.
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SORTED_TOGETHER, "right")) - 1)
        rows = np.arange(starts[first], starts[last])
        rows = rows[np.unique(np.stack([anchors[rows], stretch[rows]]), axis=1, return_index=True)[1]]
        data = table["data"].take(pa.array(rows)).to_pylist()
        found = repeated_windows(data, before[rows], windows[rows], anchors[rows])
        for i in np.flatnonzero(found.any(axis=1)):
            skips = before[rows[i]] - np.flatnonzero(found[i])[::-1]
            runs = np.flatnonzero(np.r_[True, np.diff(skips) > 1])
            out["anchor"] += [int(anchors[rows[i]])] * len(runs)
            out["stretch"] += [int(stretch[rows[i]])] * len(runs)
            out["skip"] += skips[runs].tolist()
            out["n"] += np.diff(np.r_[runs, len(skips)]).tolist()
        first = last
    return out


def _count_windows(edges: DataFrame) -> DataFrame:
    """The repeated windows of anchors with very many stretches, by counting each window."""
    single = edges.withColumn("skip", F.explode(F.expr("sequence(0L, windows - 1)"))).select(
        "anchor", "stretch", "skip", F.expr("sha2(substring(data, cast(skip + 1 as int), %d), 256)" % SPAN).alias("window")
    ).distinct()
    repeated = single.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return single.join(repeated, ["anchor", "window"]).select("anchor", "stretch", "skip", F.lit(1).cast("bigint").alias("n"))


def _remove(doc_ids: list, texts: list, repeated: list) -> dict[str, list]:
    out: dict[str, list] = {name: [] for name in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
    for doc_id, text, runs in zip(doc_ids, texts, repeated):
        data = (text or "").encode()
        spans: list[list[int]] = []
        for run in sorted(runs or [], key=lambda run: run["start"]):
            end = run["start"] + run["n"] + SPAN - 1
            if spans and run["start"] <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([run["start"], end])
        edges = [0, *(edge for span in spans for edge in span), len(data)]
        out["doc_id"].append(doc_id)
        out["n_bytes"].append(len(data))
        out["n_removed"].append(sum(end - start for start, end in spans))
        out["n_spans"].append(len(spans))
        out["kept"].append(b"".join(data[start:end] for start, end in zip(edges[::2], edges[1::2])))
    return out


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many of them repeat, in how many runs, and the bytes that stay (``kept``).

    Passages never cross documents. All places where a passage occurs lose it, the first one
    too. A null text counts as empty. ``kept`` may begin or end inside a character.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    schema = "row bigint, anchor bigint, stretch bigint, start bigint, windows bigint, before bigint"
    listed = stored(map_columns(texts, ["row", "text"], _list_stretches, schema), "stretches")
    place = F.struct("row", "start", "windows", "before")
    counted = listed.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    counted = stored(counted, "counted-stretches")

    edges = counted.groupBy("anchor").agg(F.count("*").alias("together")).where("together > 1")
    edges = counted.join(edges, "anchor").select("first.*", "anchor", "stretch", "together")
    chosen = edges.groupBy("row").agg(F.collect_list(F.struct("anchor", "stretch", "start", "windows", "before")).alias("chosen"))
    schema = "anchor bigint, stretch bigint, windows bigint, before bigint, data binary"
    cut = map_columns(texts.join(chosen, "row"), ["text", "chosen"], _cut_out, schema)
    crowded = edges.where(F.col("together") > SORTED_TOGETHER).select("anchor").distinct()
    cut = stored(cut, "passage-edges")
    runs = map_groups(cut.join(crowded, "anchor", "left_anti"), "anchor", _compare, "anchor bigint, stretch bigint, skip bigint, n bigint")
    runs = runs.unionByName(_count_windows(cut.join(crowded, "anchor", "left_semi")))

    whole = counted.where("copies > 1").select("anchor", "stretch", F.lit(0).cast("bigint").alias("skip"), F.col("first.windows").alias("n"))
    single = counted.where("copies = 1").select("anchor", "stretch")
    repeated = whole.unionByName(runs.join(single, ["anchor", "stretch"], "left_semi"))
    found = listed.join(repeated, ["anchor", "stretch"]).select("row", F.struct((F.col("start") + F.col("skip")).alias("start"), "n").alias("run"))
    found = found.groupBy("row").agg(F.collect_list("run").alias("repeated"))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return map_columns(texts.join(found, "row", "left"), ["doc_id", "text", "repeated"], _remove, schema)
