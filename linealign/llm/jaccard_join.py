"""Near-duplicate documents: a similarity join on word n-grams.

Two documents are linked when the Jaccard similarity of their sets of n-grams reaches a
threshold. The join has three steps:

1. *Neighbourhoods.* Documents that may be similar enough are brought together by min-hash
   keys. A pair at the threshold shares none of its keys with a chance of about one in a
   hundred million. Equal sets count once.
2. *Tiles.* Neighbourhoods are cut into tiles of bounded size. In a tile, sorted by set size,
   only documents of a common size band are compared. Their hashed bitmaps hold the parity of
   the number of n-grams per bit, so the bits in which two of them differ bound the sets'
   overlap from above.
3. *Intersection.* What passes is decided by intersecting the sorted sets exactly.

Documents that a tile has already joined through others are not compared again, so a group of
thousands of near copies yields a link for each, not one for each pair. A neighbourhood of
several tiles is first joined through a common one; whatever is left over is then compared
with all its tiles.
"""

from __future__ import annotations

import math
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from linealign.llm.batches import map_columns, map_groups, stored
from linealign.llm.components import connected_components

TILE_DOCUMENTS = 512
TILE_SHINGLES = 2_000_000
_HASHES = 256
_MISSED = 1e-9
_SEED = np.random.default_rng(11)
_FLIPS = _SEED.integers(0, 2**32, (_HASHES, 1), np.uint32)
_FACTORS = _SEED.integers(0, 2**31, (_HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_WORD_FACTORS = _SEED.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """Hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text.

    Words are separated by white space of ASCII; A to Z are lower-cased. A text of fewer words
    has its whole sequence as its only n-gram, and one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += hashes[i : len(words) - n + 1 + i] * _WORD_FACTORS[i]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(total ^ (total >> np.uint64(29)))


def key_plan(percent: int) -> np.ndarray:
    """Which of the min-hashes form each key, so that a pair at the threshold shares one almost surely."""
    similarity = percent / 100
    rows = max(1, int(math.log(0.3) / math.log(similarity))) if similarity < 1 else 16
    keys = math.ceil(math.log(_MISSED) / math.log(1 - min(similarity, 0.99) ** rows))
    draw = np.random.default_rng(5)
    return np.stack([draw.choice(_HASHES, rows, replace=False) for _ in range(keys)])


def join_keys(found: np.ndarray, plan: np.ndarray) -> np.ndarray:
    """The keys of a set of n-grams: each combines several min-hashes."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 4096):
        least = np.minimum(least, ((short[i : i + 4096] ^ _FLIPS) * _FACTORS).min(axis=1))
    mixed = (least[plan].astype(np.uint64) + np.uint64(1)) * _WORD_FACTORS[: plan.shape[1]]
    keys = mixed.sum(axis=1, dtype=np.uint64) + np.arange(len(plan), dtype=np.uint64)
    return (keys * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _sketches(docs: DataFrame, n: int, percent: int) -> DataFrame:
    plan = key_plan(percent)

    def sketch(doc_ids: list, texts: list) -> dict[str, list]:
        sets = [shingles(text, n) for text in texts]
        return {
            "doc_id": doc_ids,
            "n_shingles": [len(s) for s in sets],
            "set_id": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "keys": [join_keys(s, plan) if len(s) else [] for s in sets],
        }

    schema = "doc_id bigint, n_shingles bigint, set_id binary, keys array<bigint>"
    return map_columns(docs, ["doc_id", "text"], sketch, schema)


def _parities(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One bitmap per set: whether an odd number of its n-grams falls on each bit."""
    lengths = [len(s) for s in sets]
    place = (np.concatenate(sets) % np.uint64(bits)).astype(np.int64) + np.repeat(np.arange(len(sets)) * bits, lengths)
    odd = np.bincount(place, minlength=len(sets) * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(sets), bits), axis=1).view(np.uint64)


def tile_links(ids: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of a tile which belong together; ``groups`` are known already."""
    order = np.array(sorted(range(len(sets)), key=lambda i: len(sets[i])))
    ids, sets, groups = ids[order], [sets[i] for i in order], np.unique(groups[order], return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    bitmaps = _parities(sets, 64 * max(1, -(-2 * int(sizes[-1]) // 64)))
    links = []
    for i in range(len(sets) - 1):
        band = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        others = i + 1 + np.flatnonzero(groups[i + 1 : band] != groups[i])
        if not len(others):
            continue
        both = sizes[i] + sizes[others]
        most = (both - np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)) // 2
        for j in others[(100 + percent) * most >= percent * both]:
            if groups[i] == groups[j]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            shared = int((sets[j][np.minimum(at, len(sets[j]) - 1)] == sets[i]).sum())
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def _links(table: pa.Table, starts: np.ndarray, percent: int) -> dict[str, list]:
    ids, groups = table["doc_id"].to_numpy(), table["known"].to_numpy()
    data = table["shingles"].to_pylist()
    found = []
    for start, end in zip(starts[:-1], starts[1:]):
        sets = [np.frombuffer(one, np.uint64) for one in data[start:end]]
        found += tile_links(ids[start:end], sets, groups[start:end], percent)
    return {"a": [a for a, _ in found], "b": [b for _, b in found]}


def _across_tiles(members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links that neighbourhoods of several tiles still lack.

    In each of them most documents are one group by now. The others are dealt into chunks, and
    each chunk meets every tile.
    """
    wide = members.where("tiles > 1").join(
        connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "group"}), "doc_id", "left"
    ).withColumn("known", F.coalesce("group", "doc_id")).drop("group")
    sizes = wide.groupBy("cluster", "known").agg(F.count("*").alias("n"))
    main = sizes.groupBy("cluster").agg(F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("n"))
    rest = main.select("cluster", F.col("main.known").alias("main"), (F.col("n") - F.col("main.n")).alias("left"))
    rest = rest.where("left > 0").withColumn("chunks", F.ceil(F.col("left") / TILE_DOCUMENTS))
    wide = wide.join(rest, "cluster")
    single = wide.withColumn("chunk", F.explode(F.expr("sequence(0L, chunks - 1)")))
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
    single = single.where((F.col("known") == F.col("main")) | (chunk != F.col("chunk")))
    spread = wide.where("known <> main").withColumns({"chunk": chunk, "tile": F.explode(F.expr("sequence(0L, tiles - 1)"))})
    columns = ["doc_id", "known", "shingles", F.xxhash64("cluster", "tile", "chunk").alias("key")]
    tiles = single.select(columns).unionByName(spread.select(columns))
    return map_groups(tiles, "key", partial(_links, percent=percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: the size of its set, and the smallest ``doc_id`` that links lead to.

    Documents are linked when their sets' intersection is at least ``percent`` hundredths of
    the union. Texts that are null or have no words are linked with nothing, nor are rows whose
    ``doc_id`` is null. Rows that repeat a ``doc_id`` count as one document if their texts are
    equal; otherwise everything linked with any of them belongs together.
    """
    sketches = stored(_sketches(docs, n, percent), "sketches")
    usable = sketches.where("set_id is not null and doc_id is not null")
    distinct = usable.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first"))
    distinct = stored(distinct.select("set_id", "first.*"), "distinct-sets")
    keyed = distinct.select("doc_id", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    candidates = keyed.join(leaders, "key").where("doc_id > a").select("a", F.col("doc_id").alias("b"))
    clusters = connected_components(candidates).withColumnsRenamed({"node": "doc_id", "component": "cluster"})

    members = distinct.select("doc_id", "set_id", "n_shingles").join(clusters, "doc_id")
    tiles = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / TILE_DOCUMENTS, F.sum("n_shingles") / TILE_SHINGLES)).alias("tiles")
    )
    members = members.join(tiles, "cluster").withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")))

    def sets(doc_ids: list, texts: list, clusters: list, tiles: list, tile: list) -> dict[str, list]:
        found = [shingles(text, n).tobytes() for text in texts]
        return {"doc_id": doc_ids, "cluster": clusters, "tiles": tiles, "tile": tile, "shingles": found}

    names = ["doc_id", "text", "cluster", "tiles", "tile"]
    texts = docs.select("doc_id", "text").join(members.drop("set_id", "n_shingles"), "doc_id")
    schema = "doc_id bigint, cluster bigint, tiles bigint, tile bigint, shingles binary"
    members = stored(map_columns(texts, names, sets, schema).where("length(shingles) > 0"), "shingles")

    pivots = members.where("tiles > 1 and tile = 0").withColumn("tile", F.explode(F.expr("sequence(1L, tiles - 1)")))
    first = members.unionByName(pivots).select(
        "doc_id", F.col("doc_id").alias("known"), "shingles", F.xxhash64("cluster", "tile").alias("key")
    )
    links = stored(map_groups(first, "key", partial(_links, percent=percent), "a bigint, b bigint"), "links")
    links = links.unionByName(_across_tiles(members, links, percent))

    same = usable.select("doc_id", "n_shingles", "set_id").join(
        distinct.select("set_id", F.col("doc_id").alias("node")), "set_id"
    )
    linked = same.join(connected_components(links), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    alone = sketches.where("set_id is null or doc_id is null")
    return linked.unionByName(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked group, the one with the smallest ``doc_id``, with all columns."""
    found = near_duplicates(docs, n, percent)
    dropped = found.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
