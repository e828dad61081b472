"""Packing tokenised documents into training sequences of fixed length.

Best-fit decreasing: documents longer than a sequence are first cut into full sequences;
what remains of them, and all shorter documents, go from the longest to the shortest into
the open sequence with the least room that still suffices. A segment tree over the possible
amounts of room finds it in a few steps.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.llm.batches import map_columns, stored
from linealign.llm.bpe import load_codec, load_vocabulary, vocabulary_path

PIECES_PER_SHARD = 50_000
_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
_PACKED = f"{_PIECES}, sequence_id bigint, offset bigint"
# How the text is split before merging: contractions, letters, numbers, other characters, white space.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class OpenSequences:
    """Sequences with room left, found by the least room that suffices.

    Leaf ``r`` of the tree counts the open sequences with room for ``r`` more tokens; every
    inner node holds the sum of its two children.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.open[room].append(sequence)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the tightest sequence with room for ``length`` tokens; its number and room."""
        node, counts = length + self.leaves, self.counts
        while not counts[node]:
            while node & 1:  # a right child: what lies further right is above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """The sequence and the offset in it of each piece; no piece is longer than ``size``."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    sequences, n = OpenSequences(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = sequences.take(lengths[i])
        if found is None:
            found, n = (n, size), n + 1
        sequence, room = found
        places[i] = (sequence, size - room)
        sequences.put(sequence, room - lengths[i])
    return places


@lru_cache(maxsize=4)
def _encoding(path: str) -> tiktoken.Encoding:
    tokens, special = load_vocabulary(path)
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=tokens, special_tokens=special)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text; strings of special tokens become those tokens."""
    try:
        return _encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its splitter gives up on a run of about a million spaces; the streaming encoder does not
        return np.fromiter(load_codec(path).encode(text), np.uint32)


def token_pieces(docs: DataFrame, size: int = 2048, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenise every document, add the end id, and cut it into full sequences and a rest.

    A null text counts as empty: its only token is the end id.
    """
    path = vocabulary_path(vocabulary)

    def cut(doc_ids: list, texts: list) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        for doc_id, text in zip(doc_ids, texts):
            ids = np.append(token_ids(text or "", path), end_id).astype("<u4")
            for start in range(0, len(ids), size):
                length = min(size, len(ids) - start)
                out["doc_id"].append(doc_id)
                out["start"].append(start)
                out["length"].append(length)
                out["ids_crc32"].append(zlib.crc32(ids[start : start + length].tobytes()))
                out["doc_tokens"].append(len(ids))
        return out

    return map_columns(docs, ["doc_id", "text"], cut, _PIECES)


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every piece a sequence and its offset there.

    Pieces are dealt at random into shards of about ``PIECES_PER_SHARD``, and each shard is
    packed by itself, so no task sees more than that. At that number a shard leaves almost
    nothing open. Only lengths and ids are moved, never tokens.
    """
    pieces = stored(pieces, "token-pieces")
    shards = pieces.count() // PIECES_PER_SHARD + 1

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        places = best_fit(shard["length"].tolist(), size)
        shard["sequence_id"] = [sequence * shards + int(shard["_shard"].iat[0]) for sequence, _ in places]
        shard["offset"] = [offset for _, offset in places]
        return shard.drop(columns="_shard")

    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
    return dealt.groupBy("_shard").applyInPandas(pack, _PACKED)


def pack_documents(docs: DataFrame, size: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens; one row per piece.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers, by which
    a reader of the token stream can verify it. Repeated rows are packed as often as they
    occur; an empty table gives an empty result.
    """
    return pack_pieces(token_pieces(docs, size, vocabulary), size)
