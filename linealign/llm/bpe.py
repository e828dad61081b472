"""Byte-level BPE encoding and decoding as streaming transducers.

The vocabulary file is the ``tokenizers`` JSON of a byte-level BPE model; nothing is
trained here, and ids agree with that library's.

Encoding works through a text from left to right. Most pieces that the split pattern
yields are short words, whose ids are remembered. A piece may also be very long (a run of
one character, say). Then only a window of it is held: a token is emitted as soon as no
later byte can change it. How many bytes that takes follows from the merge list alone
(``lookahead``), so memory does not grow with the piece.

Decoding feeds the tokens' bytes to an incremental UTF-8 decoder, which holds at most the
first bytes of one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import regex
from pyspark.sql import DataFrame

from linealign.llm.batches import map_columns

# English contractions, then runs of letters, numbers and other characters with one space before them, then white space.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A space before a visible character always starts a new piece.
_BEFORE_WORD = re.compile(r" (?=\S)")
_REMEMBERED = 400_000
_ENCODED = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _read(path: str) -> tuple[dict, dict[str, int]]:
    """The vocabulary file, and the byte that each of its characters stands for."""
    with open(path, encoding="utf-8") as file:
        return json.load(file), _byte_characters()


def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of the ordinary tokens, by their bytes, and of the special ones."""
    spec, byte = _read(path)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    return {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}, special


def load_merges(path: str) -> list[tuple[bytes, bytes]]:
    """The pairs of tokens to join, the most urgent one first."""
    spec, byte = _read(path)
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
    return [(bytes(map(byte.__getitem__, left)), bytes(map(byte.__getitem__, right))) for left, right in pairs]


class Codec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        self.ids, self.special = load_vocabulary(path)
        self.tokens = {i: token for token, i in self.ids.items()}
        self.tokens |= {i: token.encode() for token, i in self.special.items()}
        merges = load_merges(path)
        self.lookahead = lookahead(merges)
        self._first = [self.ids[bytes([b])] for b in range(256)]
        self._ranks = {self.ids[left] << 32 | self.ids[right]: rank for rank, (left, right) in enumerate(merges)}
        self._joined = [self.ids[left + right] for left, right in merges]
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._pieces: dict[str, list[int]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a piece: the pair first in the merge list is joined, again and again."""
        rank_of, joined, none = self._ranks.get, self._joined, len(self._joined)
        ids = [self._first[b] for b in piece]
        ranks = [rank_of(left << 32 | right, none) for left, right in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i : i + 2] = (joined[best],)
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(ids[i - 1] << 32 | ids[i], none)
            if i < len(ranks):
                ranks[i] = rank_of(ids[i] << 32 | ids[i + 1], none)
        return ids

    def stream(self, piece: bytes, window: int | None = None) -> Iterator[int]:
        """The ids of a long piece, holding a window of it at a time."""
        window = window or 2 * self.lookahead + 64
        start = 0
        while start < len(piece):
            held = piece[start : start + window]
            stable = len(held) if start + window >= len(piece) else len(held) - self.lookahead
            size = 0
            for token in self.merge(held):
                if size + len(self.tokens[token]) > stable:
                    break
                size += len(self.tokens[token])
                yield token
            start += size

    def _encode_piece(self, piece: str) -> list[int]:
        if len(piece) > 32:
            return list(self.stream(piece.encode()))
        ids = self.merge(piece.encode())
        if len(self._pieces) >= _REMEMBERED:
            self._pieces.clear()
        self._pieces[piece] = ids
        return ids

    def _encode_words(self, words: str) -> tuple[int, ...]:
        known = self._pieces
        ids = tuple(chain.from_iterable(known.get(p) or self._encode_piece(p) for p in _SPLIT.findall(words)))
        if len(words) <= 32:
            if len(self._words) >= _REMEMBERED:
                self._words.clear()
            self._words[words] = ids
        return ids

    def _encode_ordinary(self, text: str) -> Iterator[tuple[int, ...]]:
        known = self._words
        words = _BEFORE_WORD.split(text)
        if words[0]:
            yield known.get(words[0]) or self._encode_words(words[0])
        for word in islice(words, 1, None):
            word = " " + word
            yield known.get(word) or self._encode_words(word)

    def encode(self, text: str) -> Iterator[int]:
        """The ids of a text, from left to right. Strings of special tokens become those tokens."""
        if self._special is None or not self._special.search(text):
            return chain.from_iterable(self._encode_ordinary(text))
        parts = (
            [(self.special[part],)] if part in self.special else self._encode_ordinary(part)
            for part in self._special.split(text)
            if part
        )
        return chain.from_iterable(chain.from_iterable(parts))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids, in parts; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while block := b"".join(map(self.tokens.__getitem__, islice(ids, 4096))):
            yield state.decode(block)
        yield state.decode(b"", final=True)


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """After how many further bytes the end of a token is certain, whatever follows.

    A token stays as it is unless a merge joins it with a neighbour. Whether that merge
    finds its right part depends in turn on what follows that part, at the time of the
    merge. ``ahead[t]`` is the number of bytes beyond token ``t`` that may have mattered so
    far; one pass through the merges, in their order, gives the final numbers.
    """
    ahead: dict[bytes, int] = {}
    for left, right in merges:
        after_left, after_right = ahead.get(left, 0), ahead.get(right, 0)
        seen = max(after_left, len(right) + after_right)
        ahead[left + right] = max(ahead.get(left + right, 0), seen - len(right))
        ahead[right] = max(after_right, seen - len(right))
        ahead[left] = max(ahead.get(left, 0), seen)
    return max(ahead.values(), default=0) + max((len(a + b) for a, b in merges), default=1)


@lru_cache(maxsize=4)
def load_codec(path: str) -> Codec:
    """The codec of a file, loaded once in each Python worker."""
    return Codec(path)


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every text and decode it again; digests of the ids and of the decoded text.

    One row per row of ``docs``. A null text counts as empty: no tokens, and the digests of
    the empty string.
    """
    path = vocabulary_path(vocabulary)

    def digests(doc_ids: list, texts: list) -> dict[str, list]:
        codec = load_codec(path)
        counts, of_ids, of_texts = [], [], []
        for text in texts:
            count, id_digest, text_digest = 0, sha256(), sha256()
            state = codecs.getincrementaldecoder("utf-8")("replace")
            ids = codec.encode(text or "")
            while block := list(islice(ids, 65_536)):
                id_digest.update((("," if count else "") + ",".join(map(str, block))).encode())
                text_digest.update(state.decode(b"".join(map(codec.tokens.__getitem__, block))).encode())
                count += len(block)
            text_digest.update(state.decode(b"", final=True).encode())
            counts.append(count)
            of_ids.append(id_digest.hexdigest())
            of_texts.append(text_digest.hexdigest())
        return {"doc_id": doc_ids, "n_tokens": counts, "ids_sha256": of_ids, "decoded_sha256": of_texts}

    return map_columns(docs, ["doc_id", "text"], digests, _ENCODED)
