"""Periodic runs: stretches of text in which the same words come round again and again.

Two words of a run that are one period apart are equal, so a run matches itself when shifted
by its period. In a run of at least ``SHORTEST`` words and two periods, at least
``SEED`` consecutive words match, and at least as many as the period is long. That gives
the seeds:

1. Sequences of ``SEED`` words, numbered within their document. Those that occur once are dropped.
2. Pairs of equal sequences, one *lag* apart, lie on the same diagonal of the document compared
   with itself. For longer lags the sequences double in length and start only at multiples of
   it, as the guaranteed overlap grows too; so there are few pairs even in a text
   that repeats one word.
3. Pairs are taken in order for every lag. One within the stretch that the earlier ones cover
   is passed over, the others are extended to both sides.

Many documents are searched together, as one sequence of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linealign.llm.batches import map_columns
from linealign.session import ship_by_value

ship_by_value(__name__)

SHORTEST = 12  # words of the shortest run
SEED = SHORTEST // 2  # words that match for certain at a distance of one period
_AT_ONCE = 500_000  # characters searched together, or a single longer text
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 / golden ratio, spreads the bits of a product

_RUNS = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two sequences in a row; equal ones always agree, and what is found is compared word by word."""
    mixed = (left ^ (left >> np.uint64(29))) * _MIX + right
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _seeds(words: np.ndarray, docs: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Positions and lags of equal sequences within a document, shorter lags first, with the distance of their grid."""
    n = len(words)
    hashes = _joined(docs.astype(np.uint64), words.astype(np.uint64))
    pairs = _joined(hashes[:-1], hashes[1:])
    size, grams = SEED, _joined(_joined(pairs[:-4], pairs[2:-2]), pairs[4:])
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    repeated = np.zeros(len(grams), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    places = np.flatnonzero(repeated)
    for lag in range(1, 2 * SEED):
        first = places[places + lag < len(grams)]
        first = first[grams[first] == grams[first + lag]]
        yield first, np.full(len(first), lag), 1
    while 2 * size <= longest // 2 and len(places):
        # lags from twice the sequence's length up to four times that
        keys, ranks = np.unique(grams[places], return_inverse=True)
        index = np.sort(ranks * (n + 1) + places)  # by sequence, then by place
        anchors = places % size == 0
        first, rank = places[anchors], ranks[anchors]
        low = np.searchsorted(index, rank * (n + 1) + np.minimum(first + 2 * size, n))
        high = np.searchsorted(index, rank * (n + 1) + np.minimum(first + 4 * size, n))
        counts = high - low
        ends = np.cumsum(counts)
        where = np.arange(counts.sum()) - np.repeat(ends - counts - low, counts)
        first = np.repeat(first, counts)
        yield first, index[where] % (n + 1) - first, size
        if 4 * size > len(grams):
            break
        places = places[places + size < len(grams)]
        grams = _joined(grams[:-size], grams[size:])
        again = np.unique(grams[places], return_inverse=True, return_counts=True)
        places = places[again[2][again[1]] > 1]
        size *= 2


class _Shifted:
    """Compares the text with itself at a distance, by sums of word hashes, each weighted by a power of ``_MIX``."""

    def __init__(self, words: np.ndarray):
        hashes = _joined(words.astype(np.uint64), np.zeros(len(words), np.uint64))
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), _MIX)])
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * self.powers[:-1])]

    def equal(self, start: np.ndarray, end: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` to ``end`` equal those ``lag`` further; only a wrong yes is possible."""
        here, there = (self.sums[end + by] - self.sums[start + by] for by in (0, lag))
        return here * self.powers[lag] == there

    def reach(self, start: np.ndarray, lag: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words before (``step`` -1) or from ``start`` on (1) match, found by halving; at most ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            ends = start + step * middle
            same = self.equal(np.minimum(start, ends), np.maximum(start, ends), lag)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _matching(words: np.ndarray, start: int, lag: int, low: int, high: int) -> tuple[int, int]:
    """The stretch around ``start`` that equals the words ``lag`` further, compared word by word."""
    differ = np.flatnonzero(words[low:high - lag] != words[low + lag:high]) + low
    at = np.searchsorted(differ, start)
    return int(differ[at - 1]) + 1 if at else low, int(differ[at]) if at < len(differ) else high - lag


def periodic_runs(words: np.ndarray, edges: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of each document as (start, length, period), ordered by start, then period.

    ``words`` numbers the words of all documents in a row, ``edges`` says where each document
    starts and the last one ends.
    """
    sizes = np.diff(edges)
    found: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    if len(words) < SHORTEST:
        return found
    docs, shifted = np.repeat(np.arange(len(sizes)), sizes), None
    runs: dict[tuple[int, int], int] = {}
    for first, lag, grid in _seeds(words, docs, int(sizes.max())):
        if not len(first):
            continue
        shifted = shifted or _Shifted(words)
        # seeds of a lag cover the text as far as they follow each other on the grid
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        new = np.r_[True, (lag[1:] != lag[:-1]) | (first[1:] > first[:-1] + grid)]
        first, lag = first[new], lag[new]
        low, high = edges[docs[first]], edges[docs[first] + 1]
        begin = first - shifted.reach(first, lag, first - low, -1)
        end = first + shifted.reach(first, lag, high - lag - first, 1)
        long = end - begin + lag >= np.maximum(SHORTEST, 2 * lag)
        for start, shift, left, right, *bounds in zip(*(a[long].tolist() for a in (first, lag, begin, end, low, high))):
            # shorter periods come first, and the same stretch matches at their multiples too
            if (left, right + shift) in runs:
                continue
            if (words[left:right] != words[left + shift:right + shift]).any():  # different words with equal sums
                left, right = _matching(words, start, shift, *bounds)
            if right - left + shift >= max(SHORTEST, 2 * shift):
                runs.setdefault((left, right + shift), shift)
    for (left, right), period in sorted(runs.items(), key=lambda run: (run[0][0], run[1])):
        doc = int(docs[left])
        found[doc].append((left - int(edges[doc]), right - left, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with only the first period of every run."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()])


def _portions(texts: list[bytes]) -> Iterator[list[bytes]]:
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > _AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def document_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document's words, and the text with each run cut to one period.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at least
    ``SHORTEST`` words and two periods that cannot be longer; its period is the smallest one.
    Runs may overlap. ``collapsed`` joins the remaining words by single spaces. Null and
    empty texts have no words and no runs; repeated rows each get a result.
    """

    def search(doc_ids: list, texts: list) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": doc_ids, "n_words": [], "runs": [], "collapsed": []}
        for portion in _portions([(text or "").encode() for text in texts]):
            split = [text.split() for text in portion]  # bytes split at ASCII white space only
            edges = np.cumsum([0, *map(len, split)])
            numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices
            for words, runs in zip(split, periodic_runs(numbers.to_numpy(), edges)):
                out["n_words"].append(len(words))
                out["runs"].append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                out["collapsed"].append(collapse(words, runs).decode())
        return out

    return map_columns(docs, ["doc_id", "text"], search, _RUNS)
