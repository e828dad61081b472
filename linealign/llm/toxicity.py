"""Toxic spans and document scores by a linear-chain conditional random field.

Labels mark whole documents, so the tokens of the training sample are labelled first: words
and word beginnings that occur in toxic documents only, chosen greedily until they account
for the toxic documents, mark the toxic tokens. A two-state chain model over word features is
trained on them. For any text, the forward-backward algorithm gives each word's probability
of being toxic; the highest one is the document's score, and the words above one half are the
offending spans. As only the highest counts, long texts are not more suspect than short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from linealign.llm.batches import map_columns, sample_per_value

_WORD = re.compile(r"\w+")
_FEATURES = 1 << 20
_PREFIXES = (3, 4, 5, 6)
_CHAIN = 64  # words of a chain; a text is a row of chains
_REMEMBERED = 400_000
_SCORED = "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint>>"


def features(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself and its beginnings. A short word repeats itself."""
    whole = crc32(b"=" + word.encode()) % _FEATURES
    return whole, *(crc32(word[:n].encode()) % _FEATURES if len(word) > n else whole for n in _PREFIXES)


def marginals(unary: np.ndarray, used: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains, one per row.

    ``unary`` holds the log-odds of state 1 for each position, ``used`` the positions that
    exist, ``steps[a, b]`` the weight of a step from state a to b. Returns the probability of
    state 1 and the odds of the forward and backward passes.
    """
    odds = np.exp(np.clip(unary, -30, 30))
    forward, backward = np.ones_like(odds), np.ones_like(odds)
    forward[:, 0] = odds[:, 0]
    for t in range(1, odds.shape[1]):
        last = forward[:, t - 1]
        forward[:, t] = odds[:, t] * (steps[0, 1] + steps[1, 1] * last) / (steps[0, 0] + steps[1, 0] * last)
    for t in range(odds.shape[1] - 2, -1, -1):
        after = odds[:, t + 1] * backward[:, t + 1]
        ratio = (steps[1, 0] + steps[1, 1] * after) / (steps[0, 0] + steps[0, 1] * after)
        backward[:, t] = np.where(used[:, t + 1], ratio, 1.0)
    both = forward * backward
    return np.where(used, both / (1 + both), 0.0), forward, backward


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Where the words of texts of these lengths go in a table of chains, and its number of rows."""
    rows = -(-lengths // _CHAIN)
    first = (np.cumsum(rows) - rows) * _CHAIN
    starts = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(first - starts, lengths), int(rows.sum())


@dataclass
class ChainModel:
    """Weights of the word features, a bias, and the weights of steps between the two states."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_FEATURES, np.float32))
    bias: float = -6.0
    steps: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))

    def __post_init__(self) -> None:
        self._words: dict[str, float] = {}

    def _log_odds(self, word: str) -> float:
        if len(self._words) >= _REMEMBERED:
            self._words.clear()
        self._words[word] = value = self.bias + float(self.weights[list(features(word))].sum())
        return value

    def tag(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, given as its words, the probability of each word to be toxic."""
        known = self._words
        lengths = np.array([len(words) for words in texts], np.int64)
        place, rows = _chains(lengths)
        unary, used = np.zeros(rows * _CHAIN), np.zeros(rows * _CHAIN, bool)
        unary[place] = [known[w] if w in known else self._log_odds(w) for words in texts for w in words]
        used[place] = True
        shape = (rows, _CHAIN)
        found = marginals(unary.reshape(shape), used.reshape(shape), self.steps)[0].reshape(-1)[place]
        return np.split(found, np.cumsum(lengths)[:-1])


def toxic_features(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that account for the toxic documents and hardly occur in others.

    ``texts`` holds each document's distinct features. The feature in most of the toxic
    documents not yet accounted for is taken, again and again, while it is in more of them
    than chance explains: three, or one in 300 of all toxic ones. It may be in one clean
    document per hundred toxic ones.
    """

    def count(chosen: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(_FEATURES, np.int32)
        for one in chosen:
            total[one] += 1
        return total

    bad = [s for s, y in zip(texts, toxic) if y]
    allowed = count([s for s, y in zip(texts, toxic) if not y]) <= count(bad) / 100
    least, found = max(3, len(bad) / 300), []
    while bad:
        counts = count(bad) * allowed
        best = int(counts.argmax())
        if counts[best] < least:
            break
        found.append(best)
        bad = [s for s in bad if best not in s]
    return np.array(found, np.int32)


def train(texts: Iterable[list[str]], toxic: np.ndarray, rounds: int = 60, rate: float = 0.5) -> ChainModel:
    """Label the tokens of the documents, then fit the chain model to them by gradient steps."""
    model, numbers = ChainModel(), {}
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32) for words in texts]
    table = np.array([features(w) for w in numbers], np.int32).reshape(-1, 1 + len(_PREFIXES))
    del numbers
    marks = toxic_features([np.unique(table[words]) for words in coded], toxic)
    if not len(marks):
        return model
    marked = np.isin(table, marks).any(axis=1)
    chains, labels = [], []
    for i, words in enumerate(coded):
        for start in range(0, len(words), _CHAIN):
            chain = words[start : start + _CHAIN]
            label = marked[chain] & toxic[i]
            if label.any() or start == 0 or (i + start // _CHAIN) % 4 == 0:
                chains.append(table[chain])
                labels.append(label)
    shape = (len(chains), _CHAIN)
    feature, used, truth = np.zeros((*shape, 1 + len(_PREFIXES)), np.int32), np.zeros(shape, bool), np.zeros(shape)
    for i, (rows, label) in enumerate(zip(chains, labels)):
        feature[i, : len(rows)], used[i, : len(rows)], truth[i, : len(rows)] = rows, True, label
    pairs = used[:, 1:]
    known, feature = np.unique(feature, return_inverse=True)
    weights, squares = np.zeros(len(known)), np.full(len(known), 1e-8)
    log_steps, step_squares = np.zeros((2, 2)), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        steps = np.exp(log_steps)
        odds = model.bias + weights[feature].sum(axis=2)
        found, forward, backward = marginals(odds, used, steps)
        slopes = np.bincount(feature[used].ravel(), np.repeat((truth - found)[used], feature.shape[2]), len(known))
        slopes -= 1e-3 * weights
        squares += slopes**2
        weights += rate * slopes / np.sqrt(squares)
        after = np.exp(np.clip(odds[:, 1:], -30, 30)) * backward[:, 1:]
        joint = np.stack([np.stack([steps[a, b] * forward[:, :-1] ** a * after**b for b in (0, 1)]) for a in (0, 1)])
        joint /= joint.sum(axis=(0, 1))
        for a in (0, 1):
            for b in (0, 1):
                seen = (truth[:, :-1] == a) & (truth[:, 1:] == b)
                slope = ((seen - joint[a, b]) * pairs).sum()
                step_squares[a, b] += slope**2
                log_steps[a, b] += 0.1 * rate * slope / np.sqrt(step_squares[a, b])
    model.weights[known] = weights
    model.steps = np.exp(log_steps)
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ChainModel:
    """Train on about ``per_class`` toxic and as many clean documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1); null labels are ignored. The
    sample is bounded, so the model is trained in the calling process.
    """
    chosen = sample_per_value(labels.select("doc_id", "toxic").dropDuplicates(["doc_id"]), "toxic", "doc_id", per_class)
    rows = docs.select("doc_id", "text").join(chosen.hint("broadcast"), "doc_id").orderBy("doc_id").collect()
    texts = (_WORD.findall((row["text"] or "").lower()) for row in rows)
    return train(texts, np.array([bool(row["toxic"]) for row in rows], bool))


def toxicity_scores(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Per document the score (0 to 1) and the toxic words' spans in code points, end exclusive.

    Texts without words, null ones included, score 0.
    """

    def score(doc_ids: list, texts: list) -> dict[str, list]:
        found = model.tag([_WORD.findall((text or "").lower()) for text in texts])
        scores = [float(p.max()) if len(p) else 0.0 for p in found]
        spans = [
            [{"start": m.start(), "end": m.end()} for m, p in zip(_WORD.finditer(text), p) if p > 0.5] if s > 0.5 else []
            for text, p, s in zip(texts, found, scores)
        ]
        return {"doc_id": doc_ids, "score": scores, "spans": spans}

    return map_columns(docs, ["doc_id", "text"], score, _SCORED)


def drop_toxic(docs: DataFrame, model: ChainModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    names = docs.columns

    def keep(*columns: list) -> dict[str, list]:
        words = [_WORD.findall((text or "").lower()) for text in columns[names.index("text")]]
        clean = [i for i, p in enumerate(model.tag(words)) if not len(p) or p.max() < threshold]
        return {name: [column[i] for i in clean] for name, column in zip(names, columns)}

    return map_columns(docs, names, keep, docs.schema)
