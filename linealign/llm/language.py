"""Language identification with a string kernel.

The kernel of two texts compares which character sequences of one to three bytes (a blended
spectrum) occur in them at all. Kernel values against a few hundred landmark texts, by the
Nyström method, stand for a text; one kernel ridge regression per language on them gives its
score. Texts are cut into pieces of equal size, all of which are scored, as in a long text
nearly every sequence occurs; a text's score is the mean over its pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from linealign.llm.batches import map_columns, sample_per_value

_PIECE = 2048
_BUCKETS = 4096
_BLOCK = 512  # pieces whose kernel values are computed at once
_PREDICTED = "doc_id bigint, lang_pred string, score double"
UNKNOWN = "und"


def presence(data: np.ndarray) -> np.ndarray:
    """Which hashed sequences occur in each row of a table of bytes; rows have length 1, zeros are padding."""
    found = np.zeros((len(data), _BUCKETS), np.float32)
    codes = data.astype(np.uint32)
    rows = np.arange(len(data))[:, None]
    for n in (1, 2, 3):
        hashed = np.zeros((len(data), data.shape[1] - n + 1), np.uint32)
        for i in range(n):
            hashed = (hashed + codes[:, i : codes.shape[1] - n + 1 + i] + 1) * np.uint32(0x9E3779B1)
        found[rows, (hashed ^ np.uint32(n)) >> np.uint32(20)] = 1
    found[:, 0] = 1
    return found / np.sqrt(found.sum(axis=1, keepdims=True))


def pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case bytes of all texts, cut into rows, and the number of rows of each text.

    The last row of a text starts over with the text's beginning until it is full, so that
    short texts have no padding.
    """
    rows, counts = [], []
    for text in texts:
        data = text.lower().encode() + b" "
        n = -(-len(data) // _PIECE)
        data += (data * (_PIECE // len(data) + 1))[: n * _PIECE - len(data)]
        rows.append(data)
        counts.append(n)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, _PIECE), np.array(counts, np.int64)


@dataclass
class LanguageModel:
    """``landmarks`` holds their presence vectors, ``weights`` maps kernel values to one score per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """The regressions' values for each text and language: near 1 for its language, near 0 for others."""
        table, counts = pieces(texts)
        kernel = [presence(table[i : i + _BLOCK]) @ self.landmarks.T for i in range(0, len(table), _BLOCK)]
        values = np.concatenate(kernel) @ self.weights
        return np.add.reduceat(values, np.cumsum(counts) - counts) / counts[:, None]


def train(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Ridge regression on the Nyström features of the texts' pieces; landmarks are spread evenly over them."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, _BUCKETS), np.float32), np.zeros((0, 0)))
    table, counts = pieces(texts)
    truth = np.repeat(np.array([[name == language for name in names] for language in languages], float), counts, axis=0)
    points = np.linspace(0, len(table) - 1, min(landmarks, len(table))).astype(int)
    chosen = presence(table[points])
    kernel = np.concatenate([presence(table[i : i + _BLOCK]) @ chosen.T for i in range(0, len(table), _BLOCK)])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    kept = values > 1e-6
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    nystrom = kernel @ to_features
    solved = np.linalg.solve(nystrom.T @ nystrom + ridge * len(table) * np.eye(kept.sum()), nystrom.T @ truth)
    return LanguageModel(names, chosen, (to_features @ solved).astype(np.float32))


def fit(docs: DataFrame, per_language: int = 300) -> LanguageModel:
    """Train on about ``per_language`` documents of each value of ``lang``; rows without one are ignored."""
    labels = docs.where("text is not null").select("doc_id", "lang")
    chosen = sample_per_value(labels, "lang", "doc_id", per_language).select("doc_id").distinct()
    rows = docs.select("doc_id", "text", "lang").join(chosen.hint("broadcast"), "doc_id").orderBy("lang", "doc_id").collect()
    rows = [row for row in rows if row["text"] and row["lang"] is not None]
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text and a score from 0 to 1; ``und`` and 0 for texts that are null or have no letter."""

    def predict(doc_ids: list, texts: list) -> dict[str, list]:
        known = [i for i, text in enumerate(texts) if model.languages and text and any(map(str.isalpha, text))]
        found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known:
            values = model.scores([texts[i] for i in known])
            for i, best, value in zip(known, values.argmax(axis=1), values.max(axis=1)):
                found[i], scores[i] = model.languages[best], float(min(max(value, 0.0), 1.0))
        return {"doc_id": doc_ids, "lang_pred": found, "score": scores}

    return map_columns(docs, ["doc_id", "text"], predict, _PREDICTED)
