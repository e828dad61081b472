"""The language model: plain counts against Python, and better predictions of held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from linealign.llm import language_model as L

DOCS = "doc_id bigint, text string, n bigint, word string, row int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, 1, "x", 1) for i, text in texts], DOCS)


def _walks(seed, n):
    """Made-up texts in which a word mostly decides the next one."""
    draw, out = random.Random(seed), []
    for _ in range(n):
        word, words = draw.randrange(300), []
        for _ in range(80):
            words.append(f"W{word}e")
            word = (word * 7 + 1) % 300 if draw.random() < 0.8 else draw.randrange(300)
        out.append(" ".join(words))
    return out


def test_context_predicts_held_out_text(spark, monkeypatch):
    monkeypatch.setattr(L, "LEXICON", 200)  # so that counts of known words have to be joined
    monkeypatch.setattr(L, "_FREQUENT", 128)
    train, held = _walks(1, 600), _walks(2, 40) + ["", None, "new\tW1E\x0bw1e words\xa0here", "w1e", "w1e"]
    model, counts = L.fit(_docs(spark, enumerate(train)))
    rows = L.score_documents(_docs(spark, enumerate(held)), model, counts).collect()
    seen = Counter(token for text in train for token in [*text.lower().split(), ""])
    total, distinct = sum(seen.values()), len(seen)
    assert len(rows) == len(held)
    for row in rows:
        tokens = [word.decode() for word in (held[row.doc_id] or "").encode().lower().split()] + [""]
        base = sum(math.log10((seen[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(token in seen for token in tokens), total)
        assert row.base_score == pytest.approx(base, abs=1e-9)
    walks = [row for row in rows if row.doc_id < 40]
    assert sum(row.score for row in walks) > sum(row.base_score for row in walks) + 0.4 * sum(row.n_tokens for row in walks)


def test_short_texts_do_not_fill_a_table_in_every_task(spark):
    docs = _docs(spark, enumerate(["a b c"] * 40)).repartition(4)

    def mark(table, *tokens):
        table[0] = 1

    tables = [L._summed(docs, tokens, mark, np.int64)[0, 0] for tokens in (160, 2 * L._SHARE, 100 * L._SHARE)]
    assert tables == [1, 2, 4]


def test_slopes_are_the_derivatives_by_every_weight(spark):
    docs = _docs(spark, enumerate(_walks(5, 30)))
    model = L._vocabulary(L.count_tokens(docs))
    texts = [row.text for row in docs.collect()]

    def likelihood(weights):
        return sum(L._log_probabilities(model, weights, L._choices(model, *some[1:])).sum(dtype=float) for some in L._tokens(texts))

    at_zero = L._first_slopes(docs, model)
    weights = np.random.default_rng(1).normal(0, 0.3, model.weights.shape).astype(np.float32)
    for start, found in [(model.weights, at_zero), (weights, None)]:
        with L._sent(docs, start) as sent:
            slopes = L._slopes(docs, model, sent)
        if found is not None:
            assert np.allclose(slopes, found, atol=1e-2)
        for row, outcome in zip(*np.unravel_index(np.argsort(-np.abs(slopes), axis=None)[:2000:400], slopes.shape)):
            sides = [start.copy(), start.copy()]
            sides[0][row, outcome] -= 0.05
            sides[1][row, outcome] += 0.05
            rise = (likelihood(sides[1]) - likelihood(sides[0])) / 0.1
            assert slopes[row, outcome] == pytest.approx(rise, rel=0.02, abs=0.1)


def test_probabilities_of_different_texts_sum_to_less_than_one(spark):
    draw = random.Random(3)
    train = [" ".join(draw.choices("abcde", k=draw.randint(0, 2))) for _ in range(400)]
    model, counts = L.fit(_docs(spark, enumerate(train)))
    words = [*"abcde", "unknown"]
    texts = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    scores = [row.score for row in L.score_documents(_docs(spark, enumerate(texts)), model, counts).collect()]
    assert 0.8 < sum(10 ** score for score in scores) < 1


def test_nothing_to_learn_from(spark):
    model, counts = L.fit(_docs(spark, []))
    assert L.score_documents(_docs(spark, []), model, counts).collect() == []
    row = L.score_documents(_docs(spark, [(None, "some words")]), model, counts).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (None, 3, 0, 0, pytest.approx(0))
    assert row.score < 0
