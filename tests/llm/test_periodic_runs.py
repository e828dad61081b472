"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pytest

from linealign.llm import periodic_runs as P


def _all_runs(words):
    """Every maximal stretch of every period; the smallest period of each stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _texts(seed):
    """Made-up word sequences: random ones over few words, and planted repeats of all lengths, some with errors."""
    draw = random.Random(seed)
    out = []
    for _ in range(60):
        size = draw.choice([0, 1, 5, 11, 12, 13, 30, 100, 300])
        words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(size)]
        for _ in range(draw.randrange(4)):
            unit = [draw.randrange(draw.choice([2, 3, 40])) for _ in range(draw.randint(1, 60))]
            part = (unit * 9)[:draw.randint(1, 4 * len(unit) + 12)]
            at = draw.randint(0, len(words))
            words[at:at] = part
        if words and draw.random() < 0.3:
            words[draw.randrange(len(words))] = 99
        out.append(words)
    return out


@pytest.mark.parametrize("seed", range(25))
def test_runs_equal_a_search_of_every_period(seed):
    texts = _texts(seed)
    edges = np.cumsum([0, *map(len, texts)])
    found = P.periodic_runs(np.array([word for words in texts for word in words], np.int32), edges)
    for words, runs in zip(texts, found):
        assert runs == _all_runs(words)


def test_one_word_repeated_very_often():
    words = np.zeros(200_000, np.int32)
    words[120_000] = 1
    runs = P.periodic_runs(words, np.array([0, 200_000]))[0]
    assert runs == [(0, 120_000, 1), (120_001, 79_999, 1)]


def test_sequences_whose_sums_agree_by_construction():
    words = np.zeros(1, np.int32)
    for _ in range(12):  # each half is the other with its two words swapped, which defeats sums of powers
        words = np.r_[words, 1 - words]
    words = np.r_[words, words, words[:1000]]
    assert P.periodic_runs(words, np.array([0, len(words)]))[0] == _all_runs(words.tolist())


def test_documents_lose_all_but_one_period(spark):
    menu = "home news sports weather contact about "
    rows = [
        (1, "Start\tof text. " + menu * 3 + "The end", "x"), (2, menu * 3, "x"), (2, menu * 3, "x"), (3, None, "x"), (4, " \n ", "x"),
(None, "no\xa0break is\x1cno space", "x"), (5, "a " * 11, "x"), (6, "a " * 12, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in P.document_runs(docs).collect()), key=repr)
    once = menu.strip()
    assert found == sorted([
        (1, 23, [(3, 18, 6)], f"Start of text. {once} The end"), (2, 18, [(0, 18, 6)], once), (2, 18, [(0, 18, 6)], once),
        (3, 0, [], ""), (4, 0, [], ""), (None, 3, [], "no\xa0break is\x1cno space"), (5, 11, [], " ".join("a" * 11)), (6, 12, [(0, 12, 1)], "a"),
    ], key=repr)
    assert P.document_runs(docs.limit(0)).collect() == []
