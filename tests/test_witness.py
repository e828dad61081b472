"""Witness lines, placement on pages and scoring, against a direct per-document walk."""

import pytest
from pyspark.sql import functions as F

from linealign.operators import witness as W
from linealign.schemas import ALIGNED_DOCUMENT
from linealign.sources.files import load_table

def test_scores_of_a_line_worked_out_by_hand(spark):
    # edition "Cafe 12--" against OCR "Caf- 13", hyphen and line end: the hyphen is carried over
    rows = [("r/b/p.xml", 0, "Caf 13\u2010\n", [(0, 8, "l1")], [("i.png", 1, 90, 50, [(0, 3, (1, 2, 3, 4, 4)), (4, 3, (9, 1, 5, 6, 6))])],
             [(0, "Caf 13\u2010\n", [("ed/1", 5, "Cafe 12--", "Caf- 13\u2010\n")])])]
    row = W.score_lines(spark.createDataFrame(rows, ALIGNED_DOCUMENT)).first().asDict()
    assert {k: row[k] for k in ("srcOrig", "srcText", "dstLength", "length", "maxGap", "leadGap", "tailGap", "digitMatch")} == {
        "srcOrig": "Cafe 12\u2010\n", "srcText": "Cafe 12- ", "dstLength": 7, "length": 7,
        "maxGap": 1, "leadGap": 0, "tailGap": 0, "digitMatch": 0.5,
    }
    assert row["matchRate"] == pytest.approx(5 / 9)
    assert (row["x"], row["y"], row["w"], row["h"], row["lineID"]) == (1, 1, 13, 6, "l1")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scores_hold_their_bounds_on_real_tables(spark, data_dir, tables):
    docs = load_table(spark, f"{data_dir}/{tables}", "aligned_docs")
    rows = W.score_lines(docs).collect()
    assert rows
    for r in rows:
        assert len(r.srcAlg) == len(r.dstAlg) and r.dstLength >= 5
        assert r.srcText == r.srcAlg.replace("\n", " ").replace("-", "").replace("\u2010", "-")
        assert max(r.leadGap, r.tailGap) <= r.maxGap and 0 <= r.digitMatch <= 1
        assert r.w is None or (r.w >= 0 and r.h >= 0)


def _doc(spark, lines, regions_l3=False):
    regions = [(0, 2, (10, 20, 30, 10, 10)), (3, 2, (50, 18, 30, 14, 14))]
    if regions_l3:
        regions.append((8, 5, (5, 60, 40, 12, 12)))
    wit = lambda a: [("ed/1", len(a), a, a)]
    rows = [("r/b/p.xml", 0, "ab cd\ne\n", [(0, 6, "l1"), (6, 2, "l2")],
             [("img.png", 1, 100, 50, regions)], [(b, t, wit(a)) for b, t, a in lines])]
    return spark.createDataFrame(rows, ALIGNED_DOCUMENT)


def test_layout_case_boxes(spark):
    lines = [(0, "ab cd\n", "ab cd\n"), (6, "e\n", "e\n")]
    got = [(r.begin, r.x, r.y, r.w, r.h, r.lineID) for r in W.score_lines(_doc(spark, lines), min_line=1).orderBy("begin").collect()]
    # the second line starts after the last region: no page, so no row
    assert got == [(0, 10, 18, 70, 14, "l1")]
    lines3 = lines + [(8, "fghij\n", "fghij\n")]
    got = [(r.begin, r.x, r.w) for r in W.score_lines(_doc(spark, lines3, True), min_line=1).orderBy("begin").collect()]
    assert got == [(0, 10, 70), (6, None, None), (8, 5, 40)]


def test_lines_without_witnesses_count_in_nlines(spark):
    rows = [("r/a.xml", 0, "t", [], [("i", 0, 0, 0, [(0, 1, (1, 1, 1, 1, 1))])],
             [(0, "cat\n", [("e", 3, "cat\n", "cat\n")]), (4, "abcdef\n", None), (11, "abcdef\n", []),
              (18, "abcdef\n", [("e", 6, "abcdef\n", "abcdef\n")])])]
    docs = spark.createDataFrame(rows, ALIGNED_DOCUMENT)
    assert [(r.begin, r.nlines) for r in W.witness_lines(docs).collect()] == [(18, 4)]


def test_documents_without_layout_are_dropped(spark):
    rows = [("a", 0, "", [], None, []), ("b", 0, "", [], [], []), ("c", 0, "", [], [("i", 0, 0, 0, None)], []),
            ("d", 0, "", [], [("i", 0, 0, 0, [])], [])]
    docs = spark.createDataFrame(rows, ALIGNED_DOCUMENT)
    assert [r.id for r in W.with_layout(docs).collect()] == ["d"]


def test_lines_of_a_long_page_find_their_own_words(spark):
    # a linear search per line would take minutes here
    n, text = 20000, "ab cd\n"
    regions = [(6 * i + k, 2, (k, i, 2, 1, 1)) for i in range(n) for k in (0, 3)]
    half = n  # two words a line, so half of the lines are on each page
    row = ("r/b/p.xml", 0, text * n, [(6 * i, 6, f"l{i}") for i in range(n)],
           [("a.png", 1, 9, 9, regions[:half]), ("b.png", 2, 9, 9, regions[half:])],
           [(6 * i, text, [("e", 6, text, text)]) for i in range(n)])
    placed = W.placed_lines(spark.createDataFrame([row], ALIGNED_DOCUMENT))
    got = {(r.begin, r.img, r.lineID, tuple(w.start for w in r.regions)) for r in placed.select("begin", "img", "lineID", "regions").collect()}
    assert got == {(6 * i, "a.png" if i < n // 2 else "b.png", f"l{i}", (6 * i, 6 * i + 3)) for i in range(n)}
