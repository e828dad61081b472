"""Label selection: filter, cap, best label per box and per line, grouping and ranking."""

from pyspark.sql import functions as F

from linealign.operators import selection as S
from linealign.operators.numbering import number_rows
from linealign.schemas import SCORED_LINE


def _lines(spark, rows):
    """Scored lines from partial dicts; unspecified columns take passing defaults."""
    base = dict(id="r/bk/p1.xml", nlines=1, begin=0, dstText="abcdef\n", src="ed", matches=6, srcAlg="abcdef ",
                dstAlg="abcdef\n", dstLength=6, img="img.png", width=100, height=50, x=1, y=2, w=3, h=4, length=6,
                srcOrig="abcdef ", srcText="abcdef ", matchRate=0.9, maxGap=0, leadGap=0, tailGap=0, digitMatch=1.0,
                lineID="l1")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in SCORED_LINE.fields) for r in rows], SCORED_LINE)


def test_best_per_box_ties_to_greatest_label(spark):
    df = _lines(spark, [dict(matchRate=0.9, srcText="a"), dict(matchRate=0.9, srcText="b"), dict(matchRate=0.8, srcText="z")])
    assert [(r.srcText, r.matchRate) for r in S.best_per_box(df).collect()] == [("b", 0.9)]


def test_cap_orders_ids_as_strings(spark):
    df = _lines(spark, [dict(id="bk/p2.xml"), dict(id="bk/p10.xml")])
    assert [(r.book, r.id) for r in S.top_lines_per_book(df, 1).collect()] == [("bk", "bk/p2.xml")]


def test_cap_counts_repeated_rows_and_puts_null_line_ids_last(spark):
    df = _lines(spark, [dict(lineID="a"), dict(lineID="a"), dict(lineID=None), dict(lineID="b", matchRate=0.7)])
    assert sorted((r.id, r.lineID) for r in S.top_lines_per_book(df, 2).collect()) == [("r/bk/p1.xml", "a")]
    assert sorted(r.lineID for r in S.top_lines_per_book(df, 4).collect()) == ["a", "b"]


def test_elect_keeps_duplicates_and_drops_null_ids(spark):
    df = _lines(spark, [dict(lineID="a"), dict(lineID="a"), dict(lineID=None)])
    assert S.elect_lines(df, S.top_lines_per_book(df, 10)).count() == 2


def test_best_per_line_order(spark):
    df = _lines(spark, [dict(id="print/x.xml", srcText="q"), dict(id="gen1-print/x.xml", srcText="z"),
                        dict(id="print/x.xml", srcText="r", lineID=None)])
    got = [(r.lineID, r.id, r.srcText) for r in S.best_per_line(df).collect()]
    assert got == [("l1", "print/x.xml", "q")]


def test_page_lines_sorted_and_blank_kept(spark):
    df = _lines(spark, [dict(begin=9, srcText=" "), dict(begin=2, srcText="b"), dict(begin=2, x=0, srcText="c")])
    lines = S.page_lines(S.best_per_box(df)).first().lines
    assert [(l.begin, l.x, l.srcText) for l in lines] == [(2, 0, "c"), (2, 1, "b"), (9, 1, " ")]


def test_training_filter_drops_null_rate(spark):
    df = _lines(spark, [dict(matchRate=None), dict(matchRate=0.51), dict(matchRate=0.5), dict(length=5)])
    assert S.training_filter(df).count() == 1


def test_book_key(spark):
    df = spark.createDataFrame([("a/b/c.xml",), ("c.xml",), ("a/b/",)], "id string")
    assert [r.b for r in df.select(S.book_key("id").alias("b")).collect()] == ["a/b", "c.xml", "a/b"]


def test_rank_lines_law(spark, sf001):
    from linealign.sources.files import load_table

    lines = load_table(spark, sf001, "scored_lines")
    ranked = S.rank_lines(lines).orderBy("pos").collect()
    assert [r.pos for r in ranked] == list(range(1, lines.count() + 1))
    rates = [r.matchRate for r in ranked]
    non_null = [r for r in rates if r is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert rates[len(non_null):] == [None] * (len(rates) - len(non_null))


def test_number_rows_matches_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5003).alias("v"))
    df = df.union(spark.range(0, 3000).select(F.lit(99).cast("long").alias("g"), F.col("id").alias("v")))
    got = {(r.g, r.v): r.n for r in number_rows(df, ["g"], [F.col("v").asc()], "n", 8).collect()}
    want = {(r.g, r.v): r.n for r in df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v"))).collect()}
    assert got == want
