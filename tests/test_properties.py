"""Properties: repairs keep alignment length, results do not depend on partitioning, boxes hold their words."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linealign.functions import alignment as A
from linealign.operators import selection as S
from linealign.operators import stats
from linealign.operators import witness as W
from linealign.sources.files import load_table

ALPHABET = "aAsSfſ- 1²\n‐"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(ALPHABET, max_size=12), st.text(ALPHABET, max_size=12)), min_size=1, max_size=40))
def test_repairs_keep_length(spark, pairs):
    rows = [(s, (d + " " * len(s))[: len(s)]) for s, d in pairs]
    df = spark.createDataFrame(rows, "s string, d string")
    out = df.select(
        F.length("s").alias("n"),
        F.length(A.fix_hyphen("s", "d")).alias("h"),
        F.length(A.fix_case("s", "d")).alias("c"),
        F.length(A.fix_long_s("s", "d")).alias("l"),
        A.digit_match("s", "d").alias("m"),
    ).collect()
    for r in out:
        assert r.n == r.h == r.c == r.l
        assert 0.0 <= r.m <= 1.0


def test_results_do_not_depend_on_partitioning(spark, odd):
    lines = load_table(spark, odd, "scored_lines")
    for n in (1, 7):
        parted = lines.repartition(n)
        for fn in (stats.usable_lines_per_book, S.best_per_box, lambda df: S.top_lines_per_book(S.training_filter(df), 5)):
            assert sorted(map(tuple, fn(parted).collect()), key=repr) == sorted(map(tuple, fn(lines).collect()), key=repr)


def test_boxes_contain_their_regions(spark, sf001):
    docs = load_table(spark, sf001, "aligned_docs")
    placed = W.placed_lines(docs).select("id", "begin", "regions")
    boxes = {(r.id, r.begin): r for r in W.line_boxes(docs).collect()}
    for r in placed.collect():
        box = boxes[(r.id, r.begin)]
        for g in r.regions:
            assert box.x <= g.x and box.y <= g.y
            assert g.x + g.w <= box.x + box.w and g.y + g.h <= box.y + box.h
