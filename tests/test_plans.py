"""Physical plans keep the properties that matter at scale."""

import re

from pyspark.sql import functions as F

from linealign import jobs
from linealign.operators import numbering
from linealign.operators import selection as S
from linealign.plans import align as AL
from linealign.sources.files import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cap_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_lines_per_book(spark, sf001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.index("Partial") > plan.index("Exchange")


def test_filters_pushed_and_columns_pruned(spark, sf001):
    df = jobs.usable_lines_per_book(spark, sf001)
    read = re.search(r"ReadSchema: struct<([^>]*)>", _formatted(df)).group(1)
    assert "srcText" not in read and "dstText" not in read
    assert "partial_count" in _plan(df)
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", _formatted(jobs.best_per_box(spark, sf001))).group(1)
    assert "GreaterThan(matchRate,0.5)" in pushed and "EqualTo(leadGap,0)" in pushed


def test_page_grouping_uses_one_exchange(spark, sf001):
    assert _plan(jobs.page_lines(spark, sf001)).count("Exchange") == 1


def test_numbering_keeps_the_rows_spread(spark, sf001):
    """Only the per-partition counts (one row per partition) are gathered; the rows stay range-partitioned."""
    lines = load_table(spark, sf001, "scored_lines")
    ranked = numbering.number_rows(lines.select("id", "matchRate"), [], [F.col("matchRate").desc_nulls_last()], "pos", 8)
    assert ranked.rdd.getNumPartitions() == 8
    assert S.rank_lines(lines).rdd.getNumPartitions() > 1


def test_alignment_broadcasts_neither_seeds_nor_texts(spark, scratch):
    rows = [("a", 0, "abcdefghij" * 5), ("b", 1, "abcdefghij" * 5)]
    spark.createDataFrame(rows, "id string, ref int, text string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")  # Spark takes the size of the files for that of the table
    hits = AL.passage_hits(AL.document_seeds(docs))
    lines = AL.align_passages(AL.chain_passages(hits), docs)
    assert "Broadcast" not in _plan(hits) + _plan(lines)
