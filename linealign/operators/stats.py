"""Corpus statistics over scored lines and alignments.

Every statistic here is a grouped aggregate with map-side partial aggregation, so a
book or round holding a large share of the rows is reduced inside each task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.functions.text import chars
from linealign.operators.selection import DEFAULT_FILTER, book_key, is_training_line, round_key
from linealign.operators.training import normalize_label


def usable_lines_per_book(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """Rows, rows kept by the quality filter, and their ratio, per book (and round)."""
    kept = F.sum(is_training_line(predicate).cast("long"))
    return (
        lines.groupBy(book_key("id").alias("book"))
        .agg(F.count(F.lit(1)).alias("n_rows"), kept.alias("n_kept"))
        .withColumn("kept_rate", F.try_divide(F.col("n_kept").cast("double"), F.col("n_rows").cast("double")))
    )


def rejection_reasons(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """Per round, how many rows fail each part of the default filter (reasons overlap)."""

    def count_if(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    return lines.groupBy(round_key("id").alias("round")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("matchRate").isNull() | (F.col("matchRate") <= 0.5)).alias("low_rate"),
        count_if(F.col("leadGap") > 0).alias("lead_gap"),
        count_if(F.col("tailGap") > 0).alias("tail_gap"),
        count_if(F.col("maxGap") >= 4).alias("max_gap"),
        count_if(~F.col("length").eqNullSafe(F.col("dstLength"))).alias("partial"),
        count_if(is_training_line(predicate)).alias("kept"),
    )


def round_summary(lines: DataFrame) -> DataFrame:
    """Volume and mean quality per recognition round."""
    return lines.groupBy(round_key("id").alias("round")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_files"),
        F.countDistinct("img").alias("n_images"),
        F.sum("matches").cast("long").alias("sum_matches"),
        F.avg("matchRate").alias("avg_match_rate"),
    )


def match_rate_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th match-rate percentiles per round.

    ``percentile_approx`` keeps a bounded sketch per round and merges sketches across
    tasks; with ``accuracy`` 10000 the rank error is at most 0.01% of the rows.
    """
    q = F.percentile_approx("matchRate", [0.1, 0.5, 0.9], accuracy).alias("q")
    return (
        lines.filter(F.col("matchRate").isNotNull())
        .groupBy(round_key("id").alias("round"))
        .agg(q)
        .select("round", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def match_rate_histogram(lines: DataFrame, width: float = 0.05) -> DataFrame:
    """Rows per round and match-rate bucket: ``bucket`` is the bucket's lower bound.

    A rate of exactly 1.0 falls in the last bucket below it; rows without a rate are
    counted with a null bucket.
    """
    top = int(round(1 / width)) - 1
    index = F.least(F.floor(F.col("matchRate") / width), F.lit(top))
    return lines.groupBy(round_key("id").alias("round"), F.round(index * width, 2).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def kept_lines_by_round(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """Scored and kept rows per physical book (the book without its round folder) and round."""
    physical = F.regexp_replace(book_key("id"), r"\A[^/]*/", "")
    return lines.groupBy(physical.alias("book"), round_key("id").alias("round")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(is_training_line(predicate).cast("long")).alias("n_kept")
    )


def cer_by_round(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """Character error rate of the OCR against its label, per round, over the kept lines.

    Both sides are normalised as the trainer does, so composed and decomposed accents are equal;
    ``n_edits`` is the summed edit distance (in code points), ``n_chars`` the summed label length,
    ``cer = n_edits / n_chars``.
    """
    kept = lines.filter(is_training_line(predicate)).select(
        "id", normalize_label(F.col("dstText")).alias("ocr"), normalize_label(F.col("srcText")).alias("label")
    )
    return (
        kept.groupBy(round_key("id").alias("round"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.length("label")).cast("long").alias("n_chars"),
            F.sum(F.levenshtein("ocr", "label")).cast("long").alias("n_edits"),
        )
        .withColumn("cer", F.try_divide(F.col("n_edits").cast("double"), F.col("n_chars").cast("double")))
    )


def _witnessed_lines(docs: DataFrame) -> DataFrame:
    """One row per line element with a non-empty witness list."""
    return (
        docs.select("id", F.explode("lines").alias("line"))
        .filter(F.size(F.col("line.wits")) > 0)
        .select("id", F.col("line.begin").alias("begin"), F.col("line.wits").alias("wits"))
    )


def char_confusions(docs: DataFrame) -> DataFrame:
    """Counts of (edition character, OCR character) pairs that differ in primary alignments."""
    primary = _witnessed_lines(docs).select(F.get(F.col("wits"), 0).alias("w"))
    pairs = F.arrays_zip(chars(F.col("w.alg")).alias("s"), chars(F.col("w.alg2")).alias("d"))
    diffs = F.filter(pairs, lambda p: p["s"].isNotNull() & p["d"].isNotNull() & (p["s"] != p["d"]))
    return (
        primary.select(F.inline_outer(diffs))
        .filter(F.col("s").isNotNull())
        .groupBy(F.col("s").alias("src_char"), F.col("d").alias("dst_char"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def edition_usage(docs: DataFrame) -> DataFrame:
    """How much each edition serves as witness: primary lines, any lines, documents, matches."""
    lines = _witnessed_lines(docs).select(
        "id",
        "begin",
        F.get(F.col("wits"), 0).alias("primary"),
        F.array_distinct(F.transform("wits", lambda w: w["id"])).alias("ids"),
    )
    per_line = lines.select(
        F.col("id").alias("doc"),
        F.explode_outer("ids").alias("edition"),
        F.col("primary.id").alias("primary_id"),
        F.col("primary.matches").alias("primary_matches"),
    )
    is_primary = F.col("edition").eqNullSafe(F.col("primary_id"))
    return (
        per_line.filter(F.col("edition").isNotNull())
        .groupBy("edition")
        .agg(
            F.sum(is_primary.cast("long")).alias("n_primary"),
            F.count(F.lit(1)).alias("n_any"),
            F.countDistinct("doc").alias("n_docs"),
            F.coalesce(F.sum(F.when(is_primary, F.col("primary_matches").cast("long"))), F.lit(0).cast("long")).alias("sum_matches"),
        )
    )


_ROUND = "split_part(id, '/', 1)"

USABLE_LINES_PER_BOOK_SQL = f"""
SELECT regexp_replace(id, '/[^/]*$', '') AS book,
       count(*) AS n_rows,
       count(*) FILTER (WHERE {DEFAULT_FILTER}) AS n_kept,
       (count(*) FILTER (WHERE {DEFAULT_FILTER}))::DOUBLE / count(*) AS kept_rate
FROM scored_lines GROUP BY 1
"""

REJECTION_REASONS_SQL = f"""
SELECT {_ROUND} AS round, count(*) AS n_rows,
       count(*) FILTER (WHERE matchRate IS NULL OR matchRate <= 0.5) AS low_rate,
       count(*) FILTER (WHERE leadGap > 0) AS lead_gap,
       count(*) FILTER (WHERE tailGap > 0) AS tail_gap,
       count(*) FILTER (WHERE maxGap >= 4) AS max_gap,
       count(*) FILTER (WHERE length IS DISTINCT FROM dstLength) AS partial,
       count(*) FILTER (WHERE {DEFAULT_FILTER}) AS kept
FROM scored_lines GROUP BY 1
"""

ROUND_SUMMARY_SQL = f"""
SELECT {_ROUND} AS round, count(*) AS n_rows, count(DISTINCT id) AS n_files,
       count(DISTINCT img) AS n_images, sum(matches)::BIGINT AS sum_matches,
       avg(matchRate) AS avg_match_rate
FROM scored_lines GROUP BY 1
"""

CHAR_CONFUSIONS_SQL = """
WITH l AS (SELECT unnest(lines) AS line FROM aligned_docs),
w AS (SELECT line.wits[1] AS w FROM l WHERE len(line.wits) > 0),
c AS (SELECT substring(w.alg, i, 1) AS s, substring(w.alg2, i, 1) AS d
      FROM w, range(1, least(length(w.alg), length(w.alg2)) + 1) AS t(i))
SELECT s AS src_char, d AS dst_char, count(*) AS n FROM c WHERE s <> d GROUP BY 1, 2
"""

EDITION_USAGE_SQL = """
WITH l AS (SELECT id, unnest(lines) AS line, generate_subscripts(lines, 1) AS ln FROM aligned_docs),
w AS (SELECT id, ln, line.wits AS wits FROM l WHERE len(line.wits) > 0),
e AS (SELECT DISTINCT id, ln, unnest(list_transform(wits, lambda x: x.id)) AS edition,
             wits[1].id AS primary_id, wits[1].matches AS pm FROM w)
SELECT edition,
       count(*) FILTER (WHERE edition = primary_id) AS n_primary,
       count(*) AS n_any,
       count(DISTINCT id) AS n_docs,
       coalesce(sum(pm) FILTER (WHERE edition = primary_id), 0)::BIGINT AS sum_matches
FROM e WHERE edition IS NOT NULL GROUP BY edition
"""

MATCH_RATE_HISTOGRAM_SQL = """
SELECT split_part(id, '/', 1) AS round,
       round(least(floor(matchRate / 0.05), 19) * 0.05, 2) AS bucket,
       count(*) AS n_rows
FROM scored_lines GROUP BY 1, 2
"""

KEPT_LINES_BY_ROUND_SQL = f"""
SELECT regexp_replace(regexp_replace(id, '/[^/]*$', ''), '^[^/]*/', '') AS book,
       split_part(id, '/', 1) AS round,
       count(*) AS n_rows,
       count(*) FILTER (WHERE {DEFAULT_FILTER}) AS n_kept
FROM scored_lines GROUP BY 1, 2
"""
