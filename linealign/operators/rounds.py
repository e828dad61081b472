"""Comparing what several recognition rounds read on the same physical lines.

A physical line is an image and an ALTO line id. Each round's readings of a line are reduced
to one row before lines are brought together, so repeated files of a round add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linealign.operators.selection import DEFAULT_FILTER, best_per_line, book_key, is_training_line, round_key, training_filter
from linealign.operators.training import normalize_label

LINE_KEY = ["img", "lineID"]


def generation(round_name: Column) -> Column:
    """How often a round's model was retrained: 0 for ``print``, N for ``genN-print``, null for other names."""
    retrained = F.regexp_extract(round_name, r"\Agen([1-9]\d*)-print\z", 1).try_cast("long")
    return F.when(round_name == "print", F.lit(0).cast("long")).otherwise(retrained)


def retraining_gain(lines: DataFrame, predicate: str = DEFAULT_FILTER) -> DataFrame:
    """Per book and retrained round: edits against the label, in that round and the one before.

    Only lines that both rounds read and that have a training label count. A round's reading
    is its row with the greatest ``(matchRate, id, dstText)``, whatever its quality.
    """
    label = F.when(is_training_line(predicate), F.struct("matchRate", "id", "srcText"))
    per_round = (
        lines.filter(F.col("lineID").isNotNull())
        .groupBy(*LINE_KEY, round_key("id").alias("round"))
        .agg(F.max(F.struct("matchRate", "id", "dstText"))["dstText"].alias("reading"), F.max(label).alias("label"))
        .withColumn("generation", generation(F.col("round")))
    )
    line = Window.partitionBy(*LINE_KEY)
    before = F.lag(F.struct("generation", "reading")).over(line.orderBy("generation"))
    pairs = (
        per_round.withColumn("label", F.max("label").over(line)["srcText"])
        .withColumn("before", before)
        .filter(F.col("label").isNotNull() & (F.col("before.generation") == F.col("generation") - 1))
        .select(book_key("img").alias("book"), "round", normalize_label(F.col("label")).alias("label"),
                normalize_label(F.col("before.reading")).alias("earlier"), normalize_label(F.col("reading")).alias("later"))
    )
    edits = pairs.select("book", "round", F.length("label").alias("n"), F.levenshtein("earlier", "label").alias("old"),
                         F.levenshtein("later", "label").alias("new"))
    return edits.groupBy("book", "round").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n").alias("n_chars"),
        F.sum("old").alias("edits_before"),
        F.sum("new").alias("edits_after"),
        F.count_if(F.col("new") < F.col("old")).alias("n_better"),
        F.count_if(F.col("new") > F.col("old")).alias("n_worse"),
    )


def suspect_labels(lines: DataFrame, predicate: str = DEFAULT_FILTER, min_rounds: int = 2) -> DataFrame:
    """Labels that at least ``min_rounds`` rounds contradict with the same reading.

    There the edition probably differs from the printed page. Labels and readings are compared
    as the trainer sees them; case and long s count.
    """
    readings = lines.filter(F.col("lineID").isNotNull()).select(
        *LINE_KEY, round_key("id").alias("round"), normalize_label(F.col("dstText")).alias("reading")
    )
    agreed = (
        readings.groupBy(*LINE_KEY, "reading")
        .agg(F.size(F.collect_set("round")).cast("long").alias("n_rounds"))
        .filter(F.col("n_rounds") >= min_rounds)
    )
    labels = best_per_line(training_filter(lines, predicate)).select(*LINE_KEY, normalize_label(F.col("srcText")).alias("label"))
    return (
        labels.join(agreed, LINE_KEY)
        .filter(F.col("reading") != F.col("label"))
        .select(*LINE_KEY, "label", "reading", "n_rounds")
    )
