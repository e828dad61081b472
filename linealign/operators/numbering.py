"""Consecutive numbering of rows without funnelling a group through one task.

``row_number()`` over a window sends a whole group to one task, and over no
partition at all, the whole table. Here the rows are range-partitioned and sorted
by (group, order), materialised once in the shared checkpoint folder, and each row's
number is its group's offset in earlier partitions plus its place in its own
partition. Only one row per (partition, group) is aggregated, so a group holding a
third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linealign.session import cut_lineage


def number_rows(df: DataFrame, group: list[str], order: list[Column], name: str = "n",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in ``order`` (global when ``group`` is empty).

    The range partitions number ``spark.sql.shuffle.partitions`` (at least the core
    count) unless ``num_partitions`` is given, so their size follows the setting the
    cluster already uses for shuffles of this data.
    """
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered = cut_lineage(ordered)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).drop("_cnt")
    joined = tagged.join(offsets, on=["_pid", *group], how="inner") if group else tagged.join(F.broadcast(offsets), on="_pid")
    return joined.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + 1).drop(
        "_pid", "_mid", "_first", "_offset"
    )
