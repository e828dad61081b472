"""Continuous ALTO ingest: page documents appended as OCR batches finish.

Each micro-batch of the file listing is parsed; readable files become page
documents and the others go to a quarantine table with their reason. Each writing
goes to a new folder, tagged with the batch id and the time of writing; the
checkpoint records which files were taken, and a batch replayed after a restart
writes the same rows again. Reading keeps one row per file id (the latest batch's
latest writing), so every file appears exactly once, a file that lands again
replaces its earlier version, and nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linealign.operators.layout import page_documents
from linealign.session import new_work_dir
from linealign.sources.alto import alto_problems, alto_words, parse_alto_files


def ingest_batch(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Page documents (with ``modificationTime``) and quarantined files of one batch."""
    parsed = parse_alto_files(listing)
    docs = page_documents(alto_words(parsed))
    times = listing.select(F.col("path").alias("id"), "modificationTime")
    return docs.join(times, "id", "left"), alto_problems(parsed)


def start_alto_ingest(listing: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; ``listing`` is a streaming file listing with ``content``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a file that landed twice within the batch counts once, as last written
        newest = Window.partitionBy("path").orderBy(F.col("modificationTime").desc(), F.col("content").desc())
        batch = batch.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1).drop("_r").persist()
        docs, problems = ingest_batch(batch)
        name = f"b{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        tag = [F.lit(batch_id).cast("long").alias("batch"), F.current_timestamp().alias("written_at")]
        docs.select("*", *tag).write.parquet(f"{table_dir}/{name}")
        problems.select("*", *tag).write.parquet(f"{quarantine_dir}/{name}")
        batch.unpersist()

    writer = listing.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The page-document table: one row per file id, from the latest writing of the latest batch that held it.

    Page texts are not shuffled to find it. The versions that a later one replaces are listed from
    three narrow columns first; being stored, the list has a known size, and Spark sends it
    to every task if it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    version = ["id", "batch", "written_at"]
    rows = spark.read.option("recursiveFileLookup", "true").parquet(table_dir)
    latest = Window.partitionBy("id").orderBy(F.col("batch").desc(), F.col("written_at").desc())
    replaced = rows.select(*version).withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") > 1).drop("_r")
    path = new_work_dir(spark, "replaced-pages")
    replaced.write.parquet(path)
    replaced = spark.read.schema(replaced.schema).parquet(path)
    return rows.join(replaced, version, "left_anti").drop("batch", "written_at")
