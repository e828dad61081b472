"""OCR progress: files and bytes per book and day, kept up to date as files land.

The stream is a file listing (``path, modificationTime, length``). Counts are a
stateful aggregation by ``(book, day)`` in update mode with no watermark, so a file
that arrives late still counts in its own day and no row is dropped; the state holds
one row per book and day. Each micro-batch's updated rows are written to a new
folder of their own, tagged with the batch id and the time of writing; a batch
replayed after a restart writes again with the same rows. The current totals are,
per key, the row of the latest batch (and of its latest writing), so with the
checkpoint a restart neither loses nor double-counts a file, and nothing is
overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linealign.operators.selection import book_key

PROGRESS_SCHEMA = "book string, day date, n_files bigint, n_bytes bigint, batch bigint, written_at timestamp"


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def ocr_progress(listing: DataFrame) -> DataFrame:
    """Running totals per book (with its round) and UTC day of modification."""
    return listing.groupBy(book_key("path").alias("book"), utc_day(F.col("modificationTime")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("long").alias("n_bytes")
    )


def start_ocr_progress(listing: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the progress stream writing updated totals under ``output_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("written_at", F.current_timestamp())
        tagged.write.parquet(f"{output_dir}/b{batch_id:010d}-{uuid.uuid4().hex[:12]}")

    writer = ocr_progress(listing).writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ocr_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals: per ``(book, day)`` the row of the latest batch that updated it."""
    rows = spark.read.schema(PROGRESS_SCHEMA).option("recursiveFileLookup", "true").parquet(output_dir)
    latest = F.max_by(F.struct("n_files", "n_bytes"), F.struct("batch", "written_at")).alias("t")
    return rows.groupBy("book", "day").agg(latest).select("book", "day", "t.n_files", "t.n_bytes")
