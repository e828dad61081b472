"""The aligner's input: OCR page documents and clean editions in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_corpus(pages: DataFrame, editions: DataFrame) -> DataFrame:
    """Union of page documents (``ref = 0``) and editions (``ref = 1``); editions have no layout."""
    ocr = pages.withColumn("ref", F.lit(0))
    eds = editions.withColumn("ref", F.lit(1))
    return ocr.unionByName(eds, allowMissingColumns=True)


def alignment_documents(aligned: DataFrame, editions: DataFrame) -> DataFrame:
    """``(id, ref, text)`` of the page texts of aligned documents and of the clean editions."""
    pages = aligned.select("id", F.col("ref").cast("int").alias("ref"), "text")
    return pages.unionByName(editions.select("id", F.lit(1).alias("ref"), "text"))


def write_corpus(corpus: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the corpus partitioned by ``ref``, so either side can be read alone.

    An existing corpus at ``path`` is an error unless ``mode`` says otherwise."""
    corpus.write.mode(mode).partitionBy("ref").parquet(path)
