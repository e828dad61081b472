"""Preparing a corpus for training: filter, de-duplicate, clean, and pack it into sequences.

Each stage gets the documents that the one before it left, and is written as a table before
the next one starts, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linealign.llm import exact_dedup, jaccard_join, jobs, packing, secret_scan, toxicity
from linealign.llm.batches import stored
from linealign.sources.files import load_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, scores 0.7 or more."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, tables_dir), jobs.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word sequences."""
    return jaccard_join.drop_near_duplicates(docs, n=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings; every document stays."""
    clean = secret_scan.redact_secrets(docs, secret_scan.fit_models(docs))
    n_chars = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the packed pieces of the last one."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
