"""Exact de-duplication of documents, safe for groups of copies of any size.

Texts are equal when they are identical without their white space. Equal texts are combined
in three steps, each of which compares the whole texts, not only their digests: within each
task, then within each salted share of a group, then across the shares. A group that holds a
large part of all rows is thus spread over as many tasks as there are salts, and reaches the
last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _best(doc_id: Column, n_chars: Column) -> Column:
    """Orders the copies of a text: the longest original first, then the smallest id, null ids last."""
    return F.struct((-n_chars).alias("order"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: the copy that stays, the number of copies, and whether this one stays.

    Among copies the row with the longest original text stays, then the one with the smallest
    ``doc_id``. A null or blank text is a copy of every other blank one. Rows that repeat a
    ``doc_id`` count one by one, and all of them are marked as kept if that id stays.
    """
    texts = docs.select(
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        normalised(F.col("text")).alias("content"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    shares = texts.groupBy("text_sha256", "content", "salt").agg(
        F.min(_best(F.col("doc_id"), F.col("n_chars"))).alias("best"), F.count("*").alias("n")
    )
    groups = shares.groupBy("text_sha256", "content").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    every_salt = F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))
    copied = groups.where("group_size > 1").select(
        "text_sha256", F.explode(every_salt).alias("salt"), F.col("best.doc_id").alias("keep_id"), "group_size"
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return texts.select("doc_id", "text_sha256", "salt").join(copied, ["text_sha256", "salt"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The documents that stay, with their columns; of rows that repeat an id and its text, one stays."""
    kept = duplicate_groups(docs, salts).where("kept")
    kept = kept.select(F.concat_ws(":", "text_sha256", "doc_id").alias("_key")).distinct()
    key = F.concat_ws(":", F.sha2(normalised(F.col("text")), 256), "doc_id")
    repeated = Window.partitionBy("_key").orderBy("_key")
    found = docs.withColumn("_key", key).join(kept, "_key").withColumn("_row", F.row_number().over(repeated))
    return found.where("_row = 1").select(docs.columns)
