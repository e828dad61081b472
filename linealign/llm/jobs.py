"""The named jobs of this package: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linealign.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language,
    language_model,
    license_scan,
    packing,
    repeated_text,
    secret_scan,
    toxicity,
)
from linealign.sources.files import load_table

TOXIC_FROM = 0.7


def _fold(n: int) -> Column:
    """The fold of a document, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ChainModel:
    """The chain model trained on the labelled documents outside fold 1 of 3."""
    labels = load_table(spark, tables_dir, "labels").where(_fold(3) != 1)
    return toxicity.fit(load_table(spark, tables_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity and list its offending spans."""
    scores = toxicity.toxicity_scores(load_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scores.select(
        "doc_id",
        F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "spans",
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests that show a lossless round trip."""
    return bpe.token_digests(load_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained outside fold 2 of 4."""
    docs = load_table(spark, tables_dir, "documents")
    found = language.languages(docs, language.fit(docs.where(_fold(4) != 2)))
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(load_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents with the same text but for white space, and the copy of each that stays."""
    return exact_dedup.duplicate_groups(load_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, keys and other random strings in all documents."""
    docs = load_table(spark, tables_dir, "documents")
    return secret_scan.secret_counts(docs, secret_scan.fit_models(docs))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word sequences."""
    return jaccard_join.near_duplicates(load_table(spark, tables_dir, "documents"), n=3, percent=90)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings whose cosine is at least 0.95."""
    return embedding_dedup.similar_vectors(load_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs more than once in the corpus."""
    found = repeated_text.remove_repeated(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licence notices in all documents."""
    return license_scan.license_notices(load_table(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model trained outside fold 0 of 10."""
    docs = load_table(spark, tables_dir, "documents")
    model, counts = language_model.fit(docs.where(_fold(10) != 0))
    found = language_model.score_documents(docs, model, counts)
    return found.select("doc_id", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"), *found.columns[1:])
