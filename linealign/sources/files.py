"""File listings and stage tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linealign.schemas import TABLE_SCHEMAS


def scan_files(spark: SparkSession, path: str, glob: str | None = None, root: str | None = None) -> DataFrame:
    """Recursive listing of the files under ``path``: one row per file.

    Columns ``path, modificationTime, length, content``; ``path`` is made relative to
    ``root`` (a literal prefix, not a pattern) when given.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    if root:
        df = df.withColumn("path", relative_path(F.col("path"), root))
    return df


def relative_path(path: Column, root: str) -> Column:
    """Remove the literal prefix ``root`` (with or without a ``file:`` scheme) and the slash after it."""
    root = root.rstrip("/")
    prefixes = {root + "/"}
    if not root.startswith("file:"):
        prefixes.add("file:" + root + "/")
    out = path
    for prefix in sorted(prefixes, key=len, reverse=True):
        out = F.when(out.startswith(prefix), F.substring(out, len(prefix) + 1, 1 << 30)).otherwise(out)
    return out


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a stage table (Parquet by default, or JSON Lines); ``path`` may be a glob."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a stage table. An existing table is an error unless ``mode`` says otherwise
    (``"overwrite"`` replaces it, ``"append"`` adds to it)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
