"""Builds that can be stopped: each stage's result is kept and found again on restart.

A stage's folder is named by a fingerprint of the input files, the stages before it and its
options, so a change in any of them starts it, and all that follow, anew. Every attempt
writes to a folder of its own and is marked when it has ended; what a stopped one left
behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linealign.sources.files import scan_files

_MARK = "_finished"


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``; nothing is read from the files."""
    parts = []
    for path in paths:
        files = scan_files(spark, path).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
        parts.append(str(files.agg(F.count("*"), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first()))
    return sha256("\n".join(parts).encode()).hexdigest()


class Stages:
    """The stages of one build, run in order; ``inputs`` identifies what the build reads."""

    def __init__(self, spark: SparkSession, out_dir: str, inputs: str):
        self.spark, self.out_dir, self._key = spark, out_dir.rstrip("/"), inputs

    def folder(self, name: str, write: Callable[[str], object], **options: object) -> str:
        """The folder that ``write`` filled for this stage, now or in an earlier run."""
        self._key = sha256(f"{self._key}\n{name}\n{sorted(options.items())}".encode()).hexdigest()
        attempts = f"{self.out_dir}/{name}-{self._key[:16]}"
        path_class = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path_class(self.out_dir).getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = files.globStatus(path_class(f"{attempts}/*/{_MARK}"))
        if found:
            return f"{attempts}/{min(status.getPath().getParent().getName() for status in found)}"
        attempt = f"{attempts}/{uuid.uuid4().hex}"
        write(attempt)
        files.create(path_class(f"{attempt}/{_MARK}")).close()
        return attempt

    def table(self, name: str, make: Callable[[], DataFrame], **options: object) -> DataFrame:
        """The table that ``make`` gives, from where it is stored."""
        folder = self.folder(name, lambda path: make().write.parquet(f"{path}/table"), **options)
        return self.spark.read.parquet(f"{folder}/table")
