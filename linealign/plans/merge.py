"""A label table keyed by physical line, upserted one recognition round at a time.

Each round's scored lines pass the quality filter and are merged into the table
keyed by ``(img, lineID)``: an incoming row replaces the stored one only if it is
greater by ``(matchRate, id, srcText)``. The merge is a maximum, so merging a round
twice, or the rounds in another order, gives the same table.

Every merge writes a new version of the table to a folder of its own and then
records the round, the version and that folder in a log, both with Spark in the given
folder. Nothing is overwritten: a job that stops between the two steps is resumed by
redoing that round into a new folder (the unlogged one is never read); a round
already in the log is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linealign.operators import selection as S
from linealign.session import path_exists

LABEL_COLUMNS = ["img", "lineID", "id", "srcText", "matchRate"]
_LOG_SCHEMA = "round string, version int, folder string"


def _log(spark: SparkSession, state_dir: str) -> list:
    if not path_exists(spark, f"{state_dir}/log"):
        return []
    try:
        return spark.read.schema(_LOG_SCHEMA).json(f"{state_dir}/log").collect()
    except AnalysisException:
        return []


def _version_folder(version: int) -> str:
    return f"v{version:05d}-{uuid.uuid4().hex[:12]}"


def merged_rounds(spark: SparkSession, state_dir: str) -> list[str]:
    """Rounds already merged, in merge order."""
    return [r["round"] for r in sorted(_log(spark, state_dir), key=lambda r: r["version"])]



def current_labels(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The latest committed version of the label table, or None before the first merge."""
    log = _log(spark, state_dir)
    if not log:
        return None
    latest = max(log, key=lambda r: r["version"])
    return spark.read.parquet(f"{state_dir}/{latest['folder']}")


def round_labels(lines: DataFrame, predicate: str = S.DEFAULT_FILTER) -> DataFrame:
    """Rows of one round that may enter the label table."""
    return S.training_filter(lines, predicate).filter(F.col("lineID").isNotNull()).select(*LABEL_COLUMNS)


def upsert(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The greater row by ``(matchRate, id, srcText)`` per ``(img, lineID)`` of both tables."""
    rows = incoming if current is None else current.select(*LABEL_COLUMNS).unionByName(incoming)
    best = F.max(F.struct("matchRate", "id", "srcText")).alias("b")
    return rows.groupBy("img", "lineID").agg(best).select("img", "lineID", "b.id", "b.srcText", "b.matchRate")


def merge_round(spark: SparkSession, state_dir: str, round_name: str, lines: DataFrame,
                predicate: str = S.DEFAULT_FILTER) -> bool:
    """Merge one round's scored lines into the table; False if it was merged before."""
    log = _log(spark, state_dir)
    if any(r["round"] == round_name for r in log):
        return False
    version = max((r["version"] for r in log), default=0) + 1
    folder = _version_folder(version)
    merged = upsert(current_labels(spark, state_dir), round_labels(lines, predicate))
    merged.write.parquet(f"{state_dir}/{folder}")
    spark.createDataFrame([(round_name, version, folder)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{state_dir}/log")
    return True


def merge_rounds(spark: SparkSession, state_dir: str, rounds: list[tuple[str, DataFrame]],
                 predicate: str = S.DEFAULT_FILTER) -> list[str]:
    """Merge every round not merged yet, one after another; returns the rounds merged by this call.

    Each is logged once its version is written, so a stop loses the current round only.
    """
    return [name for name, lines in rounds if merge_round(spark, state_dir, name, lines, predicate)]
