"""Preparing selected labels for the recogniser's trainer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from linealign.functions.text import chars
from linealign.session import ship_by_value

ship_by_value(__name__)

# Train, validation and test weights of the trainer's random split.
DEFAULT_WEIGHTS = (0.9, 0.1, 0.0)
SPLIT_NAMES = ("train", "validation", "test")
_BUCKETS = 10000


def split_dataset(rows: DataFrame, key: list[str], weights=DEFAULT_WEIGHTS, seed: int = 0) -> DataFrame:
    """Add ``split``: train, validation or test, as a function of the row's key only.

    The key is hashed with a seed into 10,000 buckets and the buckets are cut by the
    cumulative weights, so a key lands in the same split in every run, whatever the
    partitioning or the input size.
    """
    total = float(sum(weights))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_BUCKETS))
    split: Column | None = None
    bound = 0.0
    for name, weight in zip(SPLIT_NAMES, weights):
        if weight <= 0:
            continue
        bound += weight / total
        cond = bucket < F.lit(int(round(bound * _BUCKETS)))
        split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    last = [n for n, w in zip(SPLIT_NAMES, weights) if w > 0][-1]
    return rows.withColumn("split", split.otherwise(F.lit(last)))


def write_splits(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each split as its own set (a ``split=<name>`` folder); an existing set is an error unless ``mode`` says otherwise."""
    rows.write.mode(mode).partitionBy("split").parquet(path)


def _nfd(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFD", v))


def unicode_normalize(text: Column, form: str = "NFD") -> Column:
    """Unicode normalisation; Arrow-batched, as Spark has no built-in for it."""
    if form != "NFD":
        raise ValueError("only NFD is supported")
    return pandas_udf(_nfd, "string")(text)


def normalize_label(text: Column) -> Column:
    """NFD, then each run of White_Space as one space, then outer spaces removed."""
    squeezed = F.regexp_replace(unicode_normalize(text), r"(?U)\s+", " ")
    return F.regexp_replace(squeezed, r"\A +| +\z", "")


def normalize_labels(rows: DataFrame, text: str = "srcText", out: str = "label") -> DataFrame:
    """Add ``out``: the label normalised as the trainer does (NFD, collapsed whitespace)."""
    return rows.withColumn(out, normalize_label(F.col(text)))


def compile_dataset(best: DataFrame, pages: DataFrame, key: list[str]) -> DataFrame:
    """Selected lines as the trainer reads them: box on the actual scan, normalised label, split.

    ``best`` has one label per line box, ``pages`` the scale of each page. Lines with a blank
    label go, and so do those of pages whose ``status`` is not ``ok``.
    """
    usable = pages.filter(F.col("status") == "ok").select("img", "width", "height", "scale")
    lines = normalize_labels(best).filter(F.col("label") != "").join(usable, ["img", "width", "height"])
    on_scan = [(F.col(side) * F.col("scale")).alias(f"scan_{side}") for side in ("x", "y", "w", "h")]
    return split_dataset(lines, key).select(*key, *on_scan, "label", "split")


def new_characters(labels: DataFrame, alphabet: DataFrame, label: str = "label") -> DataFrame:
    """Label characters missing from ``alphabet``: ``ch``, occurrences ``n``, labels containing it ``n_lines``.

    Each label's characters are sorted inside its row and the first of each run is
    flagged, so one explode gives both counts and only per-character partial sums are
    shuffled. The alphabet is at most one row per code point, so it is broadcast to
    the anti join.
    """
    sorted_chars = labels.select(F.array_sort(chars(F.col(label))).alias("cs"))
    flagged = sorted_chars.select(
        F.inline_outer(F.transform("cs", lambda c, i: F.struct(c.alias("ch"), ((i == 0) | (c != F.get(F.col("cs"), i - 1))).alias("first"))))
    ).filter(F.col("ch").isNotNull())
    per_char = flagged.groupBy("ch").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("first").cast("long")).alias("n_lines"))
    known = F.broadcast(alphabet.select("ch").distinct())
    return per_char.join(known, "ch", "left_anti")
