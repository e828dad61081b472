"""Correction of OCR text: held-out accuracy, fairness of the labels, and lines made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from linealign.operators import correction as C
from linealign.operators.selection import training_filter
from linealign.operators.training import normalize_label

SCHEMA = ("img string, id string, begin int, dstText string, srcText string, srcAlg string, dstAlg string, "
          "matchRate double, leadGap int, tailGap int, maxGap int, length int, dstLength int")


def _line(img, read, label=None, begin=0):
    """A made-up line; without a label it fails the quality filter."""
    return (img, f"print/{img}.xml", begin, read + "\n", label or "", label or "", read, 0.9 if label else 0.1, 0, 0, 0, len(read), len(read))


def _texts(df):
    return {(r.img, r.begin): r.text for r in df.collect()}


@pytest.fixture(scope="module")
def lines():
    taught = [_line(f"a{i}", "the old house", "the old house") for i in range(200)]
    return taught + [_line(f"b{i}", "the o1d house", "the old house") for i in range(4)]


def test_corrects_a_letter_misread_left_out_or_added(spark, lines):
    odd = [_line("x", "tbe o1d-house  hous", begin=0), _line("x", "thhe garden", begin=1), _line("x", "", begin=2), _line("x", "a 7", begin=3)]
    got = _texts(C.correct_ocr(spark.createDataFrame(lines + odd + odd, SCHEMA)).filter("img = 'x'"))
    assert got == {("x", 0): "the old-house  house\n", ("x", 1): "the garden\n", ("x", 2): "\n", ("x", 3): "a 7\n"}


def test_without_labels_text_stays(spark):
    got = _texts(C.correct_ocr(spark.createDataFrame([_line("x", "tbe o1d")], SCHEMA)))
    assert got == {("x", 0): "tbe o1d\n"}
    assert C.correct_ocr(spark.createDataFrame([], SCHEMA)).count() == 0


def test_own_labels_never_reach_an_image(spark, sf001):
    scored = spark.read.parquet(os.path.join(sf001, "scored_lines.parquet"))
    img = training_filter(scored).groupBy("img").count().orderBy(F.desc("count"), "img").first()["img"]
    own = F.col("img") == img
    changed = scored.withColumns({name: F.when(own, F.reverse(name)).otherwise(F.col(name)) for name in ("srcText", "srcAlg")})
    changed = changed.withColumn("matchRate", F.when(own & (F.col("begin") > 100), 0.0).otherwise(F.col("matchRate")))
    before, after = (_texts(C.correct_ocr(df).filter(own)) for df in (scored, changed))
    assert before == after and before


@pytest.mark.parametrize("scale, most", [("sf0.01", 0.7), ("sf0.1", 0.2)])
def test_errors_left_against_labels(spark, data_dir, scale, most):
    scored = spark.read.parquet(os.path.join(data_dir, scale, "scored_lines.parquet"))
    fixed = C.correct_ocr(scored)
    assert fixed.count() == scored.select(C.LINE_KEY).distinct().count()
    labelled = training_filter(scored).join(fixed, C.LINE_KEY)
    label, read, text = (normalize_label(F.col(name)) for name in ("srcText", "dstText", "text"))
    before, left = labelled.agg(F.sum(F.levenshtein(read, label)), F.sum(F.levenshtein(text, label))).first()
    assert left <= most * before
