"""Training-set preparation: split, normalisation, new characters."""

import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from linealign.operators import training as T


def test_split_is_a_function_of_the_key(spark):
    df = spark.range(0, 20000).select((F.col("id") % 997).alias("a"), F.col("id").alias("b"))
    one = {(r.a, r.b): r.split for r in T.split_dataset(df, ["a", "b"]).collect()}
    two = {(r.a, r.b): r.split for r in T.split_dataset(df.repartition(7).filter(F.col("b") < 5000), ["a", "b"]).collect()}
    assert all(one[k] == v for k, v in two.items())
    share = sum(v == "validation" for v in one.values()) / len(one)
    assert abs(share - 0.1) <= 0.01
    assert set(one.values()) == {"train", "validation"}


def test_normalize(spark):
    labels = ["  été \t long  ſ ", "ÉTÉ", " \n "]
    got = [r.n for r in spark.createDataFrame([(l,) for l in labels], "t string").select(T.normalize_label(F.col("t")).alias("n")).collect()]
    assert got == [" ".join(unicodedata.normalize("NFD", l).split()) for l in labels]


def test_new_characters(spark):
    labels = spark.createDataFrame([(1, "abca"), (2, "ax"), (3, "")], "k int, label string")
    alphabet = spark.createDataFrame([("m", "a", 1), ("m", "b", 1)], "model string, ch string, count long")
    got = {r.ch: (r.n, r.n_lines) for r in T.new_characters(labels, alphabet).collect()}
    counts = Counter("abca" + "ax")
    assert got == {"c": (counts["c"], 1), "x": (counts["x"], 1)}
