"""Connected components of a graph that is kept as a distributed table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linealign.llm.batches import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node with its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours with the smallest of them; ``b < a`` in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has an edge.

    ``edges`` has the columns ``a`` and ``b``; order, repetitions and loops don't matter. Two
    alternating steps turn each component into a star around its smallest node, in a number
    of rounds that grows with the logarithm of its size. All grouping is by partial
    aggregation, so a node with very many neighbours is no burden for one task.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, last = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == last or not state[0]:
            break
        last = state
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
