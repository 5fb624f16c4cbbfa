"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint


def components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (columns a, b; integers) the smallest node it is connected to.

    Returns (node, component). Alternating star steps hang every node under
    smaller and smaller neighbours until nothing changes, in about log(n) rounds.
    A step only needs each node's smallest neighbour, so the neighbours of a
    node are never gathered in one place.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        # pairs (u, v) -> (v, smallest neighbour of u)
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return pairs.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a <> b").distinct())
    before = None
    while before != (now := state(edges)):
        before = now
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = hang(large)
        edges = checkpoint(small.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b")
                           .union(small.select("u", "m")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
