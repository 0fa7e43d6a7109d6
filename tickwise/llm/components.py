"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (long columns a and b); the root is the smallest node.

    Alternates two steps until nothing changes: every node passes the smallest
    node it sees on to its larger neighbours, then to its smaller ones. Each
    halves path lengths or better, so the number of steps grows with the
    logarithm of the longest path. A node with many neighbours is reduced to
    its minimum before the shuffle, and its edges are joined back to that
    minimum, which adaptive execution splits when they are many.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    seen = _digest(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours hang on to the smallest node seen.
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # Then a node and its smaller neighbours do.
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        joined = edges.join(least, "a")
        edges = stored(joined.select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "components")
        now = _digest(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = now
