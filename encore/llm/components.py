"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)``: the smallest node that each node can reach.

    ``edges`` has two integer columns of one type; direction, repeats and self
    loops do not matter, and edges with a null end are ignored. Nodes that are
    only in self loops get no row. Alternating star contraction needs a number of
    rounds that grows with the logarithm of the graph; every round is
    checkpointed, so a lost executor costs at most one round.
    """
    a, b = edges.columns
    found = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = None
    while True:
        now = found.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return found.select(F.col("u").alias("node"), F.col("v").alias("root")).union(found.select("v", "v").distinct())
        state = now
        found = _small_star(_large_star(found).distinct()).distinct().checkpoint()
