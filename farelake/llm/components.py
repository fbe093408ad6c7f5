"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of the edges (a, b); the root is a component's smallest node.

    Rounds of two steps run until nothing changes: each node's larger neighbours are tied to its
    smallest neighbour, then its smaller ones are. Both keep components whole, and the rounds grow
    with the logarithm of the graph. Hubs are reduced by minima, so no node's edges meet in one place.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Ties v to the smallest node at u, for pairs (u, v)."""
        least = pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        tied = pairs.join(least, "u")
        if larger:
            tied = tied.filter("v > u").select(F.col("v").alias("a"), F.col("least").alias("b"))
        else:
            tied = tied.select(F.col("v").alias("a"), F.col("least").alias("b")).unionByName(
                least.select(F.col("u").alias("a"), F.col("least").alias("b")))
        return tied.filter("a <> b").distinct()

    now = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "component-edges")
    mark = None
    while True:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        wide = written(star(both, True), "component-edges")
        now = written(star(wide.select(F.col("a").alias("u"), F.col("b").alias("v")), False), "component-edges")
        last, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last == mark:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
