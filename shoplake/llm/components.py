"""Connected components of a graph given as edges, by repeated star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger (upward) or smaller neighbours to the least node among them all.

    The least neighbour is found by aggregation and joined back from a stored table, so that a node
    with very many neighbours is spread over tasks.
    """
    pairs = edges.union(edges.select("b", "a")) if upward else edges
    least = cut_lineage(pairs.groupBy("a").agg(F.min("b").alias("least")))
    joined = pairs.join(least.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a"))
    root = F.least("a", "least")
    if upward:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), root.alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), root.alias("b")).where("a > b").union(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the least node reachable, for every node that isn't itself the least.

    `edges` has two comparable columns without NULLs; direction, repeats and loops don't matter.
    """
    a, b = edges.columns
    current = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current, before = cut_lineage(current), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = cut_lineage(_stars(cut_lineage(_stars(current, True)), False))
