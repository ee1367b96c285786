"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize


def _starred(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of each node to its smallest neighbour instead."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that it is connected with, for each node of ``edges`` (a, b).

    Two steps alternate until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the number of nodes. Edges
    with a null or from a node to itself are ignored.
    """
    edges = edges.select("a", "b").where("a != b")
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        now = tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(_starred(_starred(both, True), False), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
