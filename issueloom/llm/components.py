"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saved import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); nodes of one component get one value.

    Every round merges each node into its smallest neighbour and keeps the edges between merged
    nodes. With node numbers that are hashes, a round removes a fixed share of the nodes, so rounds
    grow with the logarithm of the graph. No node's edges are gathered in one place."""
    edges = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")).withColumnRenamed("a", "was"))
        labels = written(labels.join(into, F.col("component") == F.col("was"), "left")
                       .select("node", F.coalesce("into", "component").alias("component")))
        moved = (edges.join(into, F.col("a") == F.col("was")).select(F.col("into").alias("a"), "b")
                 .join(into, F.col("b") == F.col("was")).select("a", F.col("into").alias("b")))
        edges = written(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels
