"""Connected components of a graph given as links, by joins alone.

Every node hands its neighbours the smallest node it knows. Two steps alternate until nothing
changes: a node's larger neighbours move to the smallest node around it, then a node and its smaller
neighbours do. Each graph ends as stars around the smallest node of each component. The smallest
neighbour is found by an aggregation that combines before the shuffle, and it is written before the
join, so Spark can split the rows of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.workspace import written


def settled(edges: DataFrame) -> bool:
    """Whether every node of ``edges(high, low)`` points to one other node, which points to none."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(edges.select("low", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).filter("up > 1 OR (up = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Loops, repeated links and links with a null end are ignored.
    """
    edges = written(
        links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    while not settled(edges):
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
        least = written(both.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("least")), "links")
        edges = written(
            both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(),
            "links",
        )
        least = written(edges.groupBy("high").agg(F.min("low").alias("least")), "links")
        moved = edges.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = written(moved.union(least).distinct(), "links")
    return edges.toDF("node", "component").union(edges.select("low", "low").distinct())
