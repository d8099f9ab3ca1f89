"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so skew from a node with millions of edges is handled by map-side aggregation
and adaptive query execution. The edge count never grows, and the algorithm converges in O(log^2 n) steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.staging import materialise


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return materialise(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the smallest reachable id. That smallest node itself is omitted.

    `edges` has two id columns. Edges are undirected and may contain duplicates.
    """
    graph = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    while True:
        graph = materialise(graph.filter("node != parent").distinct())
        if _is_star_forest(graph):
            return graph.toDF("node", "component")
        grandparents = _get_min_parents(graph).withColumnRenamed("node", "parent")
        large_star = graph.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
        with_min_parent = large_star.join(_get_min_parents(large_star), "node")
        graph = with_min_parent.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
