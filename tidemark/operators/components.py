"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). The number of edges never grows, and a chain of any length needs only a logarithmic number
of iterations. A node's neighbours are never collected into one list, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_aggregated
from tidemark.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node id it is connected to.

    ``edges`` must have two id columns. The smallest node of each component is omitted from the result.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_aggregated(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS least"))
    joined_df = join_aggregated(edges, min_neighbours, "high", "inner")
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the centre of a star or has exactly one edge, to its centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(outgoing) AS outgoing"), F.expr("count(*) AS degree")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()
