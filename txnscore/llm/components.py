"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.documents import settle
from txnscore.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each ``node`` with its ``component``, the minimum reachable id.

    The minimum id of a component has no output row. Each iteration makes a node's minimum neighbour its parent,
    reattaches the node to its grandparent, and rewrites its other edges as edges between parents. The edge count never
    grows and paths shrink by a constant factor, so few iterations are needed. Joins on the root of a large component
    are salted.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    ).filter("high > low")
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = lookup_join(edges, parents.toDF("low", "low_parent"), "low")
        with_parents = with_parents.join(parents.toDF("high", "high_parent"), "high")
        src = F.when(F.col("low") == F.col("high_parent"), F.col("high")).otherwise(
            F.col("high_parent")
        )
        dst = F.coalesce("low_parent", "low")
        rewired = with_parents.select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        edges = settle(rewired.filter("high > low").distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter("is_high AND degree > 1").count() == 0
