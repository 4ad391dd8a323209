"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.sources.workspace import materialise, materialise_without_stats


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``high`` to a smaller ``low`` node to one per node, pointing to its component's minimum.

    The minimum node of a component has no outgoing edge. In each iteration, every node takes its smallest neighbour as
    its parent, the edge to the parent is shortcut to the grandparent, and all other edges are rewired to the parents
    of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and even long chains converge in few
    iterations. Parents are computed with partial aggregation and materialised before joining, so that Spark can split
    joins skewed by high-degree nodes. They are never broadcast, as each iteration would leave two more copies of them
    on the driver.
    """
    edges = materialise_without_stats(edges.select("high", "low"))
    while True:
        parents = materialise(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        ).hint("merge")
        edges_with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("low_parent", "low")
        next_edges = edges_with_parents.select(
            F.greatest(src, dst).alias("high"),
            F.least(src, dst).alias("low"),
            (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
        )
        next_edges = (
            next_edges.filter(F.col("high") != F.col("low"))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        next_edges = materialise_without_stats(next_edges)
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges
