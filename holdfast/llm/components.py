"""Connected components of an edge list, computed either locally within a task or across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import Materializer


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, so a task can emit a spanning forest instead of all pairs."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one edge from each node to the smallest node in its component.

    That smallest node has no row of its own. In each iteration a node's smallest neighbour becomes its parent; the
    parent edge is shortcut to the grandparent, and every other edge moves to the parents of its endpoints (Liu and
    Tarjan, 2019). The edge count never grows, and path lengths halve in each iteration. Both sides of the joins are
    materialized, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    oriented_df = edges_df.filter("node != root").selectExpr(
        "greatest(node, root) as node", "least(node, root) as root"
    )
    edges_df = materializer(oriented_df.distinct().withColumn("moved", F.lit(True)))
    while edges_df.agg(F.bool_or("moved")).first()[0]:
        parents_df = materializer(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        rewired_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "above"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) as one",
                "coalesce(above, root) as other",
                "root != parent or above is not null as moved",
            )
            .filter("one != other")
        )
        endpoints = F.greatest("one", "other").alias("node"), F.least(
            "one", "other"
        ).alias("root")
        edges_df = materializer(
            rewired_df.groupBy(*endpoints).agg(F.bool_and("moved").alias("moved"))
        )
    return edges_df.drop("moved")


def with_component_roots(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each ``node``'s component ``root``, which is the node itself if it is the smallest in its component."""
    return nodes_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
