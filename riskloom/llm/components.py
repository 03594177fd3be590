"""Connected components of a graph with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.salting import join_salted
from riskloom.operators.joins import join_totals
from riskloom.sources.scratch import materialize, working_tables


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's edges, given as a 2 x N array, to a star forest with the same components.

    The smallest node in each component is its root, and every other node gets one edge to that root.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    star_edges = np.stack([nodes, nodes[parent]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``input_edges_df`` has the columns ``node`` and ``other``. Large-star and small-star steps alternate
    until the graph is a star forest (Kiveris et al., 2014), which takes a logarithmic number of
    iterations in practice, even on a path graph. Neighbours are only aggregated, never collected into lists.
    """
    oriented_edges_df = input_edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    with working_tables(input_edges_df.sparkSession) as checkpoint:
        edges_df = checkpoint(oriented_edges_df.filter("node != other").distinct())
        while True:
            neighbours_by_node = edges_df.union(
                edges_df.select("other", "node")
            ).groupBy("node")
            node_stats_df = checkpoint(
                neighbours_by_node.agg(
                    F.min("other").alias("lowest"), F.count("*").alias("n")
                )
            )
            if node_stats_df.filter("lowest < node AND n > 1").isEmpty():
                return materialize(edges_df.toDF("node", "component"))
            edges_df = checkpoint(small_star(large_star(edges_df, node_stats_df)))


def large_star(edges_df: DataFrame, node_stats_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint, ``other``, with its ``lowest`` neighbour if that is smaller.

    The join with ``node_stats_df`` is salted to handle skew: all edges of a component converge on its root.
    """
    reversed_edges_df = edges_df.selectExpr("other AS node", "node AS larger")
    joined_df = join_salted(
        reversed_edges_df, node_stats_df.select("node", "lowest"), "node", ["larger"]
    )
    return joined_df.selectExpr("larger AS node", "least(node, lowest) AS other")


def small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each ``node`` and all its smaller neighbours to the smallest of those neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("other").alias("lowest"))
    joined_df = join_totals(edges_df, min_neighbour_df, "node")
    return joined_df.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()
