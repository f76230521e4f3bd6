"""Distributed connected components. The graph stays on the executors regardless of component size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack, when

from aircast.llm.groups import with_group_aggregates
from aircast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves are omitted.

    Each edge connects a `high` node to a `low` node. Large-star and small-star steps alternate until the graph is a
    star forest (Kiveris et al., 2014), which takes only a few iterations even for a long chain.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one (high, low) edge per non-root node, preserving the components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return node_stats.filter(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", smallest=(F.min, "neighbour")
    )
    larger_neighbours = with_min_neighbour.filter(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("high"), least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(
        edges, "high", "low", smallest=(F.min, "low")
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return with_min_neighbour.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()
