"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from barflow.cluster import checkpoint
from barflow.operators.skew import balanced_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its component.

    `edge_list` has two columns of node IDs. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so even a long chain converges in few
    iterations, the edge count never grows, and no node's adjacency list is collected in a single task.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = checkpoint(edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "name")
    )
    node_stats = endpoints.groupBy("name").agg(
        count("*").alias("n_edges"), F.max("has_root").alias("has_root")
    )
    return node_stats.filter((col("has_root") == 1) & (col("n_edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = balanced_join(edges, min_neighbours, ["root"], "left")
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        balanced_join(edges, min_neighbours, ["node"])
        .select(child_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
