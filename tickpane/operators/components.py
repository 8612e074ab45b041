"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpane.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the two-column ``edges``.

    The root is the component's smallest node. The number of iterations is logarithmic in component size.
    Adjacency lists are never collected: each step is a min aggregation and a join, and each iteration is materialised.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialise(
            _small_star(_large_star(directed_edges)), "components"
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    # Spark's skew join handling can split a high-degree node across tasks only if the other side is a plain table.
    min_neighbours = materialise(
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root"),
        "least",
    )
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(child_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child node has exactly one root and is not itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    node_degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n_links")
    )
    return node_degrees.filter(
        (F.col("has_root") == 1) & (F.col("n_links") > 1)
    ).isEmpty()
