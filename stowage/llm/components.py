"""Distributed connected components, computed without collecting nodes or edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from stowage.llm.storage import Workspace


def connected_components(
    workspace: Workspace, edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has endpoint columns ``a`` and ``b``. ``roots`` is an optional previous result to
    merge the edges into. Each iteration hooks every tree under its smallest neighbour and then
    applies path compression. Every two iterations at least halve the number of trees that still
    have an edge. Minima are partially aggregated before the shuffle, and every join is between
    materialized tables so that Spark can split the skewed partitions of high-degree nodes.
    """
    while True:
        if roots is not None:
            edges = with_root(with_root(edges, roots, "a", "a"), roots, "b", "b")
        canonical_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, n_edges = workspace.store_and_count(
            canonical_edges.where("a < b").distinct()
        )
        new_parents = edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        if not n_edges:
            return new_parents if roots is None else roots
        roots = _compress_paths(
            workspace, new_parents if roots is None else roots.unionByName(new_parents)
        )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of the node in ``node_col``, defaulting to the node itself."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")


def _compress_paths(workspace: Workspace, parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, halving the tree height each iteration."""
    parents, changed = workspace.store(parents), True
    while changed:
        grandparents = parents.select(
            col("node").alias("root"), col("root").alias("higher")
        )
        joined = parents.join(grandparents, "root", "left")
        joined, changed = workspace.store_and_count(joined, col("higher").isNotNull())
        parents = joined.select("node", coalesce("higher", "root").alias("root"))
    return parents
