"""Connected components of an edge list. Each edge is a row of ``id`` and a smaller ``parent``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from daybreak.scratch import stored

EDGE_SCHEMA = "id long, parent long"


def with_components(df: DataFrame, id_col: str, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id reachable from ``id_col``, including the id itself."""
    roots_df = find_connected_components(edges_df).toDF(id_col, "component_id")
    return df.join(roots_df, id_col, "left").withColumn(
        "component_id", coalesce("component_id", id_col)
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one edge from each non-root id to its root, the smallest id in its component.

    Each iteration attaches every id to its smallest neighbour, compresses the resulting trees and
    continues with the edges between their roots. The number of iterations is logarithmic, and each
    result is materialised.
    """
    edges_df = stored(_orient_edges(edges_df))
    roots_df = None
    while True:
        forest_df = _compress_paths(
            stored(edges_df.groupBy("id").agg(F.min("parent").alias("parent")))
        )
        roots_df = (
            forest_df
            if roots_df is None
            else stored(
                _replace_with_parent(roots_df, "parent", forest_df).union(forest_df)
            )
        )
        contracted_df = _replace_with_parent(
            _replace_with_parent(edges_df, "id", forest_df), "parent", forest_df
        )
        edges_df = stored(_orient_edges(contracted_df).distinct())
        if edges_df.isEmpty():
            return roots_df


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge per non-root id, preserving connectivity."""
    ids = np.union1d(src, dst)
    src = np.searchsorted(ids, src)
    dst = np.searchsorted(ids, dst)
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return ids[non_roots], ids[roots[non_roots]]


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_cols = ("id", "parent")
    no_self_loops_df = edges_df.filter(col("id") != col("parent"))
    return no_self_loops_df.select(
        greatest(*endpoint_cols), least(*endpoint_cols)
    ).toDF(*endpoint_cols)


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Halve the tree depth by pointer jumping until every id points at its root."""
    while True:
        compressed_df = stored(
            _replace_with_parent(
                forest_df.withColumn("before", col("parent")), "parent", forest_df
            )
        )
        if compressed_df.filter(col("parent") != col("before")).isEmpty():
            return forest_df
        forest_df = compressed_df.drop("before")


def _replace_with_parent(
    edges_df: DataFrame, endpoint_col: str, forest_df: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its parent in ``forest_df``, if it has one.

    Both join sides come directly from a shuffle, so adaptive query execution can split the skewed
    partitions of a very large component.
    """
    joined_df = edges_df.join(
        forest_df.toDF(endpoint_col, "above"), endpoint_col, "left"
    )
    return joined_df.withColumn(endpoint_col, coalesce("above", endpoint_col)).select(
        *edges_df.columns
    )
