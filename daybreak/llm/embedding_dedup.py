"""Near-duplicate detection for embeddings, using an exact metric range join.

On the unit sphere, a cosine threshold is equivalent to a distance threshold. Pivots partition each
label's vectors into Voronoi cells. A vector is replicated to another cell only if the triangle
inequality allows a match there, and replication goes one way for each pair of cells. Cells are then
joined independently. The choice of pivots affects only the number of comparisons, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    least,
    lit,
    size,
    sqrt,
    when,
    xxhash64,
)

from daybreak.llm import batches, vectors
from daybreak.llm.components import EDGE_SCHEMA, build_spanning_forest, with_components
from daybreak.llm.sampling import bottom_k_sample
from daybreak.llm.tiles import map_tiles
from daybreak.operators.joins import salted_join
from daybreak.scratch import stored

MAX_PIVOTS = 2_048

# A label with n distinct vectors is partitioned into sqrt(n / _CELL_SCALE) cells.
_CELL_SCALE = 48
_ROUNDING_TOLERANCE = 1e-7


def near_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    block_values: int = vectors.BLOCK_VALUES,
) -> DataFrame:
    """Cluster rows with the same ``label_col`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``id_col``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest reachable id) and ``kept`` (whether it has that id).
    Other columns are ignored. A row has no matches if its id, label or vector is null, or if the
    vector is zero or has a null or non-finite element. Shorter vectors are zero-padded. Duplicate
    rows match each other, and rows with the same id belong to the same component.

    Identical vectors are deduplicated before comparison, and each task emits match counts and a
    spanning forest instead of all matching pairs.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    vectors_df = embeddings_df.select(
        col(id_col).cast("long").alias("id"),
        (col(label_col) if label_col else lit(0)).alias("label"),
        col(vector_col).alias("vector"),
    )
    is_valid = col("id").isNotNull() & col("label").isNotNull()
    is_valid &= vectors.is_finite(col("vector")) & exists("vector", lambda x: x != 0)
    hashes = (xxhash64(lit(seed), "label", "vector") for seed in (1, 2))
    vectors_df = vectors_df.withColumn(
        "digest", when(is_valid, concat_ws(":", *map(F.hex, hashes)))
    )
    distinct_df = stored(
        vectors_df.filter(col("digest").isNotNull())
        .groupBy("label", "digest")
        .agg(
            *map(
                expr, ["min(id) AS id", "count(*) AS copies", "first(vector) AS vector"]
            )
        )
    )

    replicated_df, width = _replicate_to_cells(
        distinct_df, math.sqrt(2 - 2 * threshold)
    )
    matches_df = stored(
        map_tiles(
            replicated_df,
            by=["label", "cell"],
            spread_by=["digest"],
            load=lit(width / block_values),
            step=partial(_join_tile, threshold=threshold, width=width),
            schema=f"digest string, n_links long, {EDGE_SCHEMA}",
        )
    )

    duplicate_counts_df = distinct_df.select(
        "digest", (col("copies") - 1).alias("n_links"), "id"
    )
    match_counts_df = (
        duplicate_counts_df.unionByName(matches_df.drop("parent"))
        .groupBy("digest")
        .agg(F.sum("n_links").alias("n_links"), F.min("id").alias("parent"))
        .filter("n_links > 0")
    )
    with_counts_df = stored(
        salted_join(
            stored(vectors_df.select("id", "digest")),
            match_counts_df,
            ["digest"],
            "id",
            "left",
        )
    )
    edges_df = with_counts_df.select("id", "parent").unionByName(
        matches_df.select("id", "parent")
    )
    return with_components(with_counts_df, "id", edges_df).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def assign_cells(
    points: np.ndarray, n_cells: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's primary cell and a mask of all the cells it is assigned to.

    The primary cell is that of the nearest of the first ``n_cells`` pivots. Any point in another
    cell lies beyond the hyperplane bisecting the two pivots, so by the triangle inequality the
    distance to that hyperplane is a lower bound on the distance to the point.
    """
    cell_ids = np.arange(min(n_cells.max(), len(pivots)))
    similarities = np.where(
        cell_ids < n_cells[:, None], points @ pivots[cell_ids].T, -np.inf
    )
    primary_cell = similarities.argmax(axis=1)[:, None]
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[primary_cell[:, 0]] @ pivots[cell_ids].T, 0)
    )
    within_radius = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= radius * pivot_distances + _ROUNDING_TOLERANCE
    )
    # Alternate the replication direction between cell pairs to balance replicas across cells.
    is_replica_target = (cell_ids > primary_cell) == (
        (cell_ids + primary_cell) % 2 == 1
    )
    return primary_cell[:, 0], (cell_ids == primary_cell) | (
        within_radius & is_replica_target
    )


def _replicate_to_cells(distinct_df: DataFrame, radius: float) -> tuple[DataFrame, int]:
    """Return one row per vector and assigned cell, plus the maximum vector dimension.

    ``left`` is true in the vector's primary cell.
    """
    n_cells = least(ceil(sqrt(count("*") / _CELL_SCALE)), lit(MAX_PIVOTS))
    label_stats_df = stored(
        distinct_df.groupBy("label").agg(
            n_cells.alias("cells"), F.max(size("vector")).alias("width")
        )
    )
    max_cells, width = (
        value or 1
        for value in label_stats_df.agg(F.max("cells"), F.max("width")).first()
    )
    sampled_vectors = bottom_k_sample(
        distinct_df, col("vector"), xxhash64("digest"), max_cells
    )
    pivots = vectors.l2_normalise(
        vectors.to_padded_matrix(
            pa.array(sampled_vectors, pa.list_(pa.float64())), width
        )
    )
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(pivots)

    def assign_partition_cells(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for chunk in (
            batch[row_slice]
            for batch in record_batches
            for row_slice in vectors.iter_row_chunks(len(batch), max_cells)
        ):
            points = vectors.l2_normalise(
                vectors.to_padded_matrix(chunk["vector"], width)
            )
            primary_cell, cell_mask = assign_cells(
                points, np.asarray(chunk["cells"]), broadcast_pivots.value, radius
            )
            yield batches.batch_to_columns(
                chunk, home=primary_cell, cells=batches.mask_to_index_lists(cell_mask)
            )

    with_cell_counts_df = distinct_df.join(label_stats_df.drop("width"), "label")
    schema = f"{distinct_df.schema.toDDL()}, home int, cells array<int>"
    assigned_df = stored(
        batches.map_partitions(with_cell_counts_df, assign_partition_cells, schema)
    )
    exploded_df = assigned_df.select(
        *distinct_df.columns, "home", explode("cells").alias("cell")
    )
    join_sides = {"left": col("cell") == col("home"), "right": lit(True)}
    return exploded_df.withColumns(join_sides), width


def _join_tile(
    homes: pa.Table, others: pa.Table, threshold: float, width: int
) -> batches.Columns:
    """Count matches for a cell's primary and replicated vectors, and build their spanning forest."""
    left, right = (
        vectors.rescale_rows(vectors.to_padded_matrix(t["vector"], width))
        for t in (homes, others)
    )
    left_sq_norms, right_sq_norms = (
        np.square(side).sum(axis=1) for side in (left, right)
    )
    combined = pa.concat_tables([homes, others])
    ids = np.asarray(combined["id"])
    copy_counts = np.asarray(combined["copies"])
    digest_idx = np.asarray(pc.index_in(combined["digest"], combined["digest"]))
    # A pair of primary vectors appears in both orders, so count it only for the left vector.
    should_count = np.asarray(pc.not_equal(combined["home"], combined["cell"])).copy()
    should_count[: len(homes)] = True

    match_counts = np.zeros(len(combined), np.int64)
    forest = np.empty((2, 0), np.int64)
    for row_slice in vectors.iter_row_chunks(len(left), len(right)):
        cosines = (
            left[row_slice]
            @ right.T
            / np.sqrt(np.outer(left_sq_norms[row_slice], right_sq_norms))
        )
        pairs = np.array(np.nonzero(cosines >= threshold)) + [
            [row_slice.start],
            [len(left)],
        ]
        pairs = pairs[:, digest_idx[pairs[0]] != digest_idx[pairs[1]]]
        np.add.at(match_counts, pairs.ravel(), copy_counts[pairs[::-1].ravel()])
        forest = np.array(build_spanning_forest(*np.hstack([forest, ids[pairs]])))

    parent_by_id = dict(forest.T.tolist())
    matched_idx = np.flatnonzero(match_counts)
    return {
        "digest": combined["digest"].take(matched_idx),
        "n_links": (match_counts * should_count)[matched_idx],
        "id": ids[matched_idx],
        "parent": [parent_by_id.get(vec_id) for vec_id in ids[matched_idx].tolist()],
    }
