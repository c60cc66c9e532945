"""Exact top-k search by inner product, implemented as a Voronoi kNN join.

A query's ranking depends only on its direction, and angular distance is a metric. Pivots partition
queries and candidates into Voronoi cells. Each cell is summarised by its query radius and the few
candidates that score highest against its pivot. By the triangle inequality, the summaries give a
lower bound on the k-th best score of every query in a cell. Neighbouring cells are grouped, each
candidate is replicated only to groups where it could reach that bound, and each group is searched
locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    row_number,
    xxhash64,
)

from daybreak.llm import batches, vectors
from daybreak.llm.sampling import bottom_k_sample
from daybreak.llm.tiles import map_tiles
from daybreak.scratch import stored

MAX_PIVOTS = 2_048
MAX_SUMMARY_VECTORS = 16_384

# The default group size is this factor times the square root of the query count. Larger groups
# reduce candidate replication; smaller groups reduce comparisons.
_GROUP_SCALE = 16

_ANGLE_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True, eq=False)
class CellBounds:
    """Per-cell pivot, query radius, lower bound on the k-th best score, and group id.

    Scores are normalised by query norm. A cell with no queries has an infinite lower bound.
    """

    pivots: np.ndarray
    radii: np.ndarray
    sure_scores: np.ndarray
    groups: np.ndarray

    def needed_by(self, candidates: np.ndarray) -> np.ndarray:
        """Return a candidate-by-group mask of where each candidate could be in a query's top k."""
        min_angles = np.maximum(_angles(candidates, self.pivots) - self.radii, 0)
        eligible = (
            _lengths(candidates)[:, None] * np.cos(min_angles) >= self.sure_scores
        )
        return np.logical_or.reduceat(
            eligible, np.flatnonzero(np.diff(self.groups, prepend=-1)), 1
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    group_queries: int | None = None,
    block_values: int = vectors.BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` candidates per query by highest inner product, excluding its own id.

    Vectors must contain integers (see ``vectors.quantize``); shorter vectors are zero-padded.
    Returns ``query_id``, a 1-based ``rank``, ``key`` and the exact ``score``, clamped to the range
    of a long. Ties go to the smaller id. Rows with a null id, vector or component are dropped, and
    other columns are ignored. Duplicate candidates are ranked separately; queries are deduplicated
    by id, keeping the minimum vector. Neither table is broadcast, so both may be large.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries = stored(
        _select_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    replicated, width = replicate_to_groups(
        unique_queries,
        stored(_select_valid_vectors(candidates, key, vector)),
        k,
        group_queries,
    )
    tile_top_k = map_tiles(
        replicated,
        by=["group"],
        spread_by=["id"],
        load=lit(width / block_values),
        step=partial(_search_tile, k=k, width=width),
        schema="query_id long, id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked = tile_top_k.withColumn("rank", row_number().over(rank_window))
    top_matches = ranked.filter(col("rank") <= k)
    return top_matches.select("query_id", "rank", col("id").alias(key), "score")


def replicate_to_groups(
    queries: DataFrame, candidates: DataFrame, k: int, group_queries: int | None
) -> tuple[DataFrame, int]:
    """Assign each query to a group and replicate candidates to the groups that may need them.

    Returns rows of ``id``, ``vector`` and ``group``, with queries flagged ``left`` and candidates
    ``right``, along with the maximum vector dimension.
    """
    combined = queries.selectExpr("*", "true AS `left`").union(
        candidates.selectExpr("*", "false")
    )
    num_rows, width = combined.agg(
        count("*"), greatest(F.max(F.size("vector")), lit(1))
    ).first()
    num_pivots = max(
        min(math.isqrt(num_rows), MAX_PIVOTS, MAX_SUMMARY_VECTORS // (k + 1)), 1
    )
    pivots = _choose_pivots(queries, num_pivots, width)
    sc = queries.sparkSession.sparkContext
    broadcast_pivots = sc.broadcast(pivots)

    def iter_matrices(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray]]:
        for batch in (
            batch[chunk]
            for batch in batch_iter
            for chunk in vectors.iter_row_chunks(len(batch), num_pivots)
        ):
            yield batches.batch_to_columns(batch), vectors.to_padded_matrix(
                batch["vector"], width
            )

    def assign_cells(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for columns, points in iter_matrices(batch_iter):
            angles = _angles(points, broadcast_pivots.value)
            norms = _lengths(points)
            # All candidates tie for a zero query vector, so use a radius that disables pruning.
            angle = np.where(norms > 0, angles.min(axis=1), np.pi)
            yield dict(
                columns, cell=angles.argmin(1), angle=angle, score=norms * np.cos(angle)
            )

    base_schema = "id long, vector array<long>, left boolean"
    assigned = stored(
        batches.map_partitions(
            combined,
            assign_cells,
            f"{base_schema}, cell int, angle double, score double",
        )
    )
    bounds = sc.broadcast(_compute_cell_bounds(assigned, pivots, k, group_queries))

    def assign_groups(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for columns, points in iter_matrices(batch_iter):
            candidate_mask = bounds.value.needed_by(points)
            query_mask = bounds.value.groups[
                np.asarray(columns["cell"]), None
            ] == np.arange(candidate_mask.shape[1])
            is_query = np.asarray(columns["left"])[:, None]
            yield dict(
                columns,
                groups=batches.mask_to_index_lists(
                    np.where(is_query, query_mask, candidate_mask)
                ),
            )

    routed = stored(
        batches.map_partitions(
            assigned, assign_groups, f"{base_schema}, groups array<int>"
        )
    )
    group = explode("groups").alias("group")
    right = (~col("left")).alias("right")
    return routed.select("id", "vector", "left", right, group), width


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    selected = df.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    if not selected.dtypes[1][1].endswith("int>"):
        raise ValueError(f"{vector} must hold integers; quantize it first")
    is_valid = col("id").isNotNull() & forall("vector", isnotnull)
    return selected.filter(is_valid).withColumn(
        "vector", col("vector").cast("array<long>")
    )


def _choose_pivots(queries: DataFrame, num_pivots: int, width: int) -> np.ndarray:
    """Sample normalised query vectors as pivots, in greedy nearest-neighbour order."""
    nonzero_queries = queries.filter(exists("vector", lambda x: x != 0))
    sample = bottom_k_sample(
        nonzero_queries, col("vector"), xxhash64("id"), num_pivots
    ) or [[1]]
    pivots = vectors.l2_normalise(vectors.to_padded_matrix(pa.array(sample), width))
    similarity, order = pivots @ pivots.T, [0]
    while len(order) < len(pivots):
        similarity[:, order[-1]] = -np.inf
        order.append(similarity[order[-1]].argmax())
    return pivots[order]


def _compute_cell_bounds(
    assigned: DataFrame, pivots: np.ndarray, k: int, group_queries: int | None
) -> CellBounds:
    sizes = np.zeros(len(pivots), int)
    radii = np.zeros(len(pivots))
    cell_stats = assigned.filter("left").groupBy("cell").agg(count("*"), F.max("angle"))
    for cell, size, radius in cell_stats.collect():
        sizes[cell], radii[cell] = size, radius + _ANGLE_TOLERANCE

    # The bound needs k + 1 candidates with distinct ids, since one may be the query itself.
    rank = row_number().over(Window.partitionBy("cell").orderBy(desc("score"), "id"))
    top_candidates = (
        assigned.filter("NOT left")
        .withColumn("rank", rank)
        .filter(col("rank") <= k + 1)
    )
    top_candidates = top_candidates.select("id", "vector").toArrow()
    unique_indices = np.unique(np.asarray(top_candidates["id"]), return_index=True)[1]
    summary_vectors = vectors.to_padded_matrix(
        top_candidates["vector"].take(unique_indices), pivots.shape[1]
    )

    lower_bounds = np.full(len(pivots), -np.inf)
    if len(summary_vectors) > k:
        for cells in vectors.iter_row_chunks(len(pivots), len(summary_vectors)):
            max_angles = np.minimum(
                _angles(summary_vectors, pivots[cells]) + radii[cells], np.pi
            )
            min_scores = _lengths(summary_vectors)[:, None] * np.cos(max_angles)
            lower_bounds[cells] = np.partition(min_scores, -k - 1, axis=0)[-k - 1]
        lower_bounds -= _ANGLE_TOLERANCE * np.abs(lower_bounds)
    lower_bounds[sizes == 0] = np.inf
    group_queries = group_queries or _GROUP_SCALE * math.isqrt(sizes.sum() + 1)
    groups = np.unique(
        (np.cumsum(sizes) - sizes) // group_queries, return_inverse=True
    )[1]
    return CellBounds(pivots, radii, lower_bounds, groups)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> batches.Columns:
    candidates = candidates.sort_by("id")
    query_ids = np.asarray(queries["id"])
    ids = np.asarray(candidates["id"])
    left, right = (
        vectors.to_padded_matrix(side["vector"], width)
        for side in (queries, candidates)
    )
    # float64 is exact for integers below 2 ** 53 and multiplies much faster than Python ints.
    fits_float64 = _lengths(left).max() * _lengths(right).max() < 2**52
    left, right = (
        side.astype(np.float64 if fits_float64 else object) for side in (left, right)
    )

    results = []
    for chunk in vectors.iter_row_chunks(len(left), len(right)):
        scores = np.clip(left[chunk] @ right.T, -_LONG.max, _LONG.max).astype(np.int64)
        scores[query_ids[chunk, None] == ids] = _LONG.min
        kth_score = np.partition(scores, -min(k, len(ids)), axis=1)[
            :, [-min(k, len(ids))]
        ]
        above = scores > kth_score
        tied = (scores == kth_score) & (kth_score > _LONG.min)
        remaining_slots = k - above.sum(axis=1, keepdims=True)
        row, column = np.nonzero(
            above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
        )
        results.append([query_ids[chunk][row], ids[column], scores[row, column]])
    return dict(zip(("query_id", "id", "score"), np.hstack(results)))


def _angles(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors.l2_normalise(points) @ pivots.T, -1, 1))


def _lengths(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points.astype(np.float64), axis=1)
