"""Test that the range and top-k joins match brute force while pruning comparisons."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct, lit

from daybreak.llm import search, vectors
from daybreak.llm.embedding_dedup import assign_cells, near_duplicates
from tests.llm.corpora import (
    collect_in_parallel,
    to_sorted_tuples,
    reference_connected_components,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = (
    None,
    [1.0, None, 0.0],
    [math.nan, 1.0, 0.0],
    [-math.inf, 1.0, 0.0],
)


def generate_embeddings():
    """Generate 3D embeddings, so many similar pairs cross cell boundaries and form chains."""
    rng = np.random.default_rng(5)
    cluster = [0.3, -2.0, 0.1] + rng.normal(size=(150, 3)) / 8
    points = [
        *rng.normal(size=(500, 3)).tolist(),
        *cluster.tolist(),
        *[[0.5, 0.5, 0.5]] * 100,
    ]
    rows = [(point, int(rng.choice([1, 1, 1, 2]))) for point in points]
    # The first two have a cosine similarity of exactly 0.98.
    edge_cases = (
        [7.0, 1.0, 0.0],
        [7.0, 0.0, 1.0],
        [0.0, 2.0],
        [0.0, 1.0, 0.0],
        [0.0] * 3,
        [0.0] * 3,
        [],
    )
    rows += [(point, 3) for point in (*edge_cases, *INVALID_EMBEDDINGS)] + [
        ([1.0, 1.0, 1.0], None)
    ] * 2
    rows = [(int(n), *row) for n, row in zip(rng.permutation(len(rows)) - 9, rows)]
    return [*rows, rows[0], (None, [7.0, 1.0, 0.0], 3)]


ROWS = generate_embeddings()


def pad_vector(point):
    is_valid = point is not None and all(
        x is not None and math.isfinite(x) for x in point
    )
    return [*point, 0, 0, 0][:3] if is_valid else None


@pytest.fixture(scope="module")
def runs(spark):
    conflicting_cols = dict.fromkeys(
        ["id", "vector", "cell", "score", "kept"], lit("mine")
    )
    df = spark.createDataFrame(ROWS, SCHEMA).withColumns(conflicting_cols)
    quantized_df = df.withColumn("embedding", vectors.quantize(col("embedding"), 8))
    extreme_rows = [(1, [2**31 + 1, 1]), (2, [2**31 - 1, 0]), (3, [2**62, 2**62])]
    extreme_df = spark.createDataFrame(
        extreme_rows, "vec_id long, embedding array<long>"
    )
    variants = {
        "range": lambda: near_duplicates(df),
        "range in tiles": lambda: near_duplicates(df, block_values=210),
        "range of nothing": lambda: near_duplicates(df.limit(0)),
        "top": lambda: search.top_k(quantized_df, quantized_df, 5),
        "top in tiles": lambda: search.top_k(
            quantized_df, quantized_df, 5, group_queries=40, block_values=90
        ),
        "top of few": lambda: search.top_k(
            extreme_df.filter("vec_id = 1"), extreme_df, 5
        ),
        "top of nothing": lambda: search.top_k(
            quantized_df.limit(0), quantized_df.limit(0), 5
        ),
    }
    return collect_in_parallel(spark, variants)


@pytest.mark.parametrize("variant", ["range", "range in tiles"])
def test_neighbour_counts_and_clusters_match_brute_force(runs, variant):
    ids = [row[0] for row in ROWS]
    labels = np.array([row[2] for row in ROWS], float)
    points = np.array(
        [n is not None and pad_vector(point) or [0, 0, 0] for n, point, _ in ROWS]
    )
    squared_norms = np.square(points).sum(axis=1)
    with np.errstate(invalid="ignore"):
        adjacency = (
            points @ points.T / np.sqrt(np.outer(squared_norms, squared_norms)) >= 0.98
        )
    adjacency &= (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    clusters = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    expected = [
        (n, int(row.sum()), clusters[n], clusters[n] == n)
        for n, row in zip(ids, adjacency)
    ]
    assert to_sorted_tuples(runs[variant]) == to_sorted_tuples(expected)


@pytest.mark.parametrize("variant", ["top", "top in tiles"])
def test_top_k_neighbours_match_brute_force(runs, variant):
    valid_rows = [
        (n, pad_vector(point))
        for n, point, _ in ROWS
        if n is not None and pad_vector(point)
    ]
    ids = [n for n, _ in valid_rows]
    points = np.floor(8 * np.array([p for _, p in valid_rows])).astype(int)
    expected = []
    for query_id, scores in dict(zip(ids, (points @ points.T).tolist())).items():
        nearest = sorted((-score, n) for score, n in zip(scores, ids) if n != query_id)[
            :5
        ]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(nearest, 1)
        ]
    assert to_sorted_tuples(runs[variant]) == to_sorted_tuples(expected)


def test_large_scores_are_exact_and_saturate_at_long_max(runs):
    assert to_sorted_tuples(runs["top of few"]) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 2**62 - 1),
    ]


def test_empty_input_returns_no_rows(runs):
    assert runs["range of nothing"] == runs["top of nothing"] == []


def test_only_boundary_vectors_are_replicated_to_other_cells():
    points = vectors.l2_normalise(np.random.default_rng(1).normal(size=(2_000, 3)))
    _, cell_mask = assign_cells(points, np.full(2_000, 20), points[:20], radius=0.05)
    assert 1 < cell_mask.sum(axis=1).mean() < 1.3


def test_clustered_candidates_are_replicated_to_few_groups(spark):
    rng = np.random.default_rng(2)
    centroids = 1_000 * np.eye(12, dtype=int)
    points = centroids[np.arange(2_400) % 12] + rng.integers(20, size=(2_400, 12))
    df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, vector array<long>"
    )
    replicated_df, _ = search.replicate_to_groups(df, df, k=5, group_queries=200)
    num_copies, num_groups = (
        replicated_df.filter("right").agg(count("*"), count_distinct("group")).first()
    )
    assert num_groups >= 10 and num_copies < 0.3 * num_groups * len(points)
