"""Behavioural customer segmentation using k-means on standardised features.

Clusters are initialised from the activity levels, and the most dispersed cluster is split until the
target count is reached. This needs no random seed, gives comparable clusters across dates, and can
only improve on the activity levels. MLlib's estimator is not used because it does not accept
initial clusters.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    from_json,
    lit,
    sqrt,
    stddev_pop,
    transform,
    zip_with,
)

from daybreak.errors import ConvergenceError
from daybreak.functions.numbers import signed_log
from daybreak.functions.rows import make_struct
from daybreak.operators.statistics import ACTIVITY_LEVELS, classify_activity_level
from daybreak.schema import FEATURES
from daybreak.scratch import materialize

Centroid = Sequence[float]

_MAX_ITERATIONS = 200

# Clustering has converged once at most this fraction of customers would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002

# A split places two centroids this many standard deviations either side of the cluster mean.
_SPLIT_OFFSET = 1e-3


def with_scaled_features(snapshot: DataFrame) -> DataFrame:
    """Add ``point``: the signed logarithm of each feature, scaled to zero mean and unit variance."""
    log_features = [signed_log(name) for name in FEATURES]
    moments = snapshot.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    scaled = (
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments)
    )
    return snapshot.withColumn("point", array(*scaled))


def find_segments(snapshot: DataFrame, num_segments: int) -> DataFrame:
    """Assign each customer a zero-based ``segment`` and the ``distance`` to its centroid.

    Produces ``num_segments`` segments, or one per distinct customer profile if there are fewer.
    ``snapshot`` is read several times, so it should be stored or materialized.
    """
    if num_segments < 1:
        raise ValueError("there must be at least one segment")
    initial_cluster = (
        classify_activity_level()
        if num_segments >= len(ACTIVITY_LEVELS)
        else lit("everyone")
    )
    customers = with_scaled_features(snapshot.withColumn("level", initial_cluster))
    points = materialize(customers.groupBy("level", "point").count())

    clusters = _measure(points, col("level"))
    if not clusters:
        return customers.selectExpr("customer_id", "0 AS segment", "0D AS distance")

    # Each iteration assigns points to the latest centroids and counts the reassignments. Once these
    # are within tolerance, return the assignment that produced those centroids.
    assignment = None
    for _ in range(_MAX_ITERATIONS):
        means = [cluster.mean for cluster in clusters]
        centroids = (
            _split_most_dispersed_cluster(clusters)
            if len(clusters) < num_segments
            else means
        )
        # Assignments are only comparable while the cluster IDs are unchanged.
        ids_unchanged = [cluster.group for cluster in clusters] == list(
            range(len(centroids))
        )
        new_assignment = _nearest_centroid(centroids)
        clusters = _measure(
            points, new_assignment, assignment if ids_unchanged else None
        )
        num_reassigned = sum(c.moved for c in clusters)
        num_customers = sum(c.customers for c in clusters)
        if ids_unchanged and num_reassigned <= _CONVERGENCE_TOLERANCE * num_customers:
            distance = sqrt(
                _squared_distance(_centroids_literal(means)[col("segment")])
            )
            assigned_df = customers.withColumn("segment", assignment)
            return assigned_df.select(
                "customer_id", "segment", distance.alias("distance")
            )
        assignment = new_assignment
    raise ConvergenceError(f"the segments did not settle in {_MAX_ITERATIONS} passes")


def _measure(
    points: DataFrame, assignment: Column, prev_assignment: Column | None = None
) -> list[Row]:
    """Compute the size, mean, mean square and reassignment count of each non-empty cluster."""

    def weighted_means(template: str) -> Column:
        terms = (template.format(f"point[{index}]") for index in range(len(FEATURES)))
        return array(*(expr(f"sum(count * {term}) / sum(count)") for term in terms))

    is_reassigned = (
        lit(False) if prev_assignment is None else prev_assignment != col("group")
    )
    cluster_stats = (
        points.withColumn("group", assignment)
        .groupBy("group")
        .agg(
            F.sum("count").alias("customers"),
            count("*").alias("profiles"),
            F.sum(col("count") * is_reassigned.cast("int")).alias("moved"),
            weighted_means("{0}").alias("mean"),
            weighted_means("{0} * {0}").alias("mean_square"),
        )
    )
    return sorted(cluster_stats.collect())


def _split_most_dispersed_cluster(clusters: list[Row]) -> list[Centroid]:
    """Return the centroids, splitting the most dispersed cluster on its highest-variance feature."""

    def variances(cluster: Row) -> list[float]:
        return [
            max(square - mean**2, 0.0)
            for mean, square in zip(cluster.mean, cluster.mean_square)
        ]

    splittable = [cluster for cluster in clusters if cluster.profiles > 1]
    if not splittable:
        return [cluster.mean for cluster in clusters]
    most_dispersed = max(
        splittable, key=lambda cluster: cluster.customers * sum(variances(cluster))
    )
    variance, split_dim = max(
        (value, index) for index, value in enumerate(variances(most_dispersed))
    )
    new_centroids = [list(most_dispersed.mean), list(most_dispersed.mean)]
    for centroid, sign in zip(new_centroids, (-1, 1)):
        centroid[split_dim] += sign * _SPLIT_OFFSET * variance**0.5
    return [
        cluster.mean for cluster in clusters if cluster is not most_dispersed
    ] + new_centroids


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    candidates = transform(
        _centroids_literal(centroids),
        lambda centroid, index: make_struct(
            distance=_squared_distance(centroid), number=index
        ),
    )
    return array_min(candidates)["number"]


def _squared_distance(centroid: Column) -> Column:
    diffs = zip_with("point", centroid, lambda a, b: a - b)
    return aggregate(diffs, lit(0.0), lambda total, diff: total + diff * diff)


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
