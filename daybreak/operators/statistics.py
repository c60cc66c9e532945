"""Exact statistics of feature columns.

Quartiles, drift and predictive power all depend on the rank of every value. Each first aggregates
to value counts, which reduces most features to a few hundred rows, and then ranks the distinct
values using ``with_running_totals``, so no task ever holds a whole column. Every broadcast table
here has one row per report row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from daybreak.functions.numbers import finite_or_null
from daybreak.functions.rows import create_literal_df, labels, union_all, with_total
from daybreak.operators.comparison import in_consecutive_pairs
from daybreak.operators.joins import salted_join
from daybreak.operators.running import with_running_totals
from daybreak.schema import FEATURES
from daybreak.scratch import materialize

ACTIVITY_LEVELS = {
    "buying": "orders_cnt_30d > 0",
    "browsing": "sessions_cnt_30d > 0",
    "lapsed": "days_since_last_purchase >= 0",
    "inactive": "true",
}

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_features(
    snapshots: DataFrame, id_cols: Sequence[str] = (), columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot to ``id_cols``, ``feature`` and ``value``, replacing non-finite values with null."""
    unpivoted = snapshots.unpivot(list(id_cols), list(columns), "feature", "value")
    return unpivoted.withColumn("value", finite_or_null(col("value").cast("double")))


def describe_features(
    snapshot: DataFrame, columns: Sequence[str] = ("customer_id", *FEATURES)
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles, to two decimals."""
    value, count = col("value"), col("count")
    counts = (
        unpivot_features(snapshot, columns=columns)
        .dropna()
        .groupBy("feature", "value")
        .count()
    )
    ranked = with_running_totals(counts, ["feature"], ["value"], ["count"])
    totals = ranked.groupBy("feature").agg(
        F.sum(count).alias("value_count"),
        (F.sum(value * count) / F.sum(count)).alias("mean_value"),
    )
    sum_of_squares = F.sum(count * (value - col("mean_value")) ** 2)

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("running_count") > position, value))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("value_count") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    summary = (
        ranked.join(broadcast(totals), "feature")
        .groupBy(*totals.columns)
        .agg(
            sqrt(try_divide(sum_of_squares, col("value_count") - 1)).alias("std_value"),
            F.min("value").alias("min_value"),
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in _QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    all_features = labels(snapshot.sparkSession, feature=columns)
    return all_features.join(broadcast(summary), "feature", "left").select(
        col("feature").alias("column_name"),
        zeroifnull("value_count").alias("value_count"),
        *(bround(name, 2).alias(name) for name in summary.columns[2:]),
    )


def compute_drift(archive: DataFrame, folder_dates: Sequence[date]) -> DataFrame:
    """Measure the drift of each feature between consecutive snapshots.

    ``max_gap`` is the Kolmogorov-Smirnov distance: the largest gap between the two cumulative
    distributions. It is null if either snapshot has no finite value.
    """
    group_cols = ["earlier_date", "later_date", "feature"]
    value = col("value")
    is_later = col("folder_date") == col("later_date")
    counts = (
        in_consecutive_pairs(unpivot_features(archive, ["folder_date"]), folder_dates)
        .groupBy(*group_cols, "value")
        .agg(
            F.count(when(~is_later, value)).alias("earlier"),
            F.count(when(is_later, value)).alias("later"),
        )
    )
    sides = ("earlier", "later")
    ranked = with_running_totals(counts, group_cols, ["value"], sides)
    sample_sizes = ranked.groupBy(*group_cols).agg(
        *(F.sum(side).alias(f"{side}_count") for side in sides)
    )

    def to_fraction(count_col: str, side: str) -> Column:
        return try_divide(count_col, f"{side}_count")

    cdf_gap = F.abs(
        to_fraction("running_earlier", "earlier")
        - to_fraction("running_later", "later")
    )
    return (
        ranked.join(broadcast(sample_sizes), group_cols)
        .groupBy(*sample_sizes.columns)
        .agg(
            *(
                F.sum(value * to_fraction(side, side)).alias(f"{side}_mean")
                for side in sides
            ),
            F.max(cdf_gap).alias("max_gap"),
        )
    )


def compute_feature_auc(labelled: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC of each feature as a predictor of ``bought``.

    AUC is the fraction of buyer/non-buyer pairs in which the buyer's value is greater, with ties
    counting as half. It is derived from ranks without generating the pairs. Values are rounded to
    four decimals, so that floating-point error in a sum does not break a tie.
    """
    group_cols = ["run_date", "feature"]
    counts = (
        unpivot_features(labelled, ["run_date", "bought"])
        .groupBy(*group_cols, "value")
        .agg(
            count_if("bought").alias("buyers"), count_if(~col("bought")).alias("others")
        )
        .groupBy(*group_cols, F.round("value", 4).alias("value"))
        .agg(F.sum("buyers").alias("buyers"), F.sum("others").alias("others"))
    )
    mann_whitney_u = F.sum(col("buyers") * (col("running_others") - col("others") / 2))
    auc_scores = (
        with_running_totals(counts, group_cols, ["value"], ["others"])
        .groupBy(*group_cols)
        .agg(
            F.sum("buyers").alias("buyers"),
            F.sum("others").alias("non_buyers"),
            try_divide(
                mann_whitney_u, F.sum("buyers").cast("double") * F.sum("others")
            ).alias("auc"),
        )
    )
    grid = labels(labelled.sparkSession, run_date=run_dates, feature=FEATURES)
    return grid.join(broadcast(auc_scores), group_cols, "left").fillna(
        0, ["buyers", "non_buyers"]
    )


def compute_correlations(
    snapshot: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair; null if either is constant.

    Ranks are exact, based on values rounded to six decimals, and ties receive their average rank.
    Customers with identical features, like most inactive ones, are processed as one weighted row.
    """
    profiles = snapshot.groupBy(
        array(*columns).cast("array<double>").alias("values")
    ).count()
    profiles = materialize(
        profiles.withColumn("profile", monotonically_increasing_id())
    )
    feature_values = profiles.select(
        "profile", "count", posexplode("values").alias("place", "value")
    )
    feature_values = feature_values.withColumn("rounded", F.round("value", 6))
    weight = col("count")

    value_counts = feature_values.groupBy("place", "rounded").agg(
        F.sum(weight).alias("tied"), F.sum(weight * col("value")).alias("total")
    )
    value_counts = materialize(
        with_running_totals(value_counts, ["place"], ["rounded"], ["tied"])
    )
    feature_stats = value_counts.groupBy("place").agg(
        (F.sum("total") / F.sum("tied")).alias("mean"),
        F.sum("tied").alias("customers"),
        (F.count("*") > 1).alias("varies"),
    )
    # Centre values and ranks before multiplying to avoid catastrophic cancellation.
    centred = struct(
        "place",
        when(col("varies"), col("value") - col("mean")).alias("pearson"),
        expr("running_tied - (tied + customers) / 2 AS spearman"),
    )
    value_pairs = (
        salted_join(feature_values, value_counts, ["place", "rounded"], "profile")
        .join(broadcast(feature_stats), "place")
        .groupBy("profile", "count")
        .agg(sort_array(collect_list(centred)).alias("cells"))
        .withColumn("a", explode("cells"))
        .withColumn("b", explode(F.slice("cells", col("a.place") + 2, len(columns))))
    )

    def correlate(method: str) -> Column:
        a, b = col(f"a.{method}"), col(f"b.{method}")
        denominator = sqrt(F.sum(weight * a * a)) * sqrt(F.sum(weight * b * b))
        corr = finite_or_null(try_divide(F.sum(weight * a * b), denominator))
        return when(F.abs(corr) > 1, signum(corr)).otherwise(corr).alias(method)

    correlations = value_pairs.groupBy(
        col("a.place").alias("first"), col("b.place").alias("second")
    ).agg(F.sum(weight).alias("customers"), correlate("pearson"), correlate("spearman"))
    feature_pairs = create_literal_df(
        snapshot.sparkSession,
        [(*first, *second) for first, second in combinations(enumerate(columns), 2)],
        "first int, feature_a string, second int, feature_b string",
    )
    all_pairs = feature_pairs.join(broadcast(correlations), ["first", "second"], "left")
    return all_pairs.drop("first", "second").fillna(0, "customers")


def compute_cumulative_gains(scored: DataFrame) -> DataFrame:
    """Compute the cumulative gains curve: ``bought`` rows in the top 1 to 100 percent by ``score``.

    Tied rows that span a percentile boundary are allocated proportionally, with no tiebreak by id.
    Each score contributes to the percentile buckets it overlaps, which are then accumulated.
    """
    score_counts = scored.groupBy("score").agg(
        F.count("*").alias("size"), count_if("bought").alias("hits")
    )
    score_counts = materialize(
        with_running_totals(score_counts, [], [desc("score")], ["size"])
    )
    num_customers, num_buyers = score_counts.agg(F.sum("size"), F.sum("hits")).first()

    # Scale rank positions by 100 so that every percentile boundary is an integer.
    end = 100 * col("running_size")
    percent = col("percent")
    total = lit(num_customers or 1)
    start = end - 100 * col("size")
    overlapping_buckets = sequence(floor(start / total) + 1, ceil(end / total))
    rows_in_bucket = (
        least(end, percent * total) - greatest(start, (percent - 1) * total)
    ) / 100
    per_bucket = (
        score_counts.withColumn("percent", explode(overlapping_buckets))
        .groupBy("percent")
        .agg(
            F.sum(rows_in_bucket * col("hits") / col("size")).alias("buyers"),
            F.sum(rows_in_bucket * col("score")).alias("expected_buyers"),
        )
    )
    top_pct = col("top_pct")
    buyers = when(top_pct == 100, lit(num_buyers)).otherwise(F.sum("buyers"))
    recall = try_divide(buyers, lit(num_buyers))
    return (
        per_bucket.withColumn(
            "top_pct", explode(sequence(percent.cast("int"), lit(100)))
        )
        .groupBy(top_pct)
        .agg(
            (top_pct.cast("double") * total / 100).alias("customers"),
            buyers.alias("buyers"),
            F.sum("expected_buyers").alias("expected_buyers"),
            recall.alias("recall"),
            (recall * 100 / top_pct).alias("lift"),
        )
    )


def classify_activity_level() -> Column:
    """Return the first activity level whose condition matches a snapshot row."""
    return coalesce(
        *(when(expr(condition), level) for level, condition in ACTIVITY_LEVELS.items())
    )


def summarise_by_activity(snapshot: DataFrame) -> DataFrame:
    """Report customer count, share, mean behaviour and spend for each non-empty activity level."""
    segments = snapshot.groupBy(classify_activity_level().alias("segment")).agg(
        F.count("*").alias("customers"),
        avg("sessions_cnt_30d").alias("mean_sessions"),
        avg("view_to_cart_conv_30d").alias("mean_view_to_cart"),
        avg("cart_to_purchase_conv_30d").alias("mean_cart_to_purchase"),
        F.sum("orders_sum_usd_30d").alias("spend_usd"),
    )
    share = (col("customers") / col("everyone")).alias("customer_share")
    return with_total(segments, "customers", "everyone").select(
        "segment", "customers", share, *segments.columns[2:]
    )


def spot_check(snapshot: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` customers by id per segment: recent order, or no recent session."""
    segments = {
        "active": col("orders_cnt_30d") > 0,
        "inactive": col("sessions_cnt_30d") == 0,
    }
    return union_all(
        snapshot.filter(condition)
        .orderBy("customer_id")
        .limit(limit)
        .select(lit(name).alias("segment"), "*")
        for name, condition in segments.items()
    )
