"""Approximate aggregations using mergeable sketches, where exact results need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    zeroifnull,
)

from daybreak.functions.rows import make_struct, aggregate_to_rows, with_total
from daybreak.functions.times import RunDate, format_epoch_day, day_number, to_epoch_day
from daybreak.operators.statistics import unpivot_features
from daybreak.operators.windows import in_window
from daybreak.schema import SNAPSHOT_WINDOWS, ShopTable

# Log2 of the sketch sizes. They give standard errors of 0.8% and 1.1%.
_GLOBAL_BITS = 14
_PER_CUSTOMER_BITS = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_500

# A large table has too many partitions for one task to merge a sketch from each.
_MERGE_GROUPS = 500
_MAX_COUNTER_SETS = 20_000


def key_cardinality(raw: DataFrame, table: ShopTable) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each id column.

    A theta sketch keeps the smallest hashes, so duplicates and row order never change its estimate.
    """
    partial_sketches = raw.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        *(
            make_struct(
                rows=count(name), sketch=theta_sketch_agg(name, _GLOBAL_BITS)
            ).alias(name)
            for name in table.ids
        )
    )

    def estimate_distinct(name: str) -> Column:
        sketch = theta_union_agg(f"{name}.sketch", _GLOBAL_BITS)
        return make_struct(
            table_name=lit(table.name),
            column_name=lit(name),
            non_null_rows=zeroifnull(F.sum(f"{name}.rows")),
            approx_distinct=theta_sketch_estimate(sketch),
        )

    return aggregate_to_rows(partial_sketches, map(estimate_distinct, table.ids))


def estimate_distinct_products(
    customers: DataFrame,
    events: DataFrame,
    run_date: RunDate,
    window_days: Sequence[int],
) -> DataFrame:
    """Estimate each customer's distinct products in each window and over all prepared events."""
    window_filters = {
        f"{days}d": in_window("event_time", day_number(run_date), days)
        for days in window_days
    }
    window_filters["all"] = lit(True)

    def estimate_distinct(condition: Column) -> Column:
        sketch = hll_sketch_agg(when(condition, col("product_id")), _PER_CUSTOMER_BITS)
        return hll_sketch_estimate(sketch)

    estimates = (
        events.filter(col("product_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *(
                estimate_distinct(cond).alias(f"approx_products_{name}")
                for name, cond in window_filters.items()
            )
        )
    )
    all_customers = customers.select("customer_id").join(
        estimates, "customer_id", "left"
    )
    return all_customers.fillna(0, estimates.columns[1:])


def estimate_active_customers(
    sessions: DataFrame, window_days: Sequence[int] = SNAPSHOT_WINDOWS
) -> DataFrame:
    """For every date with a recent session, estimate the distinct visitors in each window.

    Sessions are aggregated into one sketch per day; only the sketches are replicated for each date.
    """
    max_days = max(window_days)
    daily_sketches = (
        sessions.filter(col("customer_id").isNotNull())
        .groupBy(to_epoch_day("start_time").alias("day"))
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg("customer_id", _GLOBAL_BITS).alias("visitors"),
        )
    )

    def estimate_distinct(days: int) -> Column:
        sketch = hll_union_agg(when(col("age") <= days, col("visitors")))
        return hll_sketch_estimate(sketch).alias(f"approx_customers_{days}d")

    return (
        daily_sketches.withColumn("age", explode(sequence(lit(1), lit(max_days))))
        .groupBy(format_epoch_day(col("day") + col("age")).alias("run_date"))
        .agg(
            F.sum("sessions").alias(f"sessions_{max_days}d"),
            *map(estimate_distinct, window_days),
        )
    )


def estimate_feature_quantiles(
    archive: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the finite values of each feature in each stored snapshot."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        unpivot_features(archive, ["folder_date"])
        .groupBy("folder_date", "feature")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .withColumn("approx_value", get("estimates", "place"))
        .select("folder_date", "feature", "pct", "value_count", "approx_value")
    )


def find_frequent_values(df: DataFrame, column: str, percent: float) -> DataFrame:
    """Return the values making up at least ``percent`` of a column's non-null rows, with counts.

    The first pass uses a fixed number of counters (Misra-Gries) to find a superset of these heavy
    hitters. The second pass counts only those candidates. Neither pass shuffles the column.
    """
    if not 0.1 <= percent <= 100:
        raise ValueError("percent must lie between 0.1 and 100")
    values = df.select(col(column).alias("value")).dropna()
    # Halving the support gives at most 200 / percent candidates and avoids borderline misses.
    freq_items = values.coalesce(_MAX_COUNTER_SETS).stat.freqItems(
        ["value"], percent / 200
    )
    candidates = freq_items.select(explode("value_freqItems").alias("key_value"))
    # Non-candidate values are counted together under a null key.
    counts = (
        values.join(broadcast(candidates), col("value") == col("key_value"), "left")
        .groupBy("key_value")
        .agg(count("*").alias("approx_rows"))
    )
    return (
        with_total(counts, "approx_rows", "non_null_rows")
        .filter(col("approx_rows") * 100 >= col("non_null_rows") * percent)
        .filter(col("key_value").isNotNull())
        .select("key_value", "non_null_rows", "approx_rows")
    )
