"""Jobs that compute features: the full snapshot, individual feature groups and variants."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybreak.functions.funnel import STAGE_COUNT_COLUMNS
from daybreak.functions.rows import no_rows
from daybreak.functions.times import RunDate, format_run_dates
from daybreak.operators import features, history, sketches, validation
from daybreak.operators.cleaning import clean, is_future, prepare
from daybreak.operators.requests import requested_dates
from daybreak.operators.windows import TrailingWindows, batch_run_dates, window_columns
from daybreak.plans.defaults import SCORING_DATE
from daybreak.schema import (
    CUSTOMERS,
    EVENTS,
    FEATURES,
    ORDERS,
    RUN_REQUESTS,
    SESSIONS,
    SNAPSHOT_SCHEMA,
    Tables,
)
from daybreak.scratch import materialize, stored
from daybreak.session import run_in_parallel
from daybreak.sources import Source, read_table, read_tables
from daybreak.storage.snapshots import ValidSnapshots


def feature_snapshot(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    assume_unique: bool = False,
) -> DataFrame:
    """Compute the 17 behavioural features per customer from activity strictly before the run date.

    The snapshot is materialized and validated before it is returned; a ``QualityError`` lists all
    failed checks. ``assume_unique`` skips deduplication for tables with enforced unique keys.
    """
    return build_snapshots(read_tables(spark, source), [run_date], assume_unique).rows


def plan_snapshots(
    raw_tables: Tables,
    run_dates: Iterable[RunDate],
    columns: Sequence[str] = FEATURES,
    assume_unique: bool = False,
) -> DataFrame:
    """Build a lazy, unvalidated DataFrame of snapshots for the given run dates.

    With multiple dates, the tables are counted eagerly to size the partitions for row replication.
    """
    windows = TrailingWindows(run_dates)
    row_counts = {
        table: df.count()
        for table, df in raw_tables.items()
        if len(windows.run_dates) > 1
    }
    prepared = prepare(
        raw_tables,
        windows.run_dates[-1],
        assume_unique=assume_unique,
        detail_from=windows.first_day,
        sizes=row_counts,
    )
    return features.snapshots(prepared, windows.run_dates, columns, row_counts)


def build_snapshots(
    raw_tables: Tables, run_dates: Iterable[RunDate], assume_unique: bool = False
) -> ValidSnapshots:
    """Compute snapshots for the given dates in one pass over the raw tables, then validate them."""
    dates = format_run_dates(run_dates)
    return materialize_and_validate(
        plan_snapshots(raw_tables, dates, FEATURES, assume_unique),
        dates,
        raw_tables[CUSTOMERS],
    )


def build_snapshots_in_batches(
    raw_tables: Tables, run_dates: Iterable[RunDate]
) -> Iterator[ValidSnapshots]:
    """Build validated snapshots in batches of dates, oldest first, cleaning the sources once."""
    batches = batch_run_dates(run_dates)
    if len(batches) > 1:
        cleaned = [
            clean(df, t, df.count()).select(*t.required) for t, df in raw_tables.items()
        ]
        raw_tables = dict(
            zip(raw_tables, run_in_parallel(cleaned[0].sparkSession, stored, cleaned))
        )
    return (
        build_snapshots(raw_tables, dates, assume_unique=len(batches) > 1)
        for dates in batches
    )


def materialize_and_validate(
    snapshots: DataFrame, run_dates: Sequence[str], customers: DataFrame
) -> ValidSnapshots:
    """Materialize and validate snapshots, so callers get exactly the rows that were validated."""
    steps = [
        lambda: materialize(snapshots),
        lambda: validation.count_customers(customers),
    ]
    df, customer_count = run_in_parallel(snapshots.sparkSession, operator.call, steps)
    validation.require_valid_snapshots(df, run_dates, customer_count)
    return ValidSnapshots(df, run_dates, customer_count)


def event_features(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Count each customer's funnel events and distinct products over the last 7 and 30 days."""
    return _build_funnel_features(
        spark, source, run_date, [*STAGE_COUNT_COLUMNS, "unique_products"]
    )


def conversion_features(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Compute each customer's 7- and 30-day view-to-cart and cart-to-purchase conversion rates."""
    return _build_funnel_features(
        spark, source, run_date, ["view_to_cart_conv", "cart_to_purchase_conv"]
    )


def session_features(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Compute each customer's 7- and 30-day session counts and 30-day average session duration."""
    prepared = prepare(
        read_tables(spark, source, [CUSTOMERS, SESSIONS, EVENTS]), run_date
    )
    windows = TrailingWindows([run_date])
    return features.assemble_features(
        prepared[CUSTOMERS],
        windows,
        features.session_block(prepared[SESSIONS], windows),
        features.event_block(prepared[EVENTS], windows, funnel=False),
    ).select(
        "customer_id", *window_columns(["sessions_cnt"]), "avg_session_duration_sec_30d"
    )


def order_features(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Compute each customer's 30-day order count and spend, and days since their last order."""
    prepared = prepare(read_tables(spark, source, [CUSTOMERS, ORDERS]), run_date)
    windows = TrailingWindows([run_date])
    order_cols = window_columns(
        ["orders_cnt", "orders_sum_usd", "orders_avg_usd"], [30]
    )
    return features.assemble_features(
        prepared[CUSTOMERS], windows, features.order_block(prepared[ORDERS], windows)
    ).select("customer_id", *order_cols, "days_since_last_purchase")


def session_durations(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Compute each session's event count and duration as of the run date."""
    sessions, events = (
        clean(df, table).filter(~is_future(table, run_date))
        for table, df in read_tables(spark, source, [SESSIONS, EVENTS]).items()
    )
    return features.session_lengths(sessions.select(*SESSIONS.required), events)


def custom_window_features(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    window_days: Sequence[int] = (1, 14, 90, 365),
) -> DataFrame:
    """Compute features over custom windows, with one row per customer and window length."""
    prepared = prepare(read_tables(spark, source), run_date)
    return features.features_by_window(prepared, run_date, window_days)


def product_window_features(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Compute views, cart adds, conversion and distinct customers per recently active product."""
    events = prepare(read_tables(spark, source, [SESSIONS, EVENTS]), run_date)[EVENTS]
    measures = [
        "page_view_cnt",
        "add_to_cart_cnt",
        "view_to_cart_conv",
        "unique_customers",
    ]
    products = features.product_features(events, run_date)
    return products.select("product_id", *window_columns(measures))


def approx_unique_products(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    window_days: Sequence[int] = (30, 365),
) -> DataFrame:
    """Estimate each customer's distinct product count over long windows and over all history."""
    prepared = prepare(
        read_tables(spark, source, [CUSTOMERS, SESSIONS, EVENTS]), run_date
    )
    return sketches.estimate_distinct_products(
        prepared[CUSTOMERS], prepared[EVENTS], run_date, window_days
    )


def daily_feature_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's event features for every date with an event in the prior 30 days."""
    raw_tables = read_tables(spark, source, [CUSTOMERS, SESSIONS, EVENTS])
    prepared = prepare(raw_tables)
    measures = ["page_view_cnt", "add_to_cart_cnt", "purchase_cnt", "unique_products"]
    daily = history.daily_features(
        prepared[CUSTOMERS], prepared[EVENTS], size=raw_tables[EVENTS].count()
    )
    return daily.select("customer_id", "run_date", *window_columns(measures))


def features_at_session_start(spark: SparkSession, source: Source) -> DataFrame:
    """Compute point-in-time customer features as of the start of each session."""
    return history.features_at_session_starts(prepare(read_tables(spark, source)))


def snapshot_lookup_for_orders(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = (
        "page_view_cnt_7d",
        "sessions_cnt_30d",
        "orders_sum_usd_30d",
        "days_since_last_purchase",
    ),
) -> DataFrame:
    """As-of join each order to its customer's features in the latest prior requested snapshot."""
    raw_tables = read_tables(spark, source)
    run_dates = requested_dates(read_table(spark, source, RUN_REQUESTS))
    snapshots = no_rows(spark, SNAPSHOT_SCHEMA)
    if run_dates:
        snapshots = plan_snapshots(raw_tables, run_dates, columns)
    order_count = raw_tables[ORDERS].count()
    orders = clean(raw_tables[ORDERS], ORDERS, order_count)
    row_count = order_count + raw_tables[CUSTOMERS].count() * len(run_dates)
    return history.with_preceding_snapshot(
        orders, snapshots, run_dates, row_count
    ).select(
        "order_id",
        "customer_id",
        "order_time",
        "run_date",
        "snapshot_age_days",
        *columns,
    )


def _build_funnel_features(
    spark: SparkSession, source: Source, run_date: RunDate, measures: Sequence[str]
) -> DataFrame:
    prepared = prepare(
        read_tables(spark, source, [CUSTOMERS, SESSIONS, EVENTS]), run_date
    )
    windows = TrailingWindows([run_date])
    event_aggregates = features.event_block(prepared[EVENTS], windows, lengths=False)
    counts = features.assemble_features(prepared[CUSTOMERS], windows, event_aggregates)
    with_rates = features.with_conversion_rates(counts, windows.lengths)
    return with_rates.select("customer_id", *window_columns(measures))
