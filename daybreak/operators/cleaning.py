"""Clean raw extracts into the input tables for feature computation.

The order of the steps determines which rows are kept: parse timestamps, drop rows without one,
deduplicate by id, attribute events to their session's customer, and only then apply the run date
cutoff. As a result, a valid duplicate replaces a first row that has no timestamp, while a first row
after the cutoff still takes precedence over its earlier-dated duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    assert_true,
    col,
    explode,
    lit,
    struct,
    when,
)

from daybreak.functions.numbers import dollar_amount
from daybreak.functions.times import (
    RunDate,
    cutoff_timestamp,
    epoch_day_to_timestamp,
    to_epoch_day,
    utc_time,
)
from daybreak.operators.joins import find_hot_keys, salted_join
from daybreak.operators.tasks import dealt, is_large
from daybreak.schema import ACTIVITY_TABLES, EVENTS, SESSIONS, ShopTable, Tables

# An id that exceeds this count in a sample of this fraction has thousands of duplicates.
_SAMPLE_FRACTION = 0.001
_MAX_SAMPLED_COPIES = 10


def row_timestamp(raw_df: DataFrame, table: ShopTable) -> Column:
    """Return the UTC timestamp of a raw row, or null if it is missing or invalid."""
    return utc_time(col(table.time), raw_df.schema[table.time].dataType)


def parse_valid_rows(raw_df: DataFrame, table: ShopTable) -> DataFrame:
    """Parse timestamps to UTC and amounts to numbers, dropping rows without a valid timestamp."""
    parsed_cols = {table.time: row_timestamp(raw_df, table)}
    if table.amount in raw_df.columns:
        parsed_cols[table.amount] = dollar_amount(
            col(table.amount), raw_df.schema[table.amount].dataType
        )
    if "loaded_at" in raw_df.columns:
        parsed_cols["loaded_at"] = utc_time(
            col("loaded_at"), raw_df.schema["loaded_at"].dataType
        )
    return raw_df.withColumns(parsed_cols).filter(col(table.time).isNotNull())


def select_valid_rows_with_day(raw_df: DataFrame, table: ShopTable) -> DataFrame:
    """Select ``seq``, the required columns and the epoch ``day`` of each valid row."""
    return parse_valid_rows(raw_df, table).select(
        "seq", *table.required, to_epoch_day(table.time).alias("day")
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str] = ("seq",)
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row that sorts first by ``order``.

    Spark runs a top-1 window as a ``WindowGroupLimit`` on both sides of the shuffle, so each input
    partition shuffles only one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def clean(raw_df: DataFrame, table: ShopTable, size: int | None = None) -> DataFrame:
    """Deduplicate by id, keeping the first row that has a valid timestamp.

    Rows are ordered by ``seq``. Tables without that column are ordered by timestamp, with ties
    broken by the required columns, so that no feature depends on how the data is partitioned.

    Deduplicating before the shuffle sorts entire input partitions. When ``size`` indicates a large
    table, only hot keys are handled that way, and the remaining ids are sorted in small tasks.
    """
    order = ["seq"] if "seq" in raw_df.columns else [table.time, *table.required]
    valid_df = parse_valid_rows(raw_df, table)
    if not is_large(raw_df.sparkSession, size):
        return first_per_key(valid_df, [table.key], order)
    is_hot = _is_hot_or_null_key(raw_df, table.key)
    cold_df = dealt(valid_df.filter(~is_hot), size, table.key)
    hot_df = valid_df.filter(is_hot)
    return first_per_key(cold_df, [table.key], order).union(
        first_per_key(hot_df, [table.key], order)
    )


def loaded_between(
    raw_df: DataFrame, start: RunDate | None, end: RunDate | None
) -> DataFrame:
    """Filter to rows with ``loaded_at`` in ``[start, end)``, taking both bounds at midnight."""
    if start is not None:
        raw_df = raw_df.filter(col("loaded_at") >= cutoff_timestamp(start))
    if end is not None:
        raw_df = raw_df.filter(col("loaded_at") < cutoff_timestamp(end))
    return raw_df


def attribute_events(
    events: DataFrame,
    sessions: DataFrame,
    how: str = "inner",
    hot: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join cleaned events to cleaned sessions to add ``customer_id`` and ``session_start``.

    Unmatched events are dropped, or get a null ``session_start`` with ``how="left"``.
    See ``salted_join`` for ``hot`` and ``size``.
    """
    if "session_start" in events.columns:
        # Prepared sessions already have the cutoff applied, so rejoining would silently drop events.
        raise ValueError(
            "these events are already attributed; compute features from them directly"
        )
    events = events.drop("customer_id")
    session_lookup = sessions.selectExpr(
        "session_id", "customer_id", "start_time AS session_start"
    )
    joined_df = salted_join(
        events, session_lookup, ["session_id"], "event_id", how, hot, size
    )
    return joined_df.select(*events.columns, "customer_id", "session_start")


def prepare(
    raw_tables: Tables,
    run_date: RunDate | None = None,
    *,
    assume_unique: bool = False,
    detail_from: int | None = None,
    sizes: Mapping[ShopTable, int] | None = None,
) -> Tables:
    """Clean the given tables, attribute the events and drop activity on or after ``run_date``.

    Args:
        raw_tables: any of the four tables; events also require sessions.
        run_date: the cutoff date. If omitted, no cutoff is applied.
        assume_unique: skip deduplication, the largest shuffle, for tables with enforced unique ids.
            Time filters are then pushed down to the scan.
        detail_from: the first epoch day that needs event-level detail. Earlier events only affect
            session duration, so they are reduced to each session's first and last timestamp.
        sizes: row counts of the raw tables, used to size the tasks of each step. Provide them when
            many events need full detail. Earlier events then keep two timestamps per session and day.
    """
    sizes = sizes or {}
    tables = {
        table: (
            parse_valid_rows(df, table)
            if assume_unique
            else clean(df, table, sizes.get(table))
        )
        for table, df in raw_tables.items()
    }
    if EVENTS in tables:
        events = tables[EVENTS]
        raw_events = raw_tables[EVENTS]
        if detail_from is not None:
            events = _compact_past_events(
                events, detail_from, run_date, sizes.get(EVENTS)
            )
            raw_events = raw_events.filter(
                row_timestamp(raw_events, EVENTS) >= epoch_day_to_timestamp(detail_from)
            )
        hot_keys = find_hot_keys(raw_events, ["session_id"])
        size = sizes[EVENTS] + sizes[SESSIONS] if sizes else None
        tables[EVENTS] = attribute_events(
            events, tables[SESSIONS], hot=hot_keys, size=size
        )
    if run_date is None:
        return tables
    return {
        table: df.filter(~is_future(table, run_date)) for table, df in tables.items()
    }


def is_future(table: ShopTable, run_date: RunDate) -> Column:
    """Return whether a cleaned row is activity at or after the run date cutoff."""
    return (
        col(table.time) >= cutoff_timestamp(run_date)
        if table in ACTIVITY_TABLES
        else lit(False)
    )


def require_no_future_rows(
    rows: DataFrame, table: ShopTable, run_date: RunDate
) -> DataFrame:
    """Add a lazy assertion that fails the job on the first row dated on or after ``run_date``."""
    message = (
        f"future data leaks into the features: {table.time} is at or after {run_date}"
    )
    return rows.filter(assert_true(~is_future(table, run_date), message).isNull())


def _is_hot_or_null_key(rows: DataFrame, key: str) -> Column:
    """Flag ids that are null or, based on a sample, have thousands of duplicates. Never null."""
    sample_df = rows.select(key).dropna().sample(fraction=_SAMPLE_FRACTION, seed=0)
    hot_keys = [
        row[0] for row in find_hot_keys(sample_df, [key], _MAX_SAMPLED_COPIES).collect()
    ]
    return col(key).isNull() | col(key).isin(hot_keys)


def _compact_past_events(
    events: DataFrame, detail_from: int, run_date: RunDate | None, size: int | None
) -> DataFrame:
    """Keep each session's first and last event before ``detail_from``, nulling id, type and product."""
    if run_date is not None:
        events = events.filter(~is_future(EVENTS, run_date))
    event_time = col("event_time")
    detail = when(
        event_time >= epoch_day_to_timestamp(detail_from),
        struct("event_id", "event_type", "product_id"),
    )
    detail_cols = [
        detail[name].alias(name) for name in ("event_id", "event_type", "product_id")
    ]
    time_bounds = array_distinct(array(F.min(event_time), F.max(event_time)))
    # Repartitioning bypasses map-side aggregation, so split long sessions by day to limit skew.
    period = detail.isNull() if size is None else to_epoch_day("event_time")
    projected_df = events.select(
        "session_id", period.alias("period"), *detail_cols, event_time
    )
    return (
        dealt(projected_df, size, "session_id", "period")
        .groupBy(*projected_df.columns[:-1])
        .agg(time_bounds.alias("ends"))
        .withColumn("event_time", explode("ends"))
        .select(*EVENTS.required)
    )
