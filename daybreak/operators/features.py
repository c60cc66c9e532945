"""Point-in-time customer features.

Each ``*_block`` function turns one prepared table into rows keyed by customer and run day, along
with their aggregate expressions. ``assemble_features`` unions the blocks and computes every measure
in one aggregation, avoiding a join on customer that a high-volume account could skew. The same code
handles any number of dates and any window lengths, which prevents training-serving skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, greatest, lead, lit

from daybreak.functions.funnel import (
    STAGE_COUNT_COLUMNS,
    conversion_rates,
    stage_increments,
)
from daybreak.functions.rows import any_of, explode_structs, make_struct, union_all
from daybreak.functions.times import (
    MICROS_PER_SECOND,
    RunDate,
    format_epoch_day,
    epoch_day_to_timestamp,
    elapsed_days,
    elapsed_micros,
    elapsed_seconds,
    to_epoch_day,
)
from daybreak.operators.cleaning import require_no_future_rows
from daybreak.operators.tasks import dealt, repartition_if_large
from daybreak.operators.windows import TrailingWindows
from daybreak.schema import (
    ACTIVITY_TABLES,
    CUSTOMERS,
    EVENTS,
    FEATURES,
    FUNNEL_STAGES,
    NO_PURCHASE_SENTINEL,
    ORDERS,
    SESSIONS,
    ShopTable,
    Tables,
)

# Features available for any window length, in reporting order.
WINDOW_MEASURES = (
    "page_view_cnt",
    "add_to_cart_cnt",
    "view_to_cart_conv",
    "cart_to_purchase_conv",
    "unique_products",
    "sessions_cnt",
    "avg_session_duration_sec",
    "orders_cnt",
    "orders_sum_usd",
    "orders_avg_usd",
)

# Maps each timestamp that event_block uses for window assignment to the columns it needs. The id
# that a role does not use is a null of that id's data type.
_EVENT_ROLES = {
    "event_time": "event_type, product_id, if(false, session_id, NULL) AS timed_session",
    "session_start": (
        "'' AS event_type, if(false, product_id, NULL) AS product_id, session_id AS timed_session"
    ),
}


class FeatureBlock(NamedTuple):
    """Rows with ``customer_id``, ``run_day`` and ``age``, plus named SQL aggregates over them.

    Each aggregate also runs over the other blocks' rows, where this block's columns are null.
    """

    rows: DataFrame
    measures: dict[str, str]


def snapshots(
    prepared_tables: Tables,
    run_dates: Iterable[RunDate],
    columns: Sequence[str] = FEATURES,
    sizes: Mapping[ShopTable, int] | None = None,
) -> DataFrame:
    """Build one lazy plan for the selected features (default: all) per customer and run date.

    ``prepared_tables`` must have the latest run date's cutoff applied, or execution fails.
    See ``TrailingWindows`` for ``sizes``.
    """
    needs_durations = "avg_session_duration_sec_30d" in columns
    features = all_features(
        prepared_tables, TrailingWindows(run_dates, sizes=sizes), needs_durations
    )
    return features.select(
        "customer_id", format_epoch_day("run_day").alias("run_date"), *columns
    )


def features_by_window(
    prepared_tables: Tables, run_date: RunDate, lengths: Iterable[int]
) -> DataFrame:
    """Return the window features with one row per customer and window length."""
    windows = TrailingWindows([run_date], lengths)
    window_structs = (
        make_struct(
            window_days=lit(days), **{m: col(f"{m}_{days}d") for m in WINDOW_MEASURES}
        )
        for days in windows.lengths
    )
    return all_features(prepared_tables, windows).select(
        "customer_id", explode_structs(window_structs)
    )


def all_features(
    prepared_tables: Tables, windows: TrailingWindows, lengths: bool = True
) -> DataFrame:
    """Compute every measure for every window, named ``<measure>_<N>d``, plus purchase recency.

    Only session durations depend on events older than the windows, so skipping them with
    ``lengths=False`` is cheaper.
    """
    sessions, events, orders = (
        require_no_future_rows(prepared_tables[table], table, windows.run_dates[-1])
        for table in ACTIVITY_TABLES
    )
    features = assemble_features(
        prepared_tables[CUSTOMERS],
        windows,
        event_block(events, windows, lengths=lengths),
        session_block(sessions, windows),
        order_block(orders, windows),
    )
    return with_conversion_rates(features, windows.lengths)


def assemble_features(
    customers: DataFrame, windows: TrailingWindows, *blocks: FeatureBlock
) -> DataFrame:
    """Aggregate to one row per cleaned customer, active or not, and run day. Nulls become 0."""
    known_customers = customers.selectExpr("customer_id", "true AS is_customer")
    customer_spine = windows.for_every_date(
        known_customers, windows.sizes.get(CUSTOMERS, 0)
    )
    agg_exprs = (
        F.expr(f"coalesce({aggregate}, 0) AS {name}")
        for block in blocks
        for name, aggregate in block.measures.items()
    )
    combined_df = union_all([customer_spine, *(block.rows for block in blocks)])
    # A task holds each group twice: once for the partial aggregate and once for the final one.
    size = 2 * windows.sizes.get(CUSTOMERS, 0) * len(windows.run_days)
    return (
        repartition_if_large(combined_df, size, "customer_id", "run_day")
        .groupBy("customer_id", "run_day")
        .agg(bool_or("is_customer").alias("is_customer"), *agg_exprs)
        .filter("is_customer")
        .drop("is_customer")
    )


def event_block(
    events: DataFrame,
    windows: TrailingWindows,
    *,
    funnel: bool = True,
    lengths: bool = True,
) -> FeatureBlock:
    """Build the feature block for attributed events.

    Each event has two roles. For ``funnel`` counts and distinct products, it is assigned to windows
    by event time and grouped by product. For session durations (``lengths``), it is assigned by
    session start, regardless of its own age, and grouped by session. Both share a single scan.

    The average duration divides by the session count from ``session_block``, so a session without
    events contributes zero. ``lengths`` therefore requires that block as well.
    """
    time_cols = [
        time_col
        for time_col, enabled in zip(_EVENT_ROLES, (funnel, lengths))
        if enabled
    ]
    role_structs = (
        F.expr(f"struct({time_col} AS dated_by, {_EVENT_ROLES[time_col]})")
        for time_col in time_cols
    )
    in_window_df = events.filter(any_of(map(windows.cover, time_cols)))
    exploded_df = in_window_df.select(
        "customer_id", "event_time", explode_structs(role_structs)
    )
    exploded_df = exploded_df.withColumns(
        {"last_time": col("event_time"), **stage_increments(lit(1))}
    )
    if len(windows.run_days) > 1:
        exploded_df = _daily_totals(exploded_df, windows)
    count_exprs = windows.measures(
        **{name: f"sum({name}) {{in_window}}" for name in STAGE_COUNT_COLUMNS}
    )
    block_df = (
        windows.assign(exploded_df, "dated_by")
        .filter(col("event_time") < epoch_day_to_timestamp(col("run_day")))
        .groupBy("customer_id", "run_day", "product_id", "timed_session")
        .agg(
            # A product is in a window if and only if its latest event is.
            F.min("age").alias("age"),
            elapsed_micros(F.min("event_time"), F.max("last_time")).alias("micros"),
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        )
    )

    measures = {}
    if funnel:
        measures |= {name: f"sum({name})" for name in count_exprs}
        measures |= windows.measures(unique_products="count(product_id) {in_window}")
    if lengths:
        # Doubles hold centuries of whole microseconds exactly, and unlike longs cannot overflow.
        total_micros = "sum(if(timed_session IS NULL, 0, double(micros))) {in_window}"
        avg_duration = f"try_divide({total_micros} / {MICROS_PER_SECOND}, count(session_id) {{in_window}})"
        measures |= windows.measures(avg_session_duration_sec=avg_duration)
    return FeatureBlock(block_df, measures)


def session_block(sessions: DataFrame, windows: TrailingWindows) -> FeatureBlock:
    """Count the sessions that started in each window."""
    session_starts = sessions.select("customer_id", "session_id", "start_time")
    block_df = windows.assign(
        windows.spread(session_starts, SESSIONS, "session_id"), "start_time"
    )
    return FeatureBlock(
        block_df, windows.measures(sessions_cnt="count(session_id) {in_window}")
    )


def order_block(orders: DataFrame, windows: TrailingWindows) -> FeatureBlock:
    """Compute order count and spend per window, and purchase recency over the full history.

    With multiple run dates, orders are pre-aggregated by customer and day. Each daily row is
    exploded only to the run dates where it falls in a window or is still the customer's latest.
    """
    day = col("day")
    order_time = col("order_time")
    orders = orders.withColumns({"day": to_epoch_day("order_time"), "orders": lit(1)})
    if len(windows.run_days) == 1:
        orders_by_run_day = windows.for_every_date(orders).filter(day < col("run_day"))
    else:
        sum_exprs = (F.sum(name).alias(name) for name in ("orders", "total_usd"))
        customer_window = Window.partitionBy("customer_id").orderBy(day)
        next_order_day = lead(day, default=windows.run_days[-1]).over(customer_window)
        applicable_run_days = F.filter(
            lit(windows.run_days), lambda d: d.between(day + 1, col("until"))
        )
        daily_df = orders.groupBy("customer_id", day).agg(
            *sum_exprs, F.max(order_time).alias("order_time")
        )
        exploded_size = (
            windows.sizes[ORDERS] * len(windows.run_days) if windows.sizes else None
        )
        orders_by_run_day = (
            dealt(daily_df, exploded_size, "customer_id")
            .withColumn(
                "until",
                greatest(next_order_day, day.cast("long") + windows.lengths[-1]),
            )
            .withColumn("run_day", explode(applicable_run_days))
        )
    block_df = orders_by_run_day.select(
        "customer_id",
        "run_day",
        "orders",
        "total_usd",
        (col("run_day") - day).alias("age"),
        elapsed_days(order_time, epoch_day_to_timestamp(col("run_day"))).alias(
            "days_since_order"
        ),
    )
    measures = windows.measures(
        orders_cnt="sum(orders) {in_window}",
        orders_sum_usd="sum(total_usd) {in_window}",
        orders_avg_usd="sum(total_usd) {in_window} / sum(orders) {in_window}",
    )
    recency = f"coalesce(min(days_since_order), {NO_PURCHASE_SENTINEL})"
    return FeatureBlock(block_df, measures | {"days_since_last_purchase": recency})


def stage_count_aggregates(windows: TrailingWindows) -> dict[str, str]:
    """Return SQL aggregates that count events per funnel stage and window."""
    return {
        f"{stage}_cnt_{days}d": f"count_if(event_type = '{stage}' AND age <= {days})"
        for stage in FUNNEL_STAGES
        for days in windows.lengths
    }


def product_features(events: DataFrame, run_date: RunDate) -> DataFrame:
    """Compute funnel counts, conversion rates and distinct customers per product seen in a window."""
    windows = TrailingWindows([run_date])
    count_exprs = stage_count_aggregates(windows)
    measures = {name: f"sum({name})" for name in count_exprs}
    measures |= windows.measures(unique_customers="count(customer_id) {in_window}")
    product_totals = (
        windows.assign(events.filter(col("product_id").isNotNull()), "event_time")
        .groupBy("product_id", "customer_id")
        .agg(
            F.min("age").alias("age"),
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        )
        .groupBy("product_id")
        .agg(
            *(F.expr(f"{aggregate} AS {name}") for name, aggregate in measures.items())
        )
    )
    return with_conversion_rates(product_totals, windows.lengths)


def with_conversion_rates(counts_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add each window's funnel conversion rates to the counts from ``event_block``."""
    window_rates = (conversion_rates(f"_{days}d") for days in lengths)
    return counts_df.withColumns(
        {name: rate for rates in window_rates for name, rate in rates.items()}
    )


def session_lengths(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``event_count`` and ``duration_sec`` (first to last event) to each session."""
    session_stats = events.groupBy("session_id").agg(
        count("*").alias("event_count"),
        elapsed_seconds(F.min("event_time"), F.max("event_time")).alias("duration_sec"),
    )
    return sessions.join(session_stats, "session_id", "left").fillna(
        0, ["event_count", "duration_sec"]
    )


def _daily_totals(exploded_df: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Pre-aggregate daily by customer and product or session, co-locating each group's days.

    This shuffles the rows before they are exploded across run dates, and limits a long-running
    session to one row per day in its task.
    """
    group_cols = ["customer_id", "product_id", "timed_session"]
    day_cols = {
        "day": to_epoch_day("event_time"),
        "dated_day": to_epoch_day("dated_by"),
    }
    in_window_df = windows.within(exploded_df, "dated_by").withColumns(day_cols)
    daily_df = (
        dealt(in_window_df, windows.sizes.get(EVENTS), *group_cols, "day")
        .groupBy(*group_cols, *day_cols)
        .agg(
            *(F.min(name).alias(name) for name in ("dated_by", "event_time")),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in STAGE_COUNT_COLUMNS),
        )
    )
    return windows.spread(daily_df, EVENTS, *group_cols)
