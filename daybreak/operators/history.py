"""Historical features: for every day, at every session start and before every order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    to_date,
    unix_date,
    unix_micros,
    when,
)

from daybreak.functions.funnel import STAGE_COUNT_COLUMNS, stage_increments
from daybreak.functions.rows import explode_structs, union_all
from daybreak.functions.times import (
    MICROS_PER_DAY,
    format_epoch_day,
    day_number,
    elapsed_days,
    to_epoch_day,
)
from daybreak.operators.joins import salted_join
from daybreak.operators.running import with_running_totals
from daybreak.operators.tasks import dealt
from daybreak.schema import (
    CUSTOMERS,
    EVENTS,
    NO_PURCHASE_SENTINEL,
    ORDERS,
    SESSIONS,
    SNAPSHOT_WINDOWS,
    ShopTable,
    Tables,
)

_MIN_TIMESTAMP = -(2**63)


def daily_features(
    customers: DataFrame,
    events: DataFrame,
    window_lengths: Sequence[int] = SNAPSHOT_WINDOWS,
    size: int | None = None,
) -> DataFrame:
    """Compute funnel counts and distinct products for each date a customer has a recent event.

    Events are not exploded across the dates they count toward. Instead, each day's activity emits a
    positive delta on the next date and a negative delta when it leaves a window. A running sum of
    the deltas gives the values, which apply until the next delta. A product enters or leaves a
    window only across a gap longer than that window. Each window function processes at most a few
    rows per calendar day, regardless of the customer's event volume.

    Pass the approximate event count as ``size`` to scale the task count, not per-task memory.
    """
    day = col("day")
    product_window = Window.partitionBy("customer_id", "product_id").orderBy("day")
    gap_cols = {
        "entering": day - lag(day).over(product_window),
        "leaving": lead(day).over(product_window) - day,
    }
    daily_df = (
        events.withColumn("day", to_epoch_day("event_time"))
        .transform(dealt, size, "customer_id", "product_id", "day")
        .groupBy("customer_id", "product_id", "day")
        .agg(
            *(
                F.sum(increment).alias(name)
                for name, increment in stage_increments(lit(1)).items()
            )
        )
        .transform(dealt, size, "customer_id", "product_id")
        .withColumns(gap_cols)
        .groupBy("customer_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in STAGE_COUNT_COLUMNS),
            *(
                expr(
                    f"count(product_id) FILTER (WHERE ({gap_col} <= {n}) IS NOT TRUE) AS {gap_col}_{n}"
                )
                for gap_col in gap_cols
                for n in window_lengths
            ),
        )
        .transform(dealt, size, "customer_id")
        # Spark would push a semi join below this shuffle, bypassing the explicit partition sizing.
        .join(customers.select("customer_id").distinct().hint("merge"), "customer_id")
    )

    def build_delta(
        offset: int, sign: int, gap_col: str, affected_windows: Sequence[int]
    ) -> Column:
        """Build the delta a day's activity applies to ``affected_windows``, ``offset`` days later."""
        weights = {n: sign if n in affected_windows else 0 for n in window_lengths}
        delta_exprs = [
            f"{w} * {c} AS {c}_{n}d"
            for c in STAGE_COUNT_COLUMNS
            for n, w in weights.items()
        ]
        delta_exprs += [
            f"{w} * {gap_col}_{n} AS unique_products_{n}d" for n, w in weights.items()
        ]
        active_days_expr = f"{weights[max(window_lengths)]} AS active_days"
        return expr(
            f"struct(day + {offset} AS first_day, {active_days_expr}, {', '.join(delta_exprs)})"
        )

    entry_delta = build_delta(1, 1, "entering", window_lengths)
    exit_deltas = [build_delta(n + 1, -1, "leaving", [n]) for n in window_lengths]
    deltas_df = daily_df.select(
        "customer_id", explode_structs([entry_delta, *exit_deltas])
    )
    feature_cols = deltas_df.columns[3:]

    customer_window = Window.partitionBy("customer_id").orderBy("first_day")
    running_totals = {
        name: F.sum(name).over(customer_window)
        for name in ("active_days", *feature_cols)
    }
    return (
        deltas_df.withColumns(
            {**running_totals, "last_day": lead("first_day").over(customer_window) - 1}
        )
        .filter("active_days > 0 AND last_day >= first_day")
        .withColumn("run_day", explode(sequence("first_day", "last_day")))
        .select(
            "customer_id", format_epoch_day("run_day").alias("run_date"), *feature_cols
        )
    )


def features_at_session_starts(prepared_tables: Tables) -> DataFrame:
    """Compute point-in-time features just before the start of each cleaned customer's sessions.

    Joining sessions to earlier activity would be quadratic for a shared account. Instead, all
    activity is unioned into one timeline per customer. Probe rows read the running totals at each
    session start and window start, and their differences give the counts. Amounts are not
    subtracted, because a large old order would cause precision loss in a small recent one; see
    ``_build_spend_timelines``.
    """
    sessions = prepared_tables[SESSIONS]
    probes = sessions.withColumn(
        "days_back", explode(lit([0, *SNAPSHOT_WINDOWS]))
    ).select(
        "customer_id",
        (unix_micros("start_time") - col("days_back") * MICROS_PER_DAY).alias("micros"),
        (-col("days_back")).alias("kind"),
        col("session_id").alias("row_id"),
    )
    activity_timeline = union_all([probes, *_build_activity_deltas(prepared_tables)])
    timelines = union_all(
        [activity_timeline, *_build_spend_timelines(prepared_tables)]
    ).fillna(0, ["direction", "block"])
    # Probe rows have kind <= 0, so they sort before any activity with the same timestamp.
    running_totals = with_running_totals(
        timelines.filter(col("customer_id").isNotNull()),
        by=["customer_id", "direction", "block"],
        order=["micros", "kind", "row_id"],
        sums=["known", "page_view", "add_to_cart", "sessions", "orders", "usd"],
        maxima=["order_time"],
    )

    def get_probe_value(column: str, days_back: int = 0) -> Column:
        is_target_probe = (col("kind") == -days_back) & (col("direction") == 0)
        return F.max(when(is_target_probe, col(column)))

    def count_in_window(measure: str, days: int) -> Column:
        return get_probe_value(f"running_{measure}") - get_probe_value(
            f"running_{measure}", days
        )

    start_time = timestamp_micros(get_probe_value("micros"))
    max_window_days = max(SNAPSHOT_WINDOWS)
    recency = coalesce(
        elapsed_days(get_probe_value("running_order_time"), start_time),
        lit(NO_PURCHASE_SENTINEL),
    )
    return (
        running_totals.filter("kind <= 0")
        .groupBy(col("row_id").alias("session_id"), "customer_id")
        .agg(
            start_time.alias("start_time"),
            *(
                count_in_window(measure, days).alias(f"{measure}_cnt_{days}d")
                for measure in ("page_view", "add_to_cart", "sessions")
                for days in SNAPSHOT_WINDOWS
            ),
            count_in_window("orders", max_window_days).alias(
                f"orders_cnt_{max_window_days}d"
            ),
            F.sum("running_usd").alias(f"orders_sum_usd_{max_window_days}d"),
            recency.alias("days_since_last_purchase"),
            get_probe_value("running_known").alias("known"),
        )
        .filter("known > 0")
        .drop("known")
    )


def with_preceding_snapshot(
    orders: DataFrame,
    snapshots: DataFrame,
    run_dates: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """As-of join each order to its customer's latest snapshot dated on or before the order.

    All snapshots contain the same customers, so the order time alone determines the snapshot date
    and an equi-join is sufficient. Unmatched orders also get a null ``run_date`` and
    ``snapshot_age_days``. Pass the approximate combined row count as ``size`` to scale the task
    count, not per-task memory.
    """
    order_day = to_epoch_day("order_time")
    run_days = lit(list(map(day_number, run_dates))).cast("array<int>")
    latest_run_day = array_max(F.filter(run_days, lambda run_day: run_day <= order_day))
    keyed_orders = orders.withColumn("wanted_date", format_epoch_day(latest_run_day))
    keyed_snapshots = snapshots.withColumn("wanted_date", col("run_date"))
    return (
        salted_join(
            keyed_orders,
            keyed_snapshots,
            ["customer_id", "wanted_date"],
            "order_id",
            "left",
            size=size,
        )
        .withColumn(
            "snapshot_age_days",
            (order_day - unix_date(to_date("run_date"))).cast("long"),
        )
        .drop("wanted_date")
    )


def _build_activity_deltas(prepared_tables: Tables) -> list[DataFrame]:
    """Build the deltas that each customer, session, event and order adds to the running totals.

    Each cleaned customer's row sorts first and marks the timeline as ``known``, avoiding a join.
    """
    customers = prepared_tables[CUSTOMERS].selectExpr(
        "customer_id", f"{_MIN_TIMESTAMP} AS micros", "1 AS kind", "1 AS known"
    )
    sessions = prepared_tables[SESSIONS].selectExpr(
        "customer_id",
        "unix_micros(start_time) AS micros",
        "2 AS kind",
        "session_id AS row_id",
        "1 AS sessions",
    )
    view_and_cart_events = prepared_tables[EVENTS].filter(
        "event_type IN ('page_view', 'add_to_cart')"
    )
    events = view_and_cart_events.selectExpr(
        "customer_id",
        "unix_micros(event_time) AS micros",
        "3 AS kind",
        "event_id AS row_id",
        "int(event_type = 'page_view') AS page_view",
        "int(event_type = 'add_to_cart') AS add_to_cart",
    )
    orders = prepared_tables[ORDERS].selectExpr(
        "customer_id",
        "unix_micros(order_time) AS micros",
        "4 AS kind",
        "order_id AS row_id",
        "1 AS orders",
        "order_time",
    )
    return [customers, sessions, events, orders]


def _build_spend_timelines(prepared_tables: Tables) -> list[DataFrame]:
    """Build order and probe rows whose running sums cover exactly the orders in a session's window.

    Time is bucketed into blocks of the window length, so each window is a prefix of one block plus a
    suffix of the previous block. The prefix is summed forwards and the suffix backwards.
    """
    window_micros = max(SNAPSHOT_WINDOWS) * MICROS_PER_DAY

    def build_timeline(
        table: ShopTable, direction: int, micros: Column, sort_micros: Column
    ) -> DataFrame:
        return prepared_tables[table].select(
            "customer_id",
            lit(direction).alias("direction"),
            (micros - pmod(micros, lit(window_micros))).alias("block"),
            (direction * sort_micros).alias("micros"),
            lit(int(table is ORDERS)).alias("kind"),
            col(table.key).alias("row_id"),
            (col("total_usd") if table is ORDERS else lit(0.0)).alias("usd"),
        )

    order_micros = unix_micros("order_time")
    window_end = unix_micros("start_time")
    return [
        build_timeline(ORDERS, 1, order_micros, order_micros),
        build_timeline(ORDERS, -1, order_micros, order_micros),
        build_timeline(SESSIONS, 1, window_end, window_end),
        # The window start is inclusive, so the backward probe is placed one microsecond before it.
        build_timeline(
            SESSIONS, -1, window_end - window_micros, window_end - window_micros - 1
        ),
    ]
