"""Streaming jobs that maintain customer and session features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, when, zeroifnull

from daybreak.functions.funnel import (
    STAGE_COUNT_COLUMNS,
    stage_number,
    stage_increments,
)
from daybreak.functions.numbers import ratio_or_zero
from daybreak.functions.rows import union_all
from daybreak.functions.times import (
    format_epoch_day,
    epoch_day_to_timestamp,
    elapsed_days,
    elapsed_seconds,
)
from daybreak.operators.cleaning import select_valid_rows_with_day, parse_valid_rows
from daybreak.schema import (
    EVENTS,
    ORDERS,
    SESSIONS,
    SNAPSHOT_WINDOWS,
    ShopTable,
    build_schema,
)
from daybreak.sources import Source
from daybreak.storage.merges import apply_count_deltas, upsert_keep_first, update_rollup
from daybreak.streaming.events import merge_attributed
from daybreak.streaming.feeds import FILES_PER_BATCH, FeedJob


class DailyActivity(FeedJob):
    """Maintain funnel counts and exact distinct product counts per customer and UTC day.

    Sessions may be a static table. If more arrive, their earlier events are attributed to them.
    """

    feeds = (SESSIONS, EVENTS)
    static = (SESSIONS,)

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.sessions = self.table("sessions", SESSIONS.clean_schema(), "session_id")
        key_fields = {"day": "integer", "customer_id": "long"}
        count_fields = dict.fromkeys(
            ["event_count", *STAGE_COUNT_COLUMNS, "unique_products"], "long"
        )
        columns = ["event_id", "seq", "session_id", "event_type", "product_id"]
        event_schema = EVENTS.clean_schema(columns, **key_fields)
        self.events = self.table(
            "events", event_schema, "event_id", found_by="session_id"
        )
        self.products = self.table(
            "products",
            build_schema(**key_fields, product_id="long", events="long"),
            *key_fields,
            "product_id",
        )
        self.days = self.table(
            "days", build_schema(**key_fields, **count_fields), *key_fields
        )

    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        return select_valid_rows_with_day(raw_df, table)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        merge_attributed(self.sessions, self.events, batch_df, label)
        weight = col("weight")
        changes_df = self.events.changes(label).dropna(subset="customer_id")
        product_deltas_df = changes_df.dropna(subset="product_id").withColumn(
            "events", weight
        )
        apply_count_deltas(self.products, product_deltas_df, label)
        # Updating a product's count emits a removal and an addition, whose weights cancel out.
        daily_deltas = [
            changes_df.withColumns({"event_count": weight, **stage_increments(weight)}),
            self.products.changes(label).withColumn("unique_products", weight),
        ]
        apply_count_deltas(self.days, union_all(daily_deltas), label)

    def current(self) -> DataFrame:
        activity_date = date_from_unix_date("day").alias("activity_date")
        return self.days.read().select("customer_id", activity_date, *self.days.values)


class SessionProgress(FeedJob):
    """Track event count, duration and furthest funnel stage per session, with no session timeout."""

    feeds = (EVENTS,)

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        columns = ["event_id", "seq", "session_id", "event_time"]
        event_schema = EVENTS.clean_schema(columns, stage="integer")
        session_schema = build_schema(
            session_id="long",
            event_count="long",
            first_event="timestamp",
            last_event="timestamp",
            furthest_stage="integer",
        )
        self.events = self.table(
            "events", event_schema, "event_id", found_by="session_id"
        )
        self.sessions = self.table("sessions", session_schema, "session_id")

    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        events_df = parse_valid_rows(raw_df, table).withColumn("stage", stage_number())
        return events_df.select(*self.events.schema.names)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        upsert_keep_first(self.events, batch_df, label)
        measures = {
            "event_count": ("sum", lit(1)),
            "first_event": ("min", col("event_time")),
            "last_event": ("max", col("event_time")),
            "furthest_stage": ("max", col("stage")),
        }
        update_rollup(self.sessions, self.events, measures, label)

    def current(self) -> DataFrame:
        duration = elapsed_seconds("first_event", "last_event").alias("duration_sec")
        return self.sessions.read().select(
            "session_id",
            "event_count",
            "first_event",
            "last_event",
            duration,
            "furthest_stage",
        )


class OrderFeatures(FeedJob):
    """Maintain customer spend and recency as of the next run date (midnight after the latest order).

    Totals are stored per customer and day, and the lookback window is applied at read time. As the
    run date advances, old orders leave the window without any stored rows being rewritten.
    """

    feeds = (ORDERS,)

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        daily_schema = build_schema(
            day="integer",
            customer_id="long",
            orders="long",
            usd="double",
            latest="timestamp",
        )
        order_schema = ORDERS.clean_schema(day="integer")
        self.orders = self.table("orders", order_schema, "order_id", found_by="day")
        self.days = self.table("days", daily_schema, "day", "customer_id")

    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        return select_valid_rows_with_day(raw_df, table)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        upsert_keep_first(self.orders, batch_df, label)
        measures = {
            "orders": ("sum", lit(1)),
            "usd": ("sum", col("total_usd")),
            "latest": ("max", col("order_time")),
        }
        update_rollup(self.days, self.orders, measures, label)

    def current(self) -> DataFrame:
        # Orders without a customer are not in the daily rollup, but still advance the run date.
        next_day = self.orders.read().agg(F.max("day") + 1).scalar()
        run_day = col("run_day")
        window_days = max(SNAPSHOT_WINDOWS)
        order_count, total_usd = (
            zeroifnull(F.sum(when(col("day") >= run_day - window_days, col(name))))
            for name in ("orders", "usd")
        )
        return (
            self.days.read()
            .withColumn("run_day", next_day)
            .groupBy("customer_id", "run_day")
            .agg(
                format_epoch_day(run_day).alias("run_date"),
                order_count.alias(f"orders_cnt_{window_days}d"),
                total_usd.alias(f"orders_sum_usd_{window_days}d"),
                ratio_or_zero(total_usd, order_count).alias(
                    f"orders_avg_usd_{window_days}d"
                ),
                elapsed_days(F.max("latest"), epoch_day_to_timestamp(run_day)).alias(
                    "days_since_last_purchase"
                ),
            )
            .drop("run_day")
        )


def stream_daily_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream events into daily funnel counts per customer, for use as online features."""
    return DailyActivity(spark, output).catch_up(source, files_per_batch)


def stream_session_durations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream events into a table of each session's duration and furthest funnel stage."""
    return SessionProgress(spark, output).catch_up(source, files_per_batch)


def stream_order_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream orders into spend and recency features for the next run date."""
    return OrderFeatures(spark, output).catch_up(source, files_per_batch)
