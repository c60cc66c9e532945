"""Streaming jobs that monitor the shop's conversion funnel and feed data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, explode, lit, sequence

from daybreak.functions.funnel import (
    STAGE_COUNT_COLUMNS,
    conversion_rates,
    stage_increments,
)
from daybreak.functions.rows import union_all
from daybreak.functions.times import (
    MICROS_PER_DAY,
    format_epoch_day,
    elapsed_micros,
    to_epoch_day,
)
from daybreak.operators.cleaning import select_valid_rows_with_day, row_timestamp
from daybreak.schema import (
    ACTIVITY_TABLES,
    EVENTS,
    SNAPSHOT_WINDOWS,
    ShopTable,
    build_schema,
)
from daybreak.scratch import cached
from daybreak.session import run_in_parallel
from daybreak.sources import Source
from daybreak.storage.merges import apply_count_deltas, upsert_keep_first
from daybreak.streaming.feeds import FILES_PER_BATCH, FeedJob, filter_batch_by_table


class SlidingFunnel(FeedJob):
    """Shop-wide funnel counts and conversion rates over the 7 and 30 days before each midnight."""

    feeds = (EVENTS,)

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        event_schema = EVENTS.clean_schema(
            ["event_id", "seq", "event_type"], day="integer"
        )
        key_fields = {"run_day": "integer", "window_days": "integer"}
        count_fields = dict.fromkeys(["event_count", *STAGE_COUNT_COLUMNS], "long")
        self.events = self.table("events", event_schema, "event_id")
        self.windows = self.table(
            "windows", build_schema(**key_fields, **count_fields), *key_fields
        )

    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        return select_valid_rows_with_day(raw_df, table).select(
            *self.events.schema.names
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        upsert_keep_first(self.events, batch_df, batch_label)
        weight, day = col("weight"), col("day")
        deltas = {"event_count": weight, **stage_increments(weight)}
        # Pre-aggregate by day so that only the daily counts are exploded across windows.
        window_deltas_df = (
            self.events.changes(batch_label)
            .groupBy(day)
            .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
            .withColumn("window_days", explode(lit(list(SNAPSHOT_WINDOWS))))
            .withColumn("run_day", explode(sequence(day + 1, day + col("window_days"))))
        )
        apply_count_deltas(self.windows, window_deltas_df, batch_label)

    def current(self) -> DataFrame:
        run_date = format_epoch_day("run_day").alias("run_date")
        counts_df = self.windows.read().select(
            run_date, "window_days", *STAGE_COUNT_COLUMNS
        )
        return counts_df.withColumns(conversion_rates())


class LoadQuality(FeedJob):
    """Counts of total, null-timestamp, null-parent, duplicate and late rows by feed and load day."""

    feeds = ACTIVITY_TABLES

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        first_row_schema = build_schema(row_id="long", seq="long", day="integer")
        metrics = [
            "row_count",
            "null_time_rows",
            "null_parent_rows",
            "repeated_rows",
            "late_rows",
        ]
        report_schema = build_schema(
            table_name="string", day="integer", **dict.fromkeys(metrics, "long")
        )
        self.firsts = {
            feed: self.table(feed.name, first_row_schema, "row_id")
            for feed in self.feeds
        }
        self.report = self.table("report", report_schema, "table_name", "day")

    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        event_time = row_timestamp(raw_df, table)
        return raw_df.select(
            col(table.key).alias("row_id"),
            "seq",
            to_epoch_day("loaded_at").alias("day"),
            event_time.isNull().cast("int").alias("null_time_rows"),
            col(table.parent.key).isNull().cast("int").alias("null_parent_rows"),
            (elapsed_micros(event_time, "loaded_at") > MICROS_PER_DAY)
            .cast("int")
            .alias("late_rows"),
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        # Count every row as a duplicate, then subtract whichever row is currently first for its id.
        def upsert_and_get_corrections(feed: ShopTable) -> DataFrame:
            upsert_keep_first(
                self.firsts[feed], filter_batch_by_table(batch_df, feed), batch_label
            )
            delta_cols = {"table_name": lit(feed.name), "repeated_rows": -col("weight")}
            return self.firsts[feed].changes(batch_label).withColumns(delta_cols)

        with cached(batch_df):
            incoming_df = batch_df.withColumns(
                {"row_count": lit(1), "repeated_rows": lit(1)}
            )
            delta_dfs = [
                incoming_df,
                *run_in_parallel(self.spark, upsert_and_get_corrections, self.feeds),
            ]
            apply_count_deltas(self.report, union_all(delta_dfs), batch_label)

    def current(self) -> DataFrame:
        load_date = date_from_unix_date("day").alias("load_date")
        return self.report.read().select("table_name", load_date, *self.report.values)


def stream_sliding_funnel(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream events, including late ones, into shop-wide funnel metrics per trailing window."""
    return SlidingFunnel(spark, output).catch_up(source, files_per_batch)


def stream_load_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream sessions, events and orders into a daily data quality report for each feed."""
    return LoadQuality(spark, output).catch_up(source, files_per_batch)
