"""Audit the rows rejected during preparation and check for data leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from daybreak.errors import QualityError
from daybreak.functions.rows import make_struct, aggregate_to_rows, union_all
from daybreak.functions.times import RunDate
from daybreak.operators.cleaning import (
    attribute_events,
    clean,
    is_future,
    row_timestamp,
)
from daybreak.operators.joins import filter_by_keys, find_hot_keys
from daybreak.schema import ACTIVITY_TABLES, EVENTS, SESSIONS, ShopTable, Tables


def tag_rejection_reasons(raw: Tables, run_date: RunDate) -> Tables:
    """Clean each table and add a rejection ``reason``, null for rows that pass preparation."""
    cleaned = {table: clean(df, table) for table, df in raw.items()}
    tagged_tables = {}
    for table, df in cleaned.items():
        reason = when(is_future(table, run_date), "after_cutoff")
        if table is EVENTS:
            df = attribute_events(
                df, cleaned[SESSIONS], "left", find_hot_keys(raw[table], ["session_id"])
            )
            reason = when(col("session_start").isNull(), "no_session").otherwise(reason)
        tagged_tables[table] = df.withColumn("reason", reason)
    return tagged_tables


def get_rejections(raw: Tables, run_date: RunDate) -> Tables:
    """Return the ``seq`` and first applicable ``reason`` of every rejected raw row.

    The reasons are ``invalid_time``, ``duplicate``, ``no_session`` and ``after_cutoff``. They
    depend only on IDs and timestamps.
    """
    rejections = {}
    for table, tagged_df in tag_rejection_reasons(raw, run_date).items():
        raw_df = raw[table].select(
            "seq", row_timestamp(raw[table], table).isNull().alias("is_invalid")
        )
        # Force a sort-merge join: Spark estimates these few columns from their compressed size and
        # would otherwise broadcast millions of rows.
        deduped_df = tagged_df.select(
            "seq", "reason", lit(True).alias("is_first")
        ).hint("merge")
        reason = (
            when(col("is_invalid"), "invalid_time")
            .when(col("is_first").isNull(), "duplicate")
            .otherwise(col("reason"))
        )
        reasons_df = raw_df.join(deduped_df, "seq", "left").select(
            "seq", reason.alias("reason")
        )
        rejections[table] = reasons_df.filter(col("reason").isNotNull())
    return rejections


def get_rejected_rows(raw_df: DataFrame, reasons_df: DataFrame) -> DataFrame:
    """Return full raw rows for stored ``get_rejections`` output, filtering before the shuffle."""
    filtered_df = filter_by_keys(raw_df, reasons_df.select("seq"))
    # The stored reasons compress so well that Spark would broadcast millions of rows without a hint.
    return filtered_df.join(reasons_df.hint("merge"), "seq").select(
        *raw_df.columns, "reason"
    )


def count_rows_by_stage(
    raw: Tables, tagged_tables: Tables, prepared: Tables
) -> DataFrame:
    """Return each table's row count after every stage and its latest prepared timestamp."""
    stage_counts = []
    for table, tagged_df in tagged_tables.items():
        name = lit(table.name).alias("table_name")
        has_session = ~col("reason").eqNullSafe("no_session")
        stage_counts += [
            raw[table].agg(
                name,
                count("*").alias("raw_rows"),
                count(row_timestamp(raw[table], table)).alias("valid_time_rows"),
            ),
            tagged_df.agg(
                name,
                count("*").alias("clean_rows"),
                count_if(has_session).alias("attributed_rows"),
            ),
            prepared[table].agg(
                name,
                count("*").alias("prepared_rows"),
                F.max(table.time).alias("latest_time"),
            ),
        ]
    counts_df = union_all(stage_counts)
    return counts_df.groupBy("table_name").agg(
        *(F.max(c).alias(c) for c in counts_df.columns[1:])
    )


def leakage_report(raw: Tables, run_date: RunDate) -> DataFrame:
    """Count each table's rows on or after the run date at the ``clean`` and ``prepared`` stages."""
    stages = {"clean": lit(True), "prepared": col("reason").isNull()}
    tagged_tables = tag_rejection_reasons(raw, run_date)
    return union_all(
        count_leakage_by_stage(df, table, run_date, stages)
        for table, df in tagged_tables.items()
    )


def count_leakage_by_stage(
    df: DataFrame, table: ShopTable, run_date: RunDate, stages: dict[str, Column]
) -> DataFrame:
    """Return one leakage report row per stage. ``stages`` maps stage names to row filters."""

    def build_stage_metrics(stage: str, in_stage: Column) -> Column:
        violations = count_if(in_stage & is_future(table, run_date))
        return make_struct(
            table_name=lit(table.name),
            stage=lit(stage),
            rows_checked=count_if(in_stage),
            violations=violations,
            latest_time=F.max(when(in_stage, col(table.time))),
            passed=violations == 0,
        )

    return aggregate_to_rows(
        df, (build_stage_metrics(stage, in_stage) for stage, in_stage in stages.items())
    )


def require_no_leakage(report: DataFrame) -> None:
    """Raise ``QualityError`` if any leakage check failed, listing the affected timestamp columns."""
    time_col_by_table = {table.name: table.time for table in ACTIVITY_TABLES}
    failures = sorted(
        f"{row.table_name}.{time_col_by_table[row.table_name]} ({row.violations} {row.stage} rows)"
        for row in report.filter(~col("passed")).collect()
    )
    if failures:
        raise QualityError(f"activity at or after the run date: {', '.join(failures)}")
