"""Jobs that profile the raw tables to assess data quality before use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybreak.functions.rows import union_all
from daybreak.operators import profiling, sketches
from daybreak.operators.cleaning import prepare
from daybreak.operators.comparison import purchases_against_orders
from daybreak.schema import ACTIVITY_TABLES, EVENTS, ORDERS, SESSIONS, ShopTable
from daybreak.sources import Source, read_table, read_tables


def table_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Report each column's type, missing values and text size to detect extract drift or bloat."""
    return _profile_each_table(spark, source, profiling.column_overview)


def profile_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the required columns: size, types, missing values, distinct IDs and duplicate IDs."""
    return _profile_each_table(spark, source, profiling.column_profile)


def time_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Report each table's time range and number of invalid timestamps."""
    return _profile_each_table(spark, source, profiling.time_range)


def arrival_delays(
    spark: SparkSession,
    source: Source,
    wait_hours: Sequence[int] = (0, 1, 6, 24, 72, 168),
) -> DataFrame:
    """Report how much of each feed's daily activity is still missing ``wait_hours`` after midnight.

    Use this to decide how long to wait for late-arriving data before building a snapshot, and when
    a rerun is no longer worthwhile.
    """
    raw = read_tables(spark, source, ACTIVITY_TABLES)
    return union_all(
        profiling.completeness_by_delay(raw[table], table, wait_hours) for table in raw
    )


def duplicate_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List each duplicate ID, whether its rows conflict and which row deduplication keeps."""
    return _profile_each_table(spark, source, profiling.repeated_ids)


def table_preview(spark: SparkSession, source: Source, rows: int = 3) -> DataFrame:
    """Return the first few raw rows of each table."""
    return _profile_each_table(
        spark, source, lambda df, table: profiling.first_rows(df, table, rows)
    )


def orphan_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count events with no matching session, and sessions and orders with no matching customer."""
    raw = read_tables(spark, source)
    return union_all(
        profiling.count_orphans(raw[t], raw[t.parent], t) for t in ACTIVITY_TABLES
    )


def funnel_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count events and sessions per purchase funnel stage, with conversion rates between stages."""
    return profiling.funnel(read_table(spark, source, EVENTS))


def event_type_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Report event type frequencies to detect missing, misspelt and unexpected types."""
    return profiling.value_frequencies(read_table(spark, source, EVENTS), "event_type")


def purchase_order_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return mismatches between purchase events and orders by customer and day."""
    prepared = prepare(read_tables(spark, source, ACTIVITY_TABLES))
    return purchases_against_orders(prepared[EVENTS], prepared[ORDERS])


def approx_key_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of every ID column in one scan, without shuffling rows."""
    return _profile_each_table(spark, source, sketches.key_cardinality)


def approx_frequent_keys(
    spark: SparkSession, source: Source, percent: float = 1.0
) -> DataFrame:
    """Find session, customer and product IDs that occur in at least ``percent`` of a table's rows."""
    return union_all(
        sketches.find_frequent_values(df, column, percent).select(
            lit(table.name).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for table, df in read_tables(spark, source, ACTIVITY_TABLES).items()
        for column in table.ids[1:]
    )


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """For each date, estimate how many customers had a session in the preceding 7 and 30 days."""
    return sketches.estimate_active_customers(
        prepare(read_tables(spark, source, [SESSIONS]))[SESSIONS]
    )


def _profile_each_table(
    spark: SparkSession,
    source: Source,
    report: Callable[[DataFrame, ShopTable], DataFrame],
) -> DataFrame:
    return union_all(
        report(df, table) for table, df in read_tables(spark, source).items()
    )
