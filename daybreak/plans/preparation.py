"""Jobs that ingest, clean and prepare the shop's raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybreak import files
from daybreak.errors import SourceError
from daybreak.functions.rows import union_all
from daybreak.functions.times import RunDate
from daybreak.operators import attrition, profiling
from daybreak.operators.cleaning import clean, require_no_future_rows, prepare
from daybreak.operators.requests import request_bounds
from daybreak.plans.defaults import SCORING_DATE
from daybreak.schema import (
    ACTIVITY_TABLES,
    ATTRIBUTED_EVENT_COLUMNS,
    CUSTOMERS,
    EVENTS,
    ORDERS,
    RUN_REQUESTS,
    SESSIONS,
    SHOP_TABLES,
    Tables,
)
from daybreak.scratch import materialize, new_scratch_path, stored
from daybreak.session import run_in_parallel
from daybreak.sources import (
    Folder,
    Source,
    load_table,
    open_source,
    read_table,
    read_tables,
)

_TABLES_BY_NAME = {table.name: table for table in SHOP_TABLES}


def load_source_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tables: Sequence[str] = tuple(_TABLES_BY_NAME),
) -> DataFrame:
    """Copy raw tables unchanged to a landing directory and return control totals for the copies.

    Downstream jobs can use the landing directory as their source, so the database is read only
    once. Nothing is written unless every table exists and has its required columns.
    """
    unknown = [name for name in tables if name not in _TABLES_BY_NAME]
    if unknown or not tables:
        raise SourceError(
            f"tables must be some of {', '.join(_TABLES_BY_NAME)}, not {unknown}"
        )
    selected = [_TABLES_BY_NAME[name] for name in tables]
    raw = dict(
        zip(
            selected,
            run_in_parallel(spark, lambda t: load_table(spark, source, t), selected),
        )
    )
    landed = _write_and_reload_tables(
        spark, raw, source, output or new_scratch_path(spark, "landing")
    )
    return union_all(
        profiling.table_fingerprint(df, table) for table, df in landed.items()
    )


def clean_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with a valid signup date, parsed as a UTC timestamp."""
    return clean(read_table(spark, source, CUSTOMERS), CUSTOMERS)


def clean_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate sessions, keeping the first row per ID that has a start time."""
    return clean(read_table(spark, source, SESSIONS), SESSIONS)


def clean_events(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate events, keeping the first row per ID that has a timestamp."""
    return clean(read_table(spark, source, EVENTS), EVENTS)


def clean_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate orders, keeping the first row per ID that has a timestamp.

    Totals are parsed as numbers, and unparseable totals default to 0.
    """
    return clean(read_table(spark, source, ORDERS), ORDERS)


def attribute_events(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Return cleaned events before the run date, enriched with their session's customer ID."""
    prepared = prepare(read_tables(spark, source, [SESSIONS, EVENTS]), run_date)
    return prepared[EVENTS].select(*ATTRIBUTED_EVENT_COLUMNS)


def prepare_sources(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Prepare and write the four tables for a run date, and return row counts after each stage."""
    raw = read_tables(spark, source)
    tagged = dict(
        zip(
            raw,
            run_in_parallel(
                spark, stored, attrition.tag_rejection_reasons(raw, run_date).values()
            ),
        )
    )
    prepared = {
        t: df.filter("reason IS NULL").drop("reason") for t, df in tagged.items()
    }
    written = store_prepared(spark, prepared, source, run_date, output)
    return attrition.count_rows_by_stage(raw, tagged, written)


def store_prepared(
    spark: SparkSession,
    prepared: Tables,
    source: Source,
    run_date: RunDate,
    output: str | None,
) -> Tables:
    """Write prepared tables and read them back. The write fails on any future activity."""
    validated = {
        table: require_no_future_rows(df, table, run_date)
        for table, df in prepared.items()
    }
    return _write_and_reload_tables(
        spark, validated, source, output or new_scratch_path(spark, "prepared")
    )


def rejected_source_rows(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the full raw rows rejected during preparation, and return their IDs and reasons."""
    raw = read_tables(spark, source)
    reasons = attrition.get_rejections(raw, run_date)
    rejected = run_in_parallel(
        spark,
        lambda table: attrition.get_rejected_rows(raw[table], stored(reasons[table])),
        raw,
    )
    output_dir = output or new_scratch_path(spark, "rejected")
    written = _write_and_reload_tables(
        spark, dict(zip(raw, rejected)), source, output_dir
    )
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", "seq", f"{table.key} AS row_id", "reason"
        )
        for table, df in written.items()
    )


def check_no_leakage(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    strict: bool = False,
) -> DataFrame:
    """Count activity on or after the run date, both before and after preparation.

    With ``strict``, any such activity raises a ``QualityError`` that names its timestamp column.
    """
    report = attrition.leakage_report(
        read_tables(spark, source, ACTIVITY_TABLES), run_date
    )
    if strict:
        report = materialize(report)
        attrition.require_no_leakage(report)
    return report


def snapshot_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each requested run date and return its label, cutoff and window start times."""
    return request_bounds(read_table(spark, source, RUN_REQUESTS))


def _write_and_reload_tables(
    spark: SparkSession, tables: Tables, source: Source, output: str
) -> Tables:
    resolved_source = open_source(source)
    target = Folder(output)
    if isinstance(resolved_source, Folder) and files.is_same_path(
        spark, resolved_source.path, output
    ):
        raise ValueError(
            "the output folder is the source folder, whose tables would be replaced"
        )
    run_in_parallel(spark, lambda table: target.save(table, tables[table]), tables)
    return read_tables(spark, target, list(tables))
