"""Jobs that validate and compare snapshots written by earlier runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from daybreak import files
from daybreak.functions.rows import create_literal_df
from daybreak.operators import comparison, exports, sketches, statistics, validation
from daybreak.schema import CUSTOMERS, EXPORT_FILES, SNAPSHOT_ARCHIVE, SNAPSHOT_RERUN
from daybreak.scratch import materialize, new_scratch_path
from daybreak.sources import Source, open_published, read_table
from daybreak.storage.outputs import overwrite_table


def validate_snapshots(
    spark: SparkSession,
    source: Source,
    shop: Source | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the seven data quality checks on every stored snapshot.

    Failures are reported as rows, or with ``strict`` raised together in one ``QualityError``.
    The expected customers are read from ``shop``, which defaults to ``source``.
    """
    customer_count = validation.count_customers(
        read_table(spark, shop or source, CUSTOMERS)
    )
    report = validation.check_snapshots(
        _read_archive(spark, source), "folder_date", customer_count
    )
    if strict:
        report = materialize(report)
        validation.require_checks_passed(report)
    return report


def audit_snapshot_store(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Check the integrity of each date in the store at ``source`` using its files and receipts.

    A date's ``status`` is the first match among ``no_receipt``, ``not_found`` (no data file),
    ``empty_object`` (a zero-byte file), ``count_mismatch``, ``invalid`` (its rows fail a
    check) and ``ok``. The audit is read-only. With ``strict``, missing data raises
    ``FileNotFoundError`` and any other failure raises ``QualityError``.
    """
    published = open_published(source)
    store = published.store(spark)
    header_report = exports.check_headers(
        exports.filter_exports(published.load(spark, EXPORT_FILES))
    )
    misaligned_dates = exports.list_partition_dates(
        header_report.filter("status IN ('reordered', 'different')")
    )
    claimed_counts = {day: receipt.rows for day, receipt in store.receipts().items()}
    inventory = create_literal_df(
        spark,
        [
            (d, claimed_counts.get(d), min(store.sizes(d).values(), default=None))
            for d in store.dates()
        ],
        "run_date string, claimed_rows long, least_bytes long",
    ).dropna(how="all", subset=["claimed_rows", "least_bytes"])

    has_files = col("least_bytes").isNotNull()
    totals = {
        c: when(has_files, zeroifnull(c)) for c in ("rows_found", "page_views_30d")
    }
    status = (
        when(col("claimed_rows").isNull(), "no_receipt")
        .when(~has_files, "not_found")
        .when(col("least_bytes") == 0, "empty_object")
        .when(col("rows_found") != col("claimed_rows"), "count_mismatch")
        .when(col("is_broken") | col("run_date").isin(misaligned_dates), "invalid")
        .otherwise("ok")
    )
    quality_summary = validation.summarise_quality_by_date(
        store.archive(strict=False), sum(claimed_counts.values()) or None
    )
    report = (
        inventory.join(quality_summary, "run_date", "left")
        .withColumns(totals)
        .select("run_date", status.alias("status"), "claimed_rows", *totals)
    )
    if strict:
        report = materialize(report)
        exports.require_valid_receipts(
            report.withColumnRenamed("run_date", "object_key")
        )
    return report


def quarantine_snapshot_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine stored rows that fail validation and return them with their failed checks.

    A single write partitions all rows by date under ``rows/status=accepted`` or
    ``rows/status=quarantined``.
    """
    checked = validation.with_failed_checks(_read_archive(spark, source))
    status = when(col("failed_checks") == "", "accepted").otherwise("quarantined")
    with_status = checked.withColumn("status", status)
    path = files.join(output or new_scratch_path(spark, "quarantine"), "rows")
    partition_cols = ["status", "folder_date"]
    overwrite_table(
        with_status.hint("rebalance", *partition_cols), path, partition_cols
    )
    stored = spark.read.schema(with_status.schema).parquet(path)
    return stored.filter(col("status") == "quarantined").select(*checked.columns)


def feature_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored rows with an incorrect run date or mutually inconsistent features."""
    return validation.audit_consistency(_read_archive(spark, source))


def customer_set_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers added or removed between consecutive stored snapshots."""
    archive = _read_archive(spark, source)
    return comparison.customer_changes(archive, comparison.folder_dates(archive))


def snapshot_value_diff(
    spark: SparkSession, source: Source, rerun: Source | None = None
) -> DataFrame:
    """Return the material cell-level differences between the archive and a rerun.

    Only the rerun's dates are compared. It is read from ``rerun``, which defaults to ``source``.
    """
    archive_df = _read_archive(spark, source)
    rerun_df = read_table(spark, rerun or source, SNAPSHOT_RERUN)
    comparison.require_same_layout(archive_df, rerun_df)
    is_rerun_date = col("folder_date").isin(comparison.folder_dates(rerun_df))
    filtered_dfs = (
        df.filter(is_rerun_date & col("customer_id").isNotNull())
        for df in (archive_df, rerun_df)
    )
    join_keys = ["folder_date", "customer_id"]
    differences = comparison.cell_differences(*filtered_dfs, join_keys)
    return differences.toDF(*join_keys, "column_name", "archive_value", "rerun_value")


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each feature's distribution drift between consecutive stored snapshots."""
    archive = _read_archive(spark, source)
    return statistics.compute_drift(archive, comparison.folder_dates(archive))


def approx_feature_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of every feature in every stored snapshot."""
    return sketches.estimate_feature_quantiles(_read_archive(spark, source), percents)


def _read_archive(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, SNAPSHOT_ARCHIVE)
