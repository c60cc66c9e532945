"""Jobs that list, validate, read and compact the CSV files in the export bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybreak import files
from daybreak.errors import QualityError
from daybreak.functions.times import RunDate
from daybreak.operators import exports
from daybreak.schema import EXPORT_FILES, EXPORT_RECEIPTS
from daybreak.scratch import materialize, new_scratch_path, stored
from daybreak.sources import Source, read_table
from daybreak.storage.outputs import overwrite_table, replacing_partitions
from daybreak.storage.snapshots import SnapshotStore


def list_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """List the run dates in the bucket with their file counts and sizes in bytes."""
    return exports.inventory(read_table(spark, source, EXPORT_FILES))


def check_export_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Check the header of every export against the snapshot's column names and order."""
    return exports.check_headers(_read_exports(spark, source))


def read_snapshot_csv(
    spark: SparkSession,
    source: Source,
    run_date: RunDate | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read the exports for one run date, or all dates, using the snapshot schema.

    Files and lines that would misalign or corrupt columns are quarantined under ``refused`` with
    the rejection reason.
    """
    parsed = stored(exports.parse_exports(_read_exports(spark, source, run_date)))
    quarantine_path = files.join(
        output or new_scratch_path(spark, "exports"), "refused"
    )
    overwrite_table(exports.get_rejections(parsed), quarantine_path)
    return exports.get_accepted_rows(parsed)


def verify_saved_snapshots(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Check that each upload receipt's object exists, is non-empty and has the recorded row count.

    With ``strict``, a missing object raises ``FileNotFoundError`` and any other failure raises
    ``QualityError``.
    """
    receipts, objects = (
        read_table(spark, source, t) for t in (EXPORT_RECEIPTS, EXPORT_FILES)
    )
    report = exports.check_receipts(receipts, objects)
    if strict:
        report = materialize(report)
        exports.require_valid_receipts(report)
    return report


def compact_exports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compact the small CSV exports into one deduplicated Parquet snapshot per date.

    Rows are partitioned by the date in their object key; the date in the CSV line is kept as
    ``exported_run_date``. The new files are read back and their row counts verified before any
    partition is replaced. Returns a report of file and line outcomes per date.
    """
    parsed = exports.parse_exports(_read_exports(spark, source))
    outcomes = materialize(exports.count_distinct_outcomes(parsed))
    exported_dates = {
        folder for (folder,) in outcomes.select("folder").distinct().collect()
    }
    with replacing_partitions(
        spark, output or new_scratch_path(spark, "compacted")
    ) as staging_path:
        store = SnapshotStore(spark, staging_path)
        store.write(exports.get_distinct_rows_by_partition(outcomes), few_files=True)
        written = store.read(exported_dates.intersection(store.dates()))
        report = materialize(exports.compaction_report(outcomes, written))
        mismatched_dates = sorted(
            r.run_date for r in report.collect() if r.rows_written != r.rows_expected
        )
        if mismatched_dates:
            raise QualityError(
                f"the stored rows do not match the exports of {', '.join(mismatched_dates)}"
            )
    return report.drop("rows_expected")


def _read_exports(
    spark: SparkSession, source: Source, run_date: RunDate | None = None
) -> DataFrame:
    return exports.filter_exports(read_table(spark, source, EXPORT_FILES), run_date)
