"""Jobs that summarise a newly built snapshot or reconcile two builds of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybreak.errors import QualityError
from daybreak.functions.times import RunDate
from daybreak.operators import comparison, features, statistics
from daybreak.operators.cleaning import loaded_between, prepare
from daybreak.plans.defaults import SCORING_DATE, TRAINING_DATE
from daybreak.plans.features import plan_snapshots
from daybreak.plans.preparation import store_prepared
from daybreak.schema import ACTIVITY_TABLES
from daybreak.scratch import materialize
from daybreak.sources import Source, read_tables


def feature_summary(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric snapshot column."""
    snapshot_df = _plan_snapshot(spark, source, run_date)
    numeric_columns = [name for name, dtype in snapshot_df.dtypes if dtype != "string"]
    return statistics.describe_features(snapshot_df, numeric_columns)


def feature_correlations(
    spark: SparkSession, source: Source, run_date: RunDate = TRAINING_DATE
) -> DataFrame:
    """Compute pairwise linear and rank correlations to identify redundant features."""
    return statistics.compute_correlations(_plan_snapshot(spark, source, run_date))


def segment_preview(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE, rows: int = 5
) -> DataFrame:
    """Return a few active and inactive customers from a snapshot for manual inspection."""
    return statistics.spot_check(
        materialize(_plan_snapshot(spark, source, run_date)), rows
    )


def activity_segments(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Summarise a snapshot by activity level so inactive customers do not skew the statistics."""
    return statistics.summarise_by_activity(_plan_snapshot(spark, source, run_date))


def reconcile_feature_builds(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Verify that the stored prepared tables produce the same features as the raw tables.

    Raises a ``QualityError`` on any mismatch; otherwise returns both builds' totals per feature.
    """
    raw = read_tables(spark, source)
    direct_df = plan_snapshots(raw, [run_date])
    prepared = store_prepared(spark, prepare(raw, run_date), source, run_date, output)
    rebuilt_df = features.snapshots(prepared, [run_date])
    comparison.require_same_layout(direct_df, rebuilt_df)
    report = materialize(comparison.feature_differences(direct_df, rebuilt_df))
    if mismatched_features := sorted(
        row.feature for row in report.collect() if row.mismatches
    ):
        raise QualityError(f"the two builds differ in {', '.join(mismatched_features)}")
    return report.select(
        "feature",
        "customers",
        col("left_total").alias("direct_total"),
        col("right_total").alias("prepared_total"),
        "mismatches",
    )


def late_data_impact(
    spark: SparkSession, source: Source, run_date: RunDate = SCORING_DATE
) -> DataFrame:
    """Compare the snapshot as of inference time with one recomputed to include late-arriving rows."""
    raw = read_tables(spark, source)
    on_time = raw | {
        table: loaded_between(raw[table], None, run_date) for table in ACTIVITY_TABLES
    }
    snapshots = (plan_snapshots(tables, [run_date]) for tables in (on_time, raw))
    return comparison.feature_differences(*snapshots).select(
        "feature",
        col("left_total").alias("on_time_total"),
        col("right_total").alias("final_total"),
        col("raised").alias("customers_raised"),
        col("lowered").alias("customers_lowered"),
    )


def _plan_snapshot(spark: SparkSession, source: Source, run_date: RunDate) -> DataFrame:
    return plan_snapshots(read_tables(spark, source), [run_date])
