"""Data quality checks on snapshots: reports, pre-publish validation and row-level checks."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    struct,
    when,
)

from daybreak.errors import QualityError
from daybreak.functions.numbers import finite_or_null, ratio_or_zero
from daybreak.functions.rows import all_of, any_of, make_struct, aggregate_to_rows
from daybreak.operators.cleaning import parse_valid_rows
from daybreak.operators.joins import salted_join
from daybreak.operators.tasks import dealt
from daybreak.schema import (
    CUSTOMERS,
    FEATURES,
    NO_PURCHASE_SENTINEL,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
)

# Counts computed for both windows. The 7-day value must never exceed the 30-day value.
_NESTED_COUNTS = ("page_view_cnt", "add_to_cart_cnt", "unique_products", "sessions_cnt")

_HALF_CENT = 0.005
_RATIO_TOLERANCE = 1e-6


def count_customers(raw_customers: DataFrame) -> int:
    """Return a snapshot's expected row count, independently of the deduplication that builds it."""
    return (
        parse_valid_rows(raw_customers, CUSTOMERS)
        .agg(count_distinct("customer_id"))
        .first()[0]
    )


def build_violation_conditions(snapshots: DataFrame) -> dict[str, Column]:
    """Map each row-level check to a non-null boolean column that is true when the row fails it.

    A null, a NaN or a missing column fails every check that references it.
    """
    existing_exprs = {
        name: f"nanvl(`{name}`, NULL)" if dtype in ("double", "float") else f"`{name}`"
        for name, dtype in snapshots.dtypes
    }
    exprs = dict.fromkeys(SNAPSHOT_COLUMNS, "NULL") | existing_exprs
    constraints = {
        "no_missing": [f"{expr} IS NOT NULL" for expr in exprs.values()],
        "window_nesting": [
            f"{exprs[f'{n}_7d']} <= {exprs[f'{n}_30d']}" for n in _NESTED_COUNTS
        ],
        "recency_domain": [
            f"{exprs['days_since_last_purchase']} >= {NO_PURCHASE_SENTINEL}"
        ],
        "conversion_range": [
            f"{exprs[name]} >= 0" for name in FEATURES if "_conv_" in name
        ],
    }
    return {
        check: F.expr(f"({' AND '.join(conditions)}) IS NOT TRUE")
        for check, conditions in constraints.items()
    }


def check_snapshots(
    snapshots: DataFrame, by: str, expected_rows: int, size: int | None = None
) -> DataFrame:
    """Run all seven checks per snapshot; return ``by``, ``check_name``, ``violations``, ``passed``.

    Args:
        by: the column that identifies each snapshot.
        expected_rows: the expected row count of each snapshot, one row per customer.
        size: approximate total row count, if known, used to choose the partition count.
    """
    violation_conditions = build_violation_conditions(snapshots)
    key_cols = dict.fromkeys(
        name for name in (by, *SNAPSHOT_KEY) if name in snapshots.columns
    )
    flagged = snapshots.select(
        *key_cols, *(cond.alias(check) for check, cond in violation_conditions.items())
    )
    per_key = (
        dealt(flagged, size, *key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            *(count_if(check).alias(check) for check in violation_conditions),
        )
    )
    violation_counts = {
        "unique_key": F.sum("copies") - F.count("*"),
        "row_count": F.abs(F.sum("copies") - expected_rows),
        "column_order": lit(
            tuple(_get_data_columns(snapshots, by)) != SNAPSHOT_COLUMNS
        ).cast("long"),
        **{check: F.sum(check) for check in violation_conditions},
    }
    return (
        per_key.groupBy(by)
        .agg(*(count.alias(check) for check, count in violation_counts.items()))
        .unpivot(by, list(violation_counts), "check_name", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def require_checks_passed(report: DataFrame) -> None:
    """Raise a single ``QualityError`` listing all failures, if any, in a ``check_snapshots`` report."""
    _raise_on_failures(report.collect())


def require_valid_snapshots(
    snapshots: DataFrame, run_dates: Collection[str], expected_rows: int
) -> None:
    """Validate the snapshots for ``run_dates``, raising one ``QualityError`` for all failed checks."""
    if "run_date" not in snapshots.columns:
        raise QualityError(
            "snapshot checks failed: column_order (there is no run_date)"
        )
    size = expected_rows * len(run_dates)
    report = check_snapshots(snapshots, "run_date", expected_rows, size).collect()
    actual_dates = {row.run_date for row in report}
    expected_dates = set(run_dates) if expected_rows else set()
    _raise_on_failures(
        report,
        *(
            f"row_count (no rows in {run_date})"
            for run_date in expected_dates - actual_dates
        ),
        *(
            f"row_count (stray rows in {run_date})"
            for run_date in actual_dates - expected_dates
        ),
    )


def summarise_quality_by_date(archive: DataFrame, size: int | None = None) -> DataFrame:
    """Report row count, page views and whether any row is invalid for each folder's ``run_date``.

    Pass the approximate row count as ``size`` to scale the partition count and bound task memory.
    """
    key_cols = ["folder_date", *SNAPSHOT_KEY]
    is_invalid = any_of(build_violation_conditions(archive).values())
    flagged = archive.select(
        *key_cols, "page_view_cnt_30d", is_invalid.alias("is_faulty")
    )
    per_key = (
        dealt(flagged, size, *key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            F.sum("page_view_cnt_30d").alias("views"),
            bool_or("is_faulty").alias("is_faulty"),
        )
    )
    return per_key.groupBy(col("folder_date").cast("string").alias("run_date")).agg(
        F.sum("copies").alias("rows_found"),
        F.sum("views").alias("page_views_30d"),
        F.expr("bool_or(is_faulty OR copies > 1) AS is_broken"),
    )


def with_failed_checks(archive: DataFrame) -> DataFrame:
    """Add ``failed_checks``: the checks that the row fails, sorted and comma-separated."""
    keyed = archive.withColumn("_key", struct("folder_date", *SNAPSHOT_KEY))
    duplicate_keys = (
        keyed.groupBy("_key").agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    # Salt by input partition id, since the rows of a hot key may be identical.
    joined = salted_join(keyed, duplicate_keys, ["_key"], spark_partition_id(), "left")
    violation_conditions = {
        **build_violation_conditions(archive),
        "unique_key": col("_copies").isNotNull(),
    }
    failed_checks = (
        when(violation_conditions[check], check)
        for check in sorted(violation_conditions)
    )
    return joined.select(
        *archive.columns, concat_ws(",", *failed_checks).alias("failed_checks")
    )


def filter_valid_rows(archive: DataFrame) -> DataFrame:
    """Return the snapshot columns of rows that pass every check and match their folder's date."""
    checked = with_failed_checks(archive.filter(_run_date_matches_folder()))
    return checked.filter(col("failed_checks") == "").select(*SNAPSHOT_COLUMNS)


def audit_consistency(archive: DataFrame) -> DataFrame:
    """Count the rows checked and the violations for each snapshot and consistency rule."""
    recency = col("days_since_last_purchase")
    orders = col("orders_cnt_30d")
    total = finite_or_null(col("orders_sum_usd_30d"))
    mean = finite_or_null(col("orders_avg_usd_30d"))
    views = col("page_view_cnt_30d")
    carts = col("add_to_cart_cnt_30d")
    ratio = finite_or_null(col("view_to_cart_conv_30d"))

    # An order 30 whole days old is in the window only if it falls exactly on the window start.
    is_recency_consistent = when(orders > 0, recency.between(0, 30)).otherwise(
        ~recency.between(0, 29)
    )
    is_ratio_consistent = F.abs(ratio - ratio_or_zero(carts, views)) <= _RATIO_TOLERANCE
    rules = {
        "date_label": ([col("run_date")], _run_date_matches_folder()),
        "recency_orders": ([orders, recency], is_recency_consistent),
        "order_average": (
            [orders, total, mean],
            F.abs(mean * orders - total) <= _HALF_CENT,
        ),
        "view_to_cart": ([views, carts, ratio], is_ratio_consistent),
    }

    def evaluate_rule(rule: str, inputs: list[Column], condition: Column) -> Column:
        has_inputs = all_of(value.isNotNull() for value in inputs)
        return make_struct(
            rule_name=lit(rule),
            rows_checked=count_if(has_inputs),
            violations=count_if(has_inputs & ~condition),
        )

    results = (evaluate_rule(rule, *spec) for rule, spec in rules.items())
    return aggregate_to_rows(archive, results, by=["folder_date"])


def _run_date_matches_folder() -> Column:
    return col("run_date") == col("folder_date").cast("string")


def _get_data_columns(snapshots: DataFrame, by: str) -> list[str]:
    return [name for name in snapshots.columns if name != by or by in SNAPSHOT_COLUMNS]


def _raise_on_failures(report: list[Row], *other_failures: str) -> None:
    failures = [
        f"{check} ({count} in {date})"
        for date, check, count, passed in report
        if not passed
    ]
    failures.extend(other_failures)
    if failures:
        raise QualityError(f"snapshot checks failed: {', '.join(sorted(failures))}")
