"""Tests that each data quality check detects the violation it targets."""

import math
import re

import pytest
from pyspark.sql.functions import col

from daybreak.errors import QualityError
from daybreak.operators import validation
from daybreak.plans import audits, preparation, reports
from daybreak.plans.features import feature_snapshot
from daybreak.schema import CUSTOMERS, ORDERS, SNAPSHOT_ARCHIVE, SNAPSHOT_COLUMNS
from daybreak.sources import read_table
from tests.shops import (
    WORKED_EXAMPLE,
    make_extract,
    make_snapshot_df,
    make_snapshot_row,
    write_tables,
)
from tests.support import assert_same_table


def get_failed_checks(snapshot_df, customers=2):
    try:
        validation.require_valid_snapshots(snapshot_df, ["2025-10-01"], customers)
    except QualityError as error:
        return set(re.findall(r"(\w+) \(", str(error)))
    return set()


@pytest.mark.parametrize(
    "fault, checks",
    [
        ({"cart_to_purchase_conv_7d": 2.0, "orders_sum_usd_30d": -5.0}, set()),
        ({"customer_id": 1}, {"unique_key"}),
        ({"run_date": "2025-09-01"}, {"row_count"}),
        ({"orders_sum_usd_30d": None}, {"no_missing"}),
        ({"orders_sum_usd_30d": math.nan}, {"no_missing"}),
        ({"sessions_cnt_7d": 1}, {"window_nesting"}),
        ({"days_since_last_purchase": -2}, {"recency_domain"}),
        ({"view_to_cart_conv_30d": -0.1}, {"conversion_range"}),
        ({"view_to_cart_conv_30d": math.nan}, {"conversion_range", "no_missing"}),
    ],
)
def test_invalid_row_fails_only_expected_checks(spark, fault, checks):
    assert (
        get_failed_checks(
            make_snapshot_df(spark, make_snapshot_row(1), make_snapshot_row(2) | fault)
        )
        == checks
    )


def test_missing_rows_and_schema_mismatches_fail_validation(spark):
    valid_df = make_snapshot_df(spark, make_snapshot_row(1), make_snapshot_row(2))
    assert get_failed_checks(valid_df, customers=3) == {"row_count"}
    assert get_failed_checks(valid_df.limit(0)) == {"row_count"}
    assert get_failed_checks(valid_df.select(*reversed(SNAPSHOT_COLUMNS))) == {
        "column_order"
    }
    assert get_failed_checks(valid_df.drop("run_date")) == {"column_order"}
    missing_column_df = valid_df.drop("sessions_cnt_7d")
    assert get_failed_checks(missing_column_df) == {
        "column_order",
        "no_missing",
        "window_nesting",
    }


def test_null_customer_id_fails_snapshot_build(spark, tmp_path):
    customers = make_extract(CUSTOMERS, (1, "2024-01-01"), (None, "2024-01-01"))
    with pytest.raises(QualityError, match="no_missing.*row_count"):
        feature_snapshot(
            spark, write_tables(tmp_path, WORKED_EXAMPLE | {CUSTOMERS: customers})
        )


def test_strict_validation_reports_all_failed_checks(spark, messy):
    pattern = "conversion_range.*no_missing.*recency_domain.*row_count.*unique_key.*window_nesting"
    with pytest.raises(QualityError, match=pattern):
        audits.validate_snapshots(spark, messy, strict=True)


def test_accepted_and_quarantined_rows_reconcile_with_archive(spark, messy, tmp_path):
    audits.quarantine_snapshot_rows(spark, messy, str(tmp_path))
    archive_df = read_table(spark, messy, SNAPSHOT_ARCHIVE)
    output_df = spark.read.parquet(str(tmp_path / "rows"))
    assert_same_table(
        output_df.select(*archive_df.columns).toArrow(), archive_df.toArrow()
    )
    assert (tmp_path / "rows" / "status=accepted" / "folder_date=2023-01-01").is_dir()


def test_reconciliation_fails_on_corrupted_prepared_table(spark, worked, monkeypatch):
    def prepare_with_doubled_amounts(*args):
        tables = preparation.store_prepared(*args)
        return tables | {
            ORDERS: tables[ORDERS].withColumn("total_usd", col("total_usd") * 2)
        }

    monkeypatch.setattr(reports, "store_prepared", prepare_with_doubled_amounts)
    with pytest.raises(
        QualityError, match="differ in orders_avg_usd_30d, orders_sum_usd_30d$"
    ):
        reports.reconcile_feature_builds(spark, worked)
