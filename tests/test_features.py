"""Tests for feature values against hand-computed results, and for point-in-time correctness."""

from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from daybreak.operators import features as operators
from daybreak.operators import windows
from daybreak.operators.cleaning import prepare
from daybreak.plans import features
from daybreak.schema import (
    ACTIVITY_TABLES,
    CUSTOMERS,
    EVENTS,
    FEATURES,
    ORDERS,
    SESSIONS,
    SNAPSHOT_SCHEMA,
)
from daybreak.sources import read_tables
from tests.shops import WORKED_EXAMPLE, make_extract, write_tables
from tests.support import assert_same_table, collect_sorted_rows

RUN_DATE = "2025-10-01"

EXPECTED_SNAPSHOT = {
    "customer_id": (1, 2, 3, 5),
    "run_date": (RUN_DATE,) * 4,
    "page_view_cnt_7d": (4, 0, 0, 1),
    "page_view_cnt_30d": (4, 0, 0, 1),
    "add_to_cart_cnt_7d": (1, 0, 0, 0),
    "add_to_cart_cnt_30d": (1, 1, 0, 0),
    "view_to_cart_conv_7d": (0.25, 0, 0, 0),
    "view_to_cart_conv_30d": (0.25, 0, 0, 0),
    "cart_to_purchase_conv_7d": (1, 0, 0, 0),
    "cart_to_purchase_conv_30d": (1, 2, 0, 0),
    "unique_products_7d": (3, 0, 0, 1),
    "unique_products_30d": (3, 1, 0, 1),
    "avg_session_duration_sec_30d": ((300 + 0 + 541) / 3, 0, 0, 0),
    "sessions_cnt_7d": (2, 0, 0, 0),
    "sessions_cnt_30d": (3, 0, 0, 0),
    "days_since_last_purchase": (0, 30, -1, -1),
    "orders_cnt_30d": (2, 0, 0, 0),
    "orders_sum_usd_30d": (100.5, 0, 0, 0),
    "orders_avg_usd_30d": (50.25, 0, 0, 0),
}


def collect_by_column(df):
    return dict(zip(df.columns, zip(*collect_sorted_rows(df))))


def test_snapshot_matches_expected_values_and_schema(spark, worked):
    snapshot_df = features.feature_snapshot(spark, worked, RUN_DATE)
    assert snapshot_df.schema.simpleString() == SNAPSHOT_SCHEMA.simpleString()
    assert collect_by_column(snapshot_df) == EXPECTED_SNAPSHOT


def test_deduplication_keeps_earliest_record_without_seq_column(spark, worked):
    raw_tables = {
        t: df.drop("seq", "loaded_at") for t, df in read_tables(spark, worked).items()
    }
    second_purchase_overrides = {
        "cart_to_purchase_conv_7d": (2, 0, 0, 0),
        "cart_to_purchase_conv_30d": (2, 2, 0, 0),
    }
    assert (
        collect_by_column(features.plan_snapshots(raw_tables, [RUN_DATE]))
        == EXPECTED_SNAPSHOT | second_purchase_overrides
    )


def test_snapshot_excludes_activity_at_cutoff(spark, tmp_path):
    rows_at_cutoff = {
        SESSIONS: (60, 3, RUN_DATE),
        EVENTS: (999, 10, RUN_DATE, "page_view", 77),
        ORDERS: (3000, 3, RUN_DATE, "5"),
    }
    tables = WORKED_EXAMPLE | {
        table: [*WORKED_EXAMPLE[table], make_extract(table, row)[0] | {"seq": 0}]
        for table, row in rows_at_cutoff.items()
    }
    assert (
        collect_by_column(
            features.feature_snapshot(spark, write_tables(tmp_path, tables))
        )
        == EXPECTED_SNAPSHOT
    )


def test_customers_without_any_activity_get_defaults(spark, tmp_path):
    source = write_tables(tmp_path, WORKED_EXAMPLE | dict.fromkeys(ACTIVITY_TABLES, []))
    defaults = dict.fromkeys(FEATURES, (0,) * 4) | {
        "days_since_last_purchase": (-1,) * 4
    }
    assert (
        collect_by_column(features.feature_snapshot(spark, source))
        == EXPECTED_SNAPSHOT | defaults
    )


@pytest.mark.parametrize("table", ACTIVITY_TABLES, ids=repr)
def test_features_reject_table_not_filtered_by_cutoff(spark, worked, table):
    raw_tables = read_tables(spark, worked)
    leaky_tables = prepare(raw_tables, RUN_DATE) | {table: prepare(raw_tables)[table]}
    with pytest.raises(
        SparkRuntimeException, match=f"{table.time} is at or after {RUN_DATE}"
    ):
        operators.snapshots(leaky_tables, [RUN_DATE]).collect()


def test_multi_date_run_matches_single_date_runs_regardless_of_partitioning(
    spark, messy
):
    raw_tables = read_tables(spark, messy)
    run_dates = ["2025-09-30", RUN_DATE]
    multi_date_df = features.plan_snapshots(
        {t: df.repartition(5) for t, df in raw_tables.items()}, run_dates
    )
    first_df, second_df = (
        features.plan_snapshots(raw_tables, [run_date]) for run_date in run_dates
    )
    assert_same_table(multi_date_df.toArrow(), first_df.union(second_df).toArrow())


def test_custom_30_day_window_matches_snapshot(spark, worked):
    actual = collect_by_column(
        features.custom_window_features(spark, worked, window_days=[30])
    )
    assert all(
        actual[name] == EXPECTED_SNAPSHOT[f"{name}_30d"]
        for name in operators.WINDOW_MEASURES
    )


@pytest.mark.parametrize("lengths", [[], [0], [7, -1], [1.5]])
def test_window_lengths_must_be_positive_integers(lengths):
    with pytest.raises(ValueError, match="window lengths"):
        windows.TrailingWindows([RUN_DATE], lengths)


def test_long_backfill_is_batched_without_dropping_dates():
    run_dates = [str(date(2025, 1, 1) + timedelta(days=n)) for n in range(70)]
    batches = windows.batch_run_dates(reversed(run_dates))
    assert [len(batch) for batch in batches] == [32, 32, 6]
    assert sum(batches, []) == run_dates


def test_large_old_order_does_not_reduce_precision_of_later_spend(spark, tmp_path):
    tables = {
        CUSTOMERS: make_extract(CUSTOMERS, (1, "2024-01-01")),
        SESSIONS: make_extract(
            SESSIONS, (1, 1, "2025-01-02"), (2, 1, "2025-06-02"), (3, 1, "2025-09-01")
        ),
        EVENTS: [],
        ORDERS: make_extract(
            ORDERS,
            (1, 1, "2025-01-01", "1e30"),
            (2, 1, "2025-03-01", "9e12"),
            (3, 1, "2025-06-01", "0.07"),
        ),
    }
    result_df = features.features_at_session_start(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted_rows(result_df, "session_id", "orders_sum_usd_30d") == [
        (1, 1e30),
        (2, 0.07),
        (3, 0.0),
    ]
