"""Test edge cases against hand-computed values: window bounds, ties, nulls and rounding.

All rows are synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from daybreak.cli import discover_jobs
from daybreak.errors import QualityError
from daybreak.functions.rows import create_literal_df
from daybreak.operators.statistics import compute_cumulative_gains
from daybreak.schema import (
    CUSTOMERS,
    EVENTS,
    EXPORT_FILES,
    ORDERS,
    RUN_REQUESTS,
    SESSIONS,
    SNAPSHOT_ARCHIVE,
    SNAPSHOT_COLUMNS,
)
from tests.shops import WORKED_EXAMPLE, make_extract, make_snapshot_row, write_tables
from tests.support import collect_sorted_rows

HEADER = ",".join(SNAPSHOT_COLUMNS)
REQUESTED_RUN_DATES = ("2025-09-01", "2025-10-01", " 2025-11-03 ", "2025-02-29", None)


def make_timestamp(text):
    return datetime.fromisoformat(f"2025-{text}")


def make_extract_with_arrival_times(table, *rows):
    """Build rows like ``make_extract``, using each row's last value as ``loaded_at``."""
    return [
        record | {"loaded_at": make_timestamp(row[-1])}
        for record, row in zip(make_extract(table, *rows), rows)
    ]


SHOPS = {
    "worked": WORKED_EXAMPLE
    | {
        RUN_REQUESTS: [
            {"request_id": request_id, "run_date": run_date}
            for request_id, run_date in enumerate(REQUESTED_RUN_DATES)
        ]
    },
    "late": {
        CUSTOMERS: make_extract(CUSTOMERS, (1, "2024-01-01"), (2, "2024-01-01")),
        SESSIONS: make_extract_with_arrival_times(
            SESSIONS,
            (10, 1, make_timestamp("09-30"), "10-01"),
            (11, None, None, "09-30"),
        ),
        EVENTS: make_extract_with_arrival_times(
            EVENTS,
            (1, 10, make_timestamp("09-30 01:00"), "page_view", 7, "09-30 01:00"),
            (2, None, make_timestamp("09-29"), None, 7, "09-30 00:00:00.000001"),
            (1, 10, None, "", 7, "10-01"),
            (3, 10, make_timestamp("09-30 01:00"), "Page_view", 7, "09-30 02:00"),
        ),
        ORDERS: make_extract_with_arrival_times(
            ORDERS,
            (1, 2, make_timestamp("09-20"), "5", "09-20"),
            (2, 2, make_timestamp("09-30 12:00"), "-1", "10-01 06:00"),
        ),
    },
    "extreme": {
        CUSTOMERS: make_extract(CUSTOMERS, *((n, "2024-01-01") for n in (1, 2, 3))),
        SESSIONS: make_extract(
            SESSIONS, *((n, n, make_timestamp("10-01")) for n in (1, 2, 3))
        ),
        EVENTS: [],
        ORDERS: make_extract(
            ORDERS,
            (1, 1, make_timestamp("08-31 23:59:59.999999"), "1e30"),
            (2, 1, make_timestamp("09-01"), "2e13"),
            (3, 2, make_timestamp("09-30 23:59:59.999999"), "1e-16"),
            (4, 2, make_timestamp("10-01"), "1e30"),
            (5, 3, datetime(1901, 1, 1), "3"),
        ),
    },
    "stored": {
        SNAPSHOT_ARCHIVE: [
            make_snapshot_row(
                1, "2025-09-01", orders_cnt_30d=1, days_since_last_purchase=30
            ),
            make_snapshot_row(
                2, "2025-09-01", days_since_last_purchase=30, run_date=None
            ),
            make_snapshot_row(
                3, "2025-09-01", days_since_last_purchase=29, orders_sum_usd_30d=0.0051
            ),
            make_snapshot_row(
                4, "2025-09-01", run_date="2025-9-1", orders_sum_usd_30d=math.nan
            ),
            make_snapshot_row(1, days_since_last_purchase=30, orders_sum_usd_30d=None),
            make_snapshot_row(
                1, days_since_last_purchase=60, orders_sum_usd_30d=math.inf
            ),
        ],
        EXPORT_FILES: [
            {"object_key": f"run_date=2025-09-01/{name}.csv", "body": body}
            for name, body in {
                "a": f"\r\n\n{HEADER}\r\nnot checked",
                "b": ",".join(reversed(SNAPSHOT_COLUMNS)),
                "c": f"{HEADER}\r",
                "d": "customer_id,customer_id,,RUN_DATE\n",
                "e": "\r\n",
                "f/g": "not an export",
            }.items()
        ],
    },
}

# Job name -> ((dataset name, filter condition, *selected columns), expected rows).
CASES = {
    "session_durations": (
        ("worked", "true", "session_id", "customer_id", "event_count", "duration_sec"),
        [
            (10, 1, 5, 300),
            (11, 1, 0, 0),
            (12, 1, 2, 541),
            (20, 2, 4, 420),
            (40, 4, 1, 0),
        ],
    ),
    "product_window_features": (
        ("worked", "true"),
        [
            (2, 0, 0, 0, 1, 0, 0, 0, 1),
            (3, 1, 1, 0, 0, 0, 0, 1, 1),
            (4, 1, 1, 0, 0, 0, 0, 1, 1),
            (7, 3, 3, 0, 0, 0, 0, 1, 1),
            (8, 0, 0, 1, 1, 0, 0, 1, 1),
            (9, 0, 0, 0, 0, 0, 0, 1, 1),
        ],
    ),
    "daily_feature_history": (
        ("worked", "customer_id = 2 AND day(run_date) IN (1, 7, 8, 9, 31)"),
        [
            (2, "2025-09-01", 1, 1, 0, 0, 0, 0, 1, 1),
            (2, "2025-09-07", 1, 1, 1, 1, 2, 2, 2, 2),
            (2, "2025-09-08", 0, 1, 1, 1, 2, 2, 1, 2),
            (2, "2025-09-09", 0, 1, 0, 1, 0, 2, 0, 2),
            (2, "2025-10-01", 0, 0, 0, 1, 0, 2, 0, 1),
        ],
    ),
    "snapshot_lookup_for_orders": (
        ("worked", "true"),
        [
            (1000, 1, make_timestamp("09-24 00:05"), "2025-09-01", 23, 0, 0, 0, -1),
            (1001, 1, make_timestamp("09-30 23:00"), "2025-09-01", 29, 0, 0, 0, -1),
            (1002, 1, make_timestamp("10-01"), "2025-10-01", 0, 4, 3, 100.5, 0),
            (2000, 2, make_timestamp("08-31 23:59:59"), *[None] * 6),
        ],
    ),
    "snapshot_bounds": (
        ("worked", "request_id >= 2"),
        [
            (
                2,
                True,
                "2025-11-03",
                make_timestamp("11-03"),
                make_timestamp("10-27"),
                make_timestamp("10-04"),
            ),
            (3, False, *[None] * 4),
            (4, False, *[None] * 4),
        ],
    ),
    "profile_sources": (
        ("worked", "column_name IN ('event_id', 'product_id', 'total_usd')"),
        [
            ("shop_events", "event_id", "bigint", 18, 10, 0, 16, 2),
            ("shop_events", "product_id", "bigint", 18, 10, 6, 9, None),
            ("shop_orders", "total_usd", "string", 5, 7, 0, None, None),
        ],
    ),
    "time_bounds": (
        ("worked", "true"),
        [
            (
                "shop_customers",
                "signup_date",
                datetime(2023, 3, 3),
                make_timestamp("10-15"),
                1,
            ),
            (
                "shop_events",
                "event_time",
                make_timestamp("08-31 23:55"),
                make_timestamp("10-01"),
                1,
            ),
            (
                "shop_orders",
                "order_time",
                make_timestamp("08-31 23:59:59"),
                make_timestamp("10-01"),
                0,
            ),
            (
                "shop_sessions",
                "start_time",
                make_timestamp("08-31 23:55"),
                make_timestamp("10-01"),
                1,
            ),
        ],
    ),
    "duplicate_key_conflicts": (
        ("worked", "true"),
        [
            ("shop_customers", 1, 2, 2, 1),
            ("shop_events", 106, 2, 2, 7),
            ("shop_events", 107, 2, 2, 10),
            ("shop_orders", 1000, 2, 2, 1),
            ("shop_sessions", 10, 2, 2, 1),
        ],
    ),
    "purchase_order_reconciliation": (
        ("worked", "true"),
        [
            (1, date(2025, 9, 30), 0, 1, 0),
            (2, date(2025, 8, 31), 0, 1, 40),
            (2, date(2025, 9, 1), 2, 0, 0),
        ],
    ),
    # The mean of 25.125 and the standard deviation of 0.125 are rounded half to even.
    "feature_summary": (
        ("worked", "column_name RLIKE '^(days|orders_sum|view_to_cart_conv_7d)'"),
        [
            ("days_since_last_purchase", 4, 7, 15.34, -1, -1, -0.5, 7.5, 30),
            ("orders_sum_usd_30d", 4, 25.12, 50.25, 0, 0, 0, 25.12, 100.5),
            ("view_to_cart_conv_7d", 4, 0.06, 0.12, 0, 0, 0, 0.06, 0.25),
        ],
    ),
    "segment_preview": (
        ("worked", "true", "segment", "customer_id"),
        [("active", 1), ("inactive", 2), ("inactive", 3), ("inactive", 5)],
    ),
    "activity_segments": (
        ("worked", "true"),
        [
            ("buying", 1, 0.25, 3, 0.25, 1, 100.5),
            ("inactive", 2, 0.5, 0, 0, 0, 0),
            ("lapsed", 1, 0.25, 0, 0, 2, 0),
        ],
    ),
    "feature_predictive_power": (
        ("worked", "feature IN ('add_to_cart_cnt_30d', 'cart_to_purchase_conv_30d')"),
        [
            ("2025-09-01", "add_to_cart_cnt_30d", 0, 4, None),
            ("2025-09-01", "cart_to_purchase_conv_30d", 0, 4, None),
            ("2025-10-01", "add_to_cart_cnt_30d", 1, 3, 2.5 / 3),
            ("2025-10-01", "cart_to_purchase_conv_30d", 1, 3, 2 / 3),
        ],
    ),
    "stream_sliding_funnel": (
        ("worked", "run_date = '2025-10-01' OR run_date >= '2025-10-31'"),
        [
            ("2025-10-01", 7, 7, 2, 0, 1, 2 / 7, 0.5),
            ("2025-10-01", 30, 7, 3, 0, 3, 3 / 7, 1),
            ("2025-10-31", 30, 0, 0, 0, 1, 0, 0),
        ],
    ),
    "orphan_counts": (
        ("late", "true"),
        [
            ("shop_events", "shop_sessions", 4, 1, 1),
            ("shop_orders", "shop_customers", 2, 0, 0),
            ("shop_sessions", "shop_customers", 2, 1, 1),
        ],
    ),
    "event_type_frequencies": (
        ("late", "true"),
        [(1, "", 1), (2, "Page_view", 1), (3, "page_view", 1), (4, None, 1)],
    ),
    "arrival_delays": (
        ("late", "table_name = 'shop_orders' AND wait_hours IN (6, 24)"),
        [("shop_orders", 6, 2, 1, 0.5), ("shop_orders", 24, 2, 0, 0)],
    ),
    "late_data_impact": (
        ("late", "feature RLIKE '^(days|orders_sum|page_view_cnt_7d)'"),
        [
            ("days_since_last_purchase", 10, -1, 0, 1),
            ("orders_sum_usd_30d", 5, 4, 0, 1),
            ("page_view_cnt_7d", 0, 1, 1, 0),
        ],
    ),
    "stream_load_quality": (
        ("late", "table_name != 'shop_orders'"),
        [
            ("shop_events", date(2025, 9, 30), 3, 0, 1, 0, 1),
            ("shop_events", date(2025, 10, 1), 1, 1, 0, 1, 0),
            ("shop_sessions", date(2025, 9, 30), 1, 1, 1, 0, 0),
            ("shop_sessions", date(2025, 10, 1), 1, 0, 0, 0, 0),
        ],
    ),
    "features_at_session_start": (
        ("extreme", "true", "customer_id", "orders_sum_usd_30d"),
        [(1, 2e13), (2, 1e-16), (3, 0)],
    ),
    "order_features": (
        ("extreme", "true", "customer_id", "orders_sum_usd_30d"),
        [(1, 2e13), (2, 1e-16), (3, 0)],
    ),
    "feature_consistency_audit": (
        (
            "stored",
            "folder_date = '2025-09-01'",
            "rule_name",
            "rows_checked",
            "violations",
        ),
        [
            ("date_label", 3, 1),
            ("order_average", 3, 1),
            ("recency_orders", 4, 1),
            ("view_to_cart", 4, 0),
        ],
    ),
    "feature_drift": (
        (
            "stored",
            "feature RLIKE '^(days|orders_sum)'",
            "earlier_count",
            "later_mean",
            "max_gap",
        ),
        [(3, None, None), (4, 45, 0.5)],
    ),
    "check_export_columns": (
        (
            "stored",
            "true",
            "status",
            "field_count",
            "missing_names",
            "unexpected_fields",
        ),
        [
            ("different", 4, 18, 2),
            ("different", 19, 1, 1),
            ("empty", 0, 19, 0),
            ("ok", 19, 0, 0),
            ("reordered", 19, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        name: write_tables(tmp_path_factory.mktemp(name), SHOPS[name]) for name in SHOPS
    }


@pytest.fixture(scope="module")
def runs(spark, folders):
    def run_job(name, dataset, condition, *columns):
        return collect_sorted_rows(
            discover_jobs()[name](spark, folders[dataset]).filter(condition), *columns
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name, *args) for name, (args, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(runs, name):
    assert runs[name].result() == CASES[name][1]


def test_oversized_window_covers_full_history(spark, folders):
    result = discover_jobs()["custom_window_features"](
        spark, folders["extreme"], window_days=[2 * 10**9]
    )
    assert collect_sorted_rows(result, "customer_id", "orders_cnt") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_incomplete_label_window_warns_or_raises_in_strict_mode(spark, worked, caplog):
    discover_jobs()["labelled_snapshots"](spark, worked, ["2025-09-25", "2025-09-26"])
    assert caplog.messages == ["the orders do not cover the week after 2025-09-26"]
    with pytest.raises(QualityError, match="week after 2025-11-15"):
        discover_jobs()["labelled_snapshots"](
            spark, worked, ["2025-11-15"], strict=True
        )


def test_cumulative_gains_weight_boundary_ties_equally(spark):
    scored_rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    report = compute_cumulative_gains(
        create_literal_df(spark, scored_rows, "score double, bought boolean")
    )
    expected = [
        (10, 0.4, 0.4, 0.36, 0.2, 2),
        (50, 2, 1.5, 1.4, 0.75, 1.5),
        (100, 4, 2, 2, 1, 1),
    ]
    rows = collect_sorted_rows(report)
    assert [row[0] for row in rows] == list(range(1, 101))
    assert [rows[9], rows[49], rows[99]] == list(map(pytest.approx, expected))
