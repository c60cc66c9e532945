"""Tests for keyed tables and the incremental jobs that update them."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from daybreak import files
from daybreak.functions.rows import create_literal_df
from daybreak.functions.times import day_number
from daybreak.plans import incremental
from daybreak.schema import (
    CUSTOMERS,
    EVENTS,
    ORDERS,
    SESSIONS,
    SHOP_TABLES,
    build_schema,
)
from daybreak.storage import keyed_table
from daybreak.storage.journal import Journal
from daybreak.storage.keyed_table import KeyedTable
from daybreak.storage.merges import apply_count_deltas, upsert_keep_first
from tests.messy import generate_messy_tables
from tests.shops import make_extract, write_tables
from tests.support import assert_matches_sql, get_file_mtimes, collect_sorted_rows

COUNTS_SCHEMA = build_schema(id="long", total="long")
VERSIONS_SCHEMA = build_schema(id="long", seq="long", text="string")


def test_table_matches_reference_dict_across_merges_and_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["id"], ["id"], max_folders=2
    )
    expected, rng = {}, Random(0)
    for i in range(6):
        deltas = [(rng.randrange(8), rng.choice([-1, 1])) for _ in range(10)]
        apply_count_deltas(
            table, create_literal_df(spark, deltas, COUNTS_SCHEMA), f"step_{i}"
        )
        for key, delta in deltas:
            expected[key] = expected.get(key, 0) + delta
        assert collect_sorted_rows(table.read()) == sorted(
            item for item in expected.items() if item[1]
        )
    assert table.has("step_0")
    assert table.unused_folders()


def test_compaction_skips_large_old_folder(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], max_folders=2)
    apply_count_deltas(
        table, spark.range(1, 50_001).selectExpr("id", "id AS total"), "bulk"
    )
    for i, delta in enumerate([(1, -1), (2, 1), (2, 1), (3, 1)]):
        apply_count_deltas(
            table, create_literal_df(spark, [delta], COUNTS_SCHEMA), f"step_{i}"
        )
    assert collect_sorted_rows(table.read().filter("id <= 4")) == [
        (2, 4),
        (3, 4),
        (4, 4),
    ]
    active_folders = set(map(str, tmp_path.glob("0*"))) - set(table.unused_folders())
    assert len(active_folders) == 3 and min(active_folders).endswith("bulk")


def test_merge_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["id"])
    upsert_keep_first(
        table,
        create_literal_df(
            spark, [(1, 5, "a"), (2, 6, "b"), (3, 7, "c")], VERSIONS_SCHEMA
        ),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    upsert_keep_first(
        table,
        create_literal_df(
            spark, [(1, 2, None), (2, 8, "x"), (4, 9, "d")], VERSIONS_SCHEMA
        ),
        "b",
    )
    assert collect_sorted_rows(table.changes("b")) == [
        (1, 2, None, 1),
        (1, 5, "a", -1),
        (4, 9, "d", 1),
    ]
    assert collect_sorted_rows(table.read()) == [
        (1, 2, None),
        (2, 6, "b"),
        (3, 7, "c"),
        (4, 9, "d"),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_interrupted_merge_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"])
    delta_df = create_literal_df(spark, [(1, 1)], COUNTS_SCHEMA)
    apply_count_deltas(table, delta_df, "first")

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", raise_interrupt)
        apply_count_deltas(table, delta_df, "second")
    assert collect_sorted_rows(table.read()) == [(1, 1)]

    for _ in range(2):
        apply_count_deltas(table, delta_df, "second")
        assert collect_sorted_rows(table.read()) == [(1, 2)]


@pytest.mark.parametrize("gap", [1, 2**40])
def test_lookup_with_one_old_id_scans_only_one_extra_partition(
    spark, tmp_path, monkeypatch, gap
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_RANGE", 500)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], ["id"])
    apply_count_deltas(
        table,
        spark.range(10_000).selectExpr(f"id * {gap} AS id", "1L AS total"),
        "bulk",
    )
    matched_df = table.find(
        create_literal_df(spark, [(n * gap,) for n in (3, 9_998, 9_999)], "id long")
    )
    assert matched_df.count() == 3
    assert len(matched_df.inputFiles()) == 2 and len(table.read().inputFiles()) >= 10


def test_read_raises_when_data_folder_is_missing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, ["id"])
    apply_count_deltas(
        table, create_literal_df(spark, [(1, 1)], COUNTS_SCHEMA), "first"
    )
    next(tmp_path.glob("table/*-first")).rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()


def test_latest_manifest_is_found_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 5_001):
        (tmp_path / f"{version}.json").write_text(f'{{"number": {version}}}')
    (tmp_path / "5001.json").write_text('{"cut sh')
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert Journal(spark, str(tmp_path)).latest() == {"number": 5_000}
    assert len(exists_calls) < 50


def test_merge_rejects_path_traversal_in_label(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"])
    with pytest.raises(ValueError, match="label"):
        apply_count_deltas(
            table, create_literal_df(spark, [], COUNTS_SCHEMA), "../elsewhere"
        )


def test_event_loads_merge_in_any_order_across_runs(spark, messy, tmp_path):
    incremental.merge_event_loads(
        spark, messy, ["2025-09-20..", "..2025-08-15"], str(tmp_path)
    )
    remaining_loads = ["2025-08-15..2025-09-20", "2025-09-20.."]
    merged_df = incremental.merge_event_loads(
        spark, messy, remaining_loads, str(tmp_path)
    )
    assert_matches_sql(merged_df, "merge_event_loads", messy)


def test_reruns_with_new_source_rows_or_overlapping_loads_do_not_double_count(
    spark, messy, tmp_path
):
    output = str(tmp_path / "events")
    partial_tables = {EVENTS: generate_messy_tables(seed=1)[EVENTS][::2]}
    incremental.merge_event_loads(
        spark, write_tables(tmp_path / "half", partial_tables), output=output
    )
    rerun_df = incremental.merge_event_loads(spark, messy, output=output)
    assert_matches_sql(rerun_df, "merge_event_loads", messy)
    overlapping_df = incremental.merge_event_loads(
        spark, messy, ["2025-09-15.."], output
    )
    assert_matches_sql(overlapping_df, "merge_event_loads", messy)


def test_incremental_snapshot_needs_only_new_raw_rows_and_is_idempotent(
    spark, tmp_path
):
    tables = generate_messy_tables(seed=2)
    last_run = datetime(2025, 9, 20)

    def write_source(name, predicate):
        filtered_tables = {
            t: [row for row in tables[t] if predicate(row["loaded_at"])]
            for t in SHOP_TABLES
        }
        return write_tables(tmp_path / name, filtered_tables)

    output = str(tmp_path / "output")
    full_source = write_source("all", lambda _: True)
    old_source = write_source("old", lambda ts: ts < last_run)
    new_source = write_source("new", lambda ts: ts >= last_run)
    incremental.incremental_snapshot(spark, old_source, last_run.date(), output)
    for _ in range(2):
        snapshot_df = incremental.incremental_snapshot(
            spark, new_source, "2025-10-01", output
        )
        assert_matches_sql(snapshot_df, "feature_snapshot", full_source)

    (tmp_path / "output" / "state").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="state of the run for 2025-10-01"):
        incremental.incremental_snapshot(spark, new_source, "2025-10-02", output)


def test_daily_run_does_not_read_state_for_unchanged_old_days(
    spark, tmp_path, monkeypatch
):
    timestamps = [
        datetime(2025, 9, 30, 12) - timedelta(days=days_ago)
        for days_ago in range(299, -1, -1)
    ]

    def make_daily_rows(table, make_row):
        rows = make_extract(
            table, *(make_row(i, ts) for i, ts in enumerate(timestamps))
        )
        return [row | {"loaded_at": ts} for row, ts in zip(rows, timestamps)]

    tables = {
        CUSTOMERS: make_extract(
            CUSTOMERS, *((customer_id, "2020-01-01") for customer_id in range(3))
        ),
        SESSIONS: make_daily_rows(SESSIONS, lambda n, ts: (n, n % 3, ts)),
        EVENTS: make_daily_rows(EVENTS, lambda n, ts: (n, n, ts, "page_view", n)),
        ORDERS: make_daily_rows(ORDERS, lambda n, ts: (n, n // 100, ts, "5")),
    }
    source = write_tables(tmp_path / "shop", tables)
    output = tmp_path / "output"
    monkeypatch.setattr(keyed_table, "ROWS_PER_RANGE", 60)
    incremental.incremental_snapshot(
        spark, source, "2025-09-30", str(output), on_time_only=True
    )

    threshold_day = day_number("2025-05-15")
    state_files = output.glob("state/shop_*/*/*/*.parquet")
    days_by_file = {path: pq.read_table(path)["day"] for path in state_files}
    old_files = [
        p for p, days in days_by_file.items() if max(days.to_pylist()) < threshold_day
    ]
    for path in old_files:
        if CUSTOMERS.name not in path.parts:
            path.write_text("deliberately corrupted, so that reading it would fail")
    assert len(old_files) > 6
    next_snapshot_df = incremental.incremental_snapshot(
        spark, source, "2025-10-01", str(output)
    )
    assert_matches_sql(next_snapshot_df, "feature_snapshot", source)
