"""Tests that jobs limit broadcast size, shuffle count and rows per task."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from daybreak.functions.rows import create_literal_df
from daybreak.operators import attrition, cleaning, joins, tasks
from daybreak.operators.joins import KEY_FILTER_BITS, filter_by_keys
from daybreak.plans import features, incremental
from daybreak.schema import CUSTOMERS, EVENTS, ORDERS, SESSIONS, build_schema
from daybreak.scratch import stored
from daybreak.sources import read_tables
from daybreak.storage.keyed_table import KeyedTable
from daybreak.storage.merges import upsert_keep_first
from daybreak.streaming.activity import stream_daily_activity
from daybreak.streaming.events import (
    AttributedEvents,
    stream_attribute_events,
    stream_clean_events,
)
from tests.shops import to_arrow_table, make_extract
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.test_streaming import LiveFeed


def test_rejections_are_not_broadcast_regardless_of_compressed_size(spark, messy):
    customers_df = attrition.get_rejections(read_tables(spark, messy), "2025-10-01")[
        CUSTOMERS
    ]
    assert "Broadcast" not in get_physical_plan(customers_df)
    raw_df = spark.range(2_200_000).selectExpr("id AS seq")
    reasons_df = stored(
        raw_df.filter("seq % 2 = 0").selectExpr("seq", "'duplicate' AS reason")
    )
    rejected_df = attrition.get_rejected_rows(raw_df, reasons_df)
    assert "BroadcastHashJoin [seq" not in get_physical_plan(rejected_df)
    assert rejected_df.count() == 1_100_000


@pytest.mark.parametrize("kind", ["long", "string"])
def test_filter_by_keys_is_exact_despite_filter_bit_collisions(spark, kind):
    lookup_ids = [-(2**63), -1, 0, 63, 2**63 - 1]
    all_ids = [*lookup_ids, KEY_FILTER_BITS, KEY_FILTER_BITS - 1, 62, None]
    df, keys_df = (
        create_literal_df(spark, zip(ids), f"id {kind}")
        for ids in (all_ids, lookup_ids)
    )
    assert collect_sorted_rows(
        filter_by_keys(df, keys_df, broadcast_limit=0)
    ) == collect_sorted_rows(keys_df)


def parse_shuffles(plan):
    """Return (keys, partition count) for each hash or range shuffle, excluding key filter shuffles."""
    matches = re.findall(
        r"Exchange (?:hash|range)partitioning\((?!_)(.*), (\d+)\)", plan
    )
    return [
        (",".join(re.findall(r"(\w+)#", keys)), int(num_partitions))
        for keys, num_partitions in matches
    ]


@pytest.fixture
def merges(monkeypatch):
    """Record the keys of the shuffles upstream of each keyed table write."""
    shuffle_keys_per_write = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        if options.get("partitionBy") == "part":
            uncached_plan = get_physical_plan(writer._df).partition("InMemoryRelation")[
                0
            ]
            shuffle_keys_per_write.append(
                [keys for keys, _ in parse_shuffles(uncached_plan)]
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_keys_per_write


def test_attributed_events_are_merged_in_one_shuffle(spark, messy, merges):
    assert_matches_sql(
        stream_attribute_events(spark, messy), "stream_attribute_events", messy
    )
    assert merges == [["session_id"], ["event_id"], ["event_id"]]


def test_event_with_late_arriving_session_is_not_rewritten(spark, tmp_path):
    root, ts = tmp_path / "job", datetime(2025, 1, 1)
    feed = LiveFeed(AttributedEvents(spark, str(root)), tmp_path / "in")
    assert feed.deliver(EVENTS, 1, (1, 10, ts, "page_view", 7)) == []
    assert feed.deliver(SESSIONS, 1, (10, 5, ts)) == [(1, 10, 5, ts, "page_view", 7)]
    assert not list(root.glob("*/*/part=-1*"))

    (root / "clean").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="lacks its clean events"):
        AttributedEvents(spark, str(root))


def test_merge_preserves_unrelated_keys_with_colliding_filter_bits(spark, tmp_path):
    schema = build_schema(id="long", seq="long")
    colliding_id = 1 + KEY_FILTER_BITS
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    for rows in ([(1, 9), (colliding_id, 8)], [(1, 7), (1, 5)], [(1, 6)]):
        upsert_keep_first(table, create_literal_df(spark, rows, schema))
    assert collect_sorted_rows(table.read()) == [(1, 5), (colliding_id, 8)]


def test_event_load_is_shuffled_once_per_target_table(spark, messy, merges):
    merged_df = incremental.merge_event_loads(
        spark, messy, ["2025-09-01..", "..2025-09-15"]
    )
    assert_matches_sql(merged_df, "merge_event_loads", messy)
    assert merges == [["event_id,seq"], ["event_id"]] * 2


def test_events_are_not_rewritten_for_sessions_in_static_table(spark, tmp_path):
    ts = datetime(2025, 1, 1)
    batches_by_table = {
        SESSIONS: [[row] for row in make_extract(SESSIONS, (10, 5, ts), (11, 5, ts))],
        EVENTS: [
            make_extract(
                EVENTS, (1, 10, ts, "page_view", 7), (2, 11, ts, "page_view", 7)
            )
        ],
    }
    for table, batches in batches_by_table.items():
        (folder := tmp_path / f"{table.name}.parquet").mkdir()
        for i, rows in enumerate(batches):
            pq.write_table(to_arrow_table(table, rows), folder / f"{i}.parquet")
    daily_activity_df = stream_daily_activity(
        spark, str(tmp_path), str(tmp_path / "job"), 1
    )
    assert collect_sorted_rows(daily_activity_df) == [(5, ts.date(), 2, 2, 0, 0, 0, 1)]
    assert not list(tmp_path.glob("job/events/*/part=-1*"))


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)


def get_shuffle_capacity(df, keys):
    """Return the row capacity (partitions * ``ROWS_PER_TASK``) of the only shuffle on ``keys``."""
    (num_partitions,) = (
        n
        for shuffle_keys, n in parse_shuffles(get_physical_plan(df))
        if shuffle_keys == keys
    )
    return num_partitions * tasks.ROWS_PER_TASK


def test_events_are_shuffled_before_fan_out_to_weekly_dates(spark, messy, small_tasks):
    raw_tables = read_tables(spark, messy)
    weekly_df = features.plan_snapshots(
        raw_tables, ["2025-09-17", "2025-09-24", "2025-10-01"]
    )
    assert (
        get_shuffle_capacity(weekly_df, "customer_id,product_id,timed_session")
        >= 3 * raw_tables[EVENTS].count()
    )
    assert not any(
        "run_day,product_id" in keys
        for keys, _ in parse_shuffles(get_physical_plan(weekly_df))
    )
    assert_matches_sql(
        weekly_df.filter("run_date = '2025-10-01'"), "feature_snapshot", messy
    )


def capture_return_values(monkeypatch, module, name):
    """Patch a function and return a list that collects its subsequent return values."""
    results, original_fn = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original_fn(*args)) or results[-1]
    )
    return results


def test_batch_of_complete_events_is_cleaned_and_stored_in_one_shuffle(
    spark, messy, merges
):
    assert_matches_sql(stream_clean_events(spark, messy), "stream_clean_events", messy)
    assert merges == [["event_id"]]


@pytest.fixture
def merged_rows(spark, monkeypatch):
    """Record the total number of incoming and existing rows shuffled by each merge."""
    row_counts, df_class = [], type(spark.range(0))
    original_repartition = df_class.repartitionByRange

    def count_and_repartition(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionByRange", count_and_repartition)
    return row_counts


def test_batch_does_not_shuffle_existing_events_from_other_id_ranges(
    spark, tmp_path, merged_rows
):
    (folder := tmp_path / f"{EVENTS.name}.parquet").mkdir()
    ids = [prefix * 10**10 + n for n in range(3_000) for prefix in (1, 2, 3)]
    rows = make_extract(
        EVENTS, *((n, 10, datetime(2025, 1, 1), "page_view", 7) for n in ids)
    )
    for n in range(0, len(rows), 3_000):
        pq.write_table(
            to_arrow_table(EVENTS, rows[n : n + 3_000]), folder / f"{n}.parquet"
        )
    events_df = stream_clean_events(spark, str(tmp_path), files_per_batch=1)
    assert_matches_sql(events_df, "stream_clean_events", tmp_path)
    assert merged_rows == [3_000] * 3


def test_large_merge_shuffles_existing_rows_only_for_matching_keys(
    spark, tmp_path, merged_rows
):
    table = KeyedTable(
        spark, str(tmp_path), build_schema(id="long", seq="long"), ["id"]
    )
    upsert_keep_first(table, spark.range(1_000).selectExpr("id", "5L AS seq"))
    colliding_df = spark.range(1_100_000).selectExpr(
        f"id + {KEY_FILTER_BITS} AS id", "1L AS seq"
    )
    upsert_keep_first(
        table,
        colliding_df.union(create_literal_df(spark, [(0, 4), (1, 6)], table.schema)),
    )
    assert merged_rows == [1_000, 1_100_004]
    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (0, 4),
        (1, 5),
        (2, 5),
    ]
    assert table.read().count() == 1_101_000


@pytest.mark.parametrize("kind", ["long", "string"])
def test_shared_key_prefilter_has_no_false_negatives(spark, kind):
    shared_ids = [-(2**63), -65, -64, -1, 0, 63, 63, 64, 2**63 - 1]
    id_lists = (
        [*shared_ids, 5, 62, None],
        [*shared_ids, 0, 61, 5 + KEY_FILTER_BITS],
        shared_ids,
    )
    df, keys_df, expected_df = (
        create_literal_df(spark, zip(ids), f"id {kind}") for ids in id_lists
    )
    assert collect_sorted_rows(
        joins.near_shared_keys(df, keys_df)
    ) == collect_sorted_rows(expected_df)


def test_prefilters_match_int_keys_against_long_column(spark):
    df = spark.range(-5, 5)
    keys_df = create_literal_df(spark, [(-3,), (2,), (None,)], "id int")
    for prefilter in (joins.near_keys, joins.near_shared_keys):
        assert collect_sorted_rows(prefilter(df, keys_df)) == [(-3,), (2,)]


def test_daily_history_shuffles_are_sized_for_event_count(spark, messy, small_tasks):
    history_df = features.daily_feature_history(spark, messy)
    events_df = read_tables(spark, messy)[EVENTS]
    for keys in ("customer_id,product_id,day", "customer_id,product_id"):
        assert get_shuffle_capacity(history_df, keys) >= events_df.count()
    assert_matches_sql(history_df, "daily_feature_history", messy)


def test_order_snapshot_shuffles_are_sized_for_event_count(spark, messy, small_tasks):
    result_df = features.snapshot_lookup_for_orders(spark, messy)
    event_count = read_tables(spark, messy)[EVENTS].count()
    for keys in ("session_id,period", "customer_id,product_id,timed_session"):
        assert get_shuffle_capacity(result_df, keys) >= event_count
    assert_matches_sql(result_df, "snapshot_lookup_for_orders", messy)


def test_incremental_snapshot_shuffles_each_table_once_to_update_state(
    spark, messy, merges
):
    assert_matches_sql(
        incremental.incremental_snapshot(spark, messy), "feature_snapshot", messy
    )
    assert sorted(merges[:4]) == [
        ["customer_id"],
        ["event_id"],
        ["order_id"],
        ["session_id"],
    ]


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Make tables over 40 rows need more tasks than Spark's default parallelism."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)


def get_explicit_shuffle_capacities(df, keys):
    """Like ``get_shuffle_capacity``, for each shuffle on ``keys`` with an explicit partition count."""
    repartition_lines = (
        line
        for line in get_physical_plan(df).splitlines()
        if "REPARTITION_BY_NUM" in line
    )
    return [
        n * tasks.ROWS_PER_TASK
        for shuffle_keys, n in parse_shuffles("\n".join(repartition_lines))
        if shuffle_keys == keys
    ]


def test_hot_keys_in_large_table_are_deduplicated_before_shuffle(spark, monkeypatch):
    skewed_id_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS event_id"
    raw_df = spark.range(150_000).selectExpr(
        "-id AS seq", skewed_id_expr, "timestamp_seconds(id) AS event_time"
    )
    repartitioned_dfs = capture_return_values(monkeypatch, cleaning, "dealt")
    estimated_rows = (spark.sparkContext.defaultParallelism + 1) * tasks.ROWS_PER_TASK
    assert collect_sorted_rows(
        cleaning.clean(raw_df, EVENTS, estimated_rows)
    ) == collect_sorted_rows(cleaning.clean(raw_df, EVENTS))
    assert (
        repartitioned_dfs[0].groupBy("event_id").count().agg(F.max("count")).first()[0]
        == 50
    )


def test_order_snapshot_join_is_partitioned_for_total_row_count(
    spark, messy, large_tables, monkeypatch
):
    captured_dates = capture_return_values(monkeypatch, features, "requested_dates")
    result_df = features.snapshot_lookup_for_orders(spark, messy)
    raw_tables = read_tables(spark, messy)
    row_count = raw_tables[ORDERS].count() + raw_tables[CUSTOMERS].count() * len(
        *captured_dates
    )
    orders_capacity, snapshots_capacity = get_explicit_shuffle_capacities(
        result_df, "customer_id,wanted_date,_salt"
    )
    assert orders_capacity == snapshots_capacity >= row_count
    assert_matches_sql(result_df, "snapshot_lookup_for_orders", messy)


def test_latest_orders_are_stored_without_second_shuffle(spark, messy, merges):
    assert_matches_sql(
        incremental.incremental_snapshot(spark, messy), "feature_snapshot", messy
    )
    assert merges[4:] == [["customer_id"]]
