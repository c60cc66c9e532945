"""Tests for streaming correctness across failures, restarts and out-of-order data."""

import os
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybreak import files
from daybreak.cli import discover_jobs
from daybreak.schema import ACTIVITY_TABLES, EVENTS, ORDERS, SESSIONS
from daybreak.session import run_in_parallel
from daybreak.streaming.activity import DailyActivity, OrderFeatures, SessionProgress
from daybreak.streaming.events import AttributedEvents
from daybreak.streaming.feeds import read_feed
from tests.shops import to_arrow_table, make_extract
from tests.support import assert_matches_sql, collect_sorted_rows


class LiveFeed:
    """Test harness that writes input files and restarts the streaming job after each one."""

    def __init__(self, job, folder):
        self.job, self.folder = job, folder
        for table in job.feeds:
            (folder / table.name).mkdir(parents=True)

    def deliver(self, table, seq, row):
        rows = [make_extract(table, row)[0] | {"seq": seq}]
        pq.write_table(
            to_arrow_table(table, rows), self.folder / table.name / f"{seq}.parquet"
        )
        spark, feeds = self.job.spark, self.job.feeds
        streams = {t: read_feed(spark, str(self.folder / t.name), t) for t in feeds}
        self.job.start(streams).awaitTermination()
        return collect_sorted_rows(self.job.current())


# Maps each streaming job to the last table it writes in a micro-batch.
OUTPUT_TABLES = {
    "stream_clean_events": "events",
    "stream_attribute_events": "events",
    "stream_daily_activity": "days",
    "stream_session_durations": "sessions",
    "stream_order_features": "days",
    "stream_sliding_funnel": "windows",
    "stream_load_quality": "report",
}


def write_feed_batches(source, folder, batch_ids, of):
    """Split each feed into `of` batches and write those selected as `load=<id>/data.parquet`."""
    for table in ACTIVITY_TABLES:
        rows = pq.read_table(f"{source}/{table.name}.parquet")
        for batch_id in batch_ids:
            path = (
                folder / f"{table.name}.parquet" / f"load={batch_id}" / "data.parquet"
            )
            path.parent.mkdir(parents=True)
            pq.write_table(rows[batch_id::of], path)
            # Give later batches older modification times, as can happen with copied files.
            os.utime(path, (0, path.stat().st_mtime - batch_id * 30 * 86_400))


def test_stream_processes_rows_exactly_once_after_mid_batch_failure(
    spark, messy, tmp_path, monkeypatch
):
    original_write_text = files.write_text
    attempts = {f"/{name}/{table}/": count(1) for name, table in OUTPUT_TABLES.items()}

    def fail_before_then_after_final_commit(session, path, text):
        target = '"batch_1"' in text and next((t for t in attempts if t in path), None)
        if not target or next(attempts[target]) == 2:
            original_write_text(session, path, text)
        if target:
            raise OSError("stopped by the test")

    def assert_recovers_after_two_failures(name):
        job_args = spark, str(tmp_path), str(tmp_path / name), 1
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                discover_jobs()[name](*job_args)
        assert_matches_sql(discover_jobs()[name](*job_args), name, messy)

    write_feed_batches(messy, tmp_path, [0, 1], of=2)
    monkeypatch.setattr(files, "write_text", fail_before_then_after_final_commit)
    run_in_parallel(spark, assert_recovers_after_two_failures, OUTPUT_TABLES)


def test_ingests_all_files_with_same_name_across_restarts(spark, messy, tmp_path):
    source = tmp_path / "source"

    def run_and_verify(name):
        assert_matches_sql(
            discover_jobs()[name](spark, str(source), str(tmp_path / name)),
            name,
            source,
        )

    for batch_ids in ([0, 1], [2, 3]):
        write_feed_batches(messy, source, batch_ids, of=4)
        run_in_parallel(spark, run_and_verify, OUTPUT_TABLES)


def test_event_joins_late_arriving_session_with_lowest_seq(spark, tmp_path):
    feed = LiveFeed(AttributedEvents(spark, str(tmp_path / "job")), tmp_path / "in")
    event_time = datetime(2020, 1, 1)
    later_time = datetime(2025, 1, 1)
    assert feed.deliver(EVENTS, 9, (1, 10, event_time, "page_view", 7)) == []
    assert feed.deliver(SESSIONS, 9, (10, 5, later_time)) == [
        (1, 10, 5, event_time, "page_view", 7)
    ]
    assert feed.deliver(SESSIONS, 8, (10, None, event_time)) == [
        (1, 10, None, event_time, "page_view", 7)
    ]
    assert feed.deliver(EVENTS, 8, (1, None, event_time, "page_view", 7)) == []


def test_superseded_event_reduces_session_duration(spark, tmp_path):
    feed = LiveFeed(SessionProgress(spark, str(tmp_path / "job")), tmp_path / "in")
    start = datetime(2025, 1, 1)
    end = datetime(2025, 1, 1, 0, 1)
    feed.deliver(EVENTS, 5, (1, 10, start, "page_view", 7))
    assert feed.deliver(EVENTS, 6, (2, 10, end, "purchase", 7)) == [
        (10, 2, start, end, 60.0, 4)
    ]
    assert feed.deliver(EVENTS, 4, (2, None, end, "purchase", 7)) == [
        (10, 1, start, start, 0.0, 1)
    ]


def test_daily_aggregate_is_deleted_when_its_only_event_is_superseded(spark, tmp_path):
    feed = LiveFeed(DailyActivity(spark, str(tmp_path / "job")), tmp_path / "in")
    assert feed.deliver(EVENTS, 5, (1, 10, datetime(2025, 1, 1), "page_view", 7)) == []
    attributed_rows = feed.deliver(SESSIONS, 1, (10, 5, datetime(2025, 1, 1)))
    assert attributed_rows == [(5, date(2025, 1, 1), 1, 1, 0, 0, 0, 1)]
    updated_rows = feed.deliver(
        EVENTS, 4, (1, 10, datetime(2025, 1, 2), "checkout", None)
    )
    assert updated_rows == [(5, date(2025, 1, 2), 1, 0, 0, 1, 0, 0)]


def test_old_orders_expire_from_window_as_run_date_advances(spark, tmp_path):
    feed = LiveFeed(OrderFeatures(spark, str(tmp_path / "job")), tmp_path / "in")
    initial_rows = feed.deliver(ORDERS, 5, (1, 5, datetime(2025, 1, 1), "10"))
    assert initial_rows == [(5, "2025-01-02", 1, 10.0, 10.0, 1)]
    rows_after_anonymous_order = feed.deliver(
        ORDERS, 6, (2, None, datetime(2025, 1, 31, 8), "1")
    )
    assert rows_after_anonymous_order == [(5, "2025-02-01", 0, 0.0, 0.0, 31)]
