"""Jobs that update stored tables incrementally, without reprocessing earlier loads."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, greatest, lit, when

from daybreak import files
from daybreak.functions.rows import union_all
from daybreak.functions.times import RunDate, as_run_date, date_label, day_number
from daybreak.operators import features
from daybreak.operators.cleaning import (
    select_valid_rows_with_day,
    first_per_key,
    loaded_between,
    prepare,
    parse_valid_rows,
)
from daybreak.operators.comparison import folder_dates
from daybreak.operators.validation import filter_valid_rows
from daybreak.plans.defaults import SCORING_DATE
from daybreak.plans.features import materialize_and_validate
from daybreak.schema import (
    CUSTOMERS,
    EVENTS,
    ORDERS,
    SESSIONS,
    SNAPSHOT_ARCHIVE,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_WINDOWS,
    ShopTable,
    Tables,
    build_schema,
)
from daybreak.scratch import materialize, new_scratch_path
from daybreak.session import run_in_parallel
from daybreak.sources import Source, read_table, read_tables, require_integer_ids
from daybreak.storage.keyed_table import KeyedTable
from daybreak.storage.merges import first_row, upsert_keep_first, lowest_seq
from daybreak.storage.snapshots import SnapshotStore, ValidSnapshots

_FIRST_ROW_COLUMNS = ("seq", "session_id", "event_time", "event_type", "product_id")

# Lookup columns for each rolling snapshot state table.
_LOOKUP_COLUMNS = {
    CUSTOMERS: ["customer_id"],
    SESSIONS: ["session_id", "day"],
    EVENTS: ["event_id", "session_id", "day"],
    ORDERS: ["order_id", "day"],
}


class EventTable:
    """Cleaned, deduplicated events with their delivery count and latest load time.

    Every merged raw row is tracked by its id and ``seq``, which makes merges idempotent: loads may
    be replayed, overlap or grow between runs, and each row is still counted once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        columns = ["event_id", *_FIRST_ROW_COLUMNS]
        range_cols = ["event_id"]
        event_schema = EVENTS.clean_schema(
            columns, deliveries="long", last_loaded_at="timestamp"
        )
        seen_schema = build_schema(event_id="long", seq="long", loaded_at="timestamp")
        self.table = KeyedTable(
            spark, files.join(root, "events"), event_schema, ["event_id"], range_cols
        )
        self._seen = KeyedTable(
            spark,
            files.join(root, "seen"),
            seen_schema,
            ["event_id", "seq"],
            range_cols,
        )

    def merge(self, raw_events: DataFrame) -> None:
        """Merge one load of raw events. If interrupted, retry with the same load."""
        valid_events = parse_valid_rows(require_integer_ids(raw_events, EVENTS), EVENTS)
        self._seen.merge_all(
            valid_events.select(*self._seen.schema.names), F.max, greatest
        )

        deliveries = self._seen.near(valid_events.select("event_id")).selectExpr(
            "event_id", "1L AS deliveries", "loaded_at AS last_loaded_at"
        )
        combined = union_all(
            [valid_events.select("event_id", *_FIRST_ROW_COLUMNS), deliveries]
        )
        self.table.merge_all(combined, self._first_with_totals, self._combined)

    @staticmethod
    def _first_with_totals(rows: Column) -> Column:
        """Return an event's first row in the load, if any, with totals over all its deliveries."""
        first = first_row(when(rows["deliveries"].isNull(), rows))
        with_count = first.withField("deliveries", F.sum(rows["deliveries"]))
        return with_count.withField("last_loaded_at", F.max(rows["last_loaded_at"]))

    @staticmethod
    def _combined(existing: Column, incoming: Column) -> Column:
        first = lowest_seq(existing, incoming).withField(
            "deliveries", incoming["deliveries"]
        )
        return first.withField("last_loaded_at", incoming["last_loaded_at"])


class LatestFeatures:
    """The serving table for inference, holding each customer's latest valid feature row.

    An upsert changes nearly every row, so each one writes a full new version and reads are plain
    scans.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(spark, root, SNAPSHOT_SCHEMA, ["customer_id"])

    def deliver(self, archive: DataFrame, folder_date: RunDate) -> None:
        """Upsert one archive partition. Only a row with a later run date replaces a stored row."""
        updates = filter_valid_rows(
            archive.filter(col("folder_date") == as_run_date(folder_date))
        )
        require_integer_ids(updates, CUSTOMERS)
        combined = union_all(
            [self.table.read(), updates.withColumn("is_new", lit(True))]
        )
        order_by = [desc("run_date"), asc_nulls_first("is_new")]
        self.table.replace(first_per_key(combined, ["customer_id"], order_by))


class RollingSnapshots:
    """Builds daily snapshots incrementally from saved state and newly loaded rows.

    The state holds the cleaned rows, pruned to the columns that features need. Exact results
    require row-level state, since a late-arriving row can supersede a duplicate of any age and a
    late-arriving session can match old events. The state is partitioned by day and id, so a run
    reads only the window and the rows related to it by id. Recency needs no scan of old orders,
    because each customer's latest order is carried forward between runs.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self._root = spark, root
        self.state = {
            table: self._table(table.name, table, range_cols)
            for table, range_cols in _LOOKUP_COLUMNS.items()
        }

    def advance(
        self, new_rows: Tables, run_date: RunDate, previous_date: RunDate | None = None
    ) -> ValidSnapshots:
        """Ingest raw rows loaded since the ``previous_date`` run and build ``run_date``'s snapshot.

        Re-ingesting a row has no effect.
        """
        date_str = date_label(run_date)
        run_day = day_number(run_date)
        if previous_date is not None and not self._carried(previous_date).exists():
            raise FileNotFoundError(
                f"{self._root} lacks the state of the run for {previous_date}"
            )
        updates = {
            t: select_valid_rows_with_day(require_integer_ids(df, t), t)
            for t, df in new_rows.items()
        }
        run_in_parallel(
            self.spark, lambda t: upsert_keep_first(self.state[t], updates[t]), updates
        )

        window = range(run_day - max(SNAPSHOT_WINDOWS), run_day)
        recent = {
            table: self.state[table].read(day=window)
            for table in (SESSIONS, EVENTS, ORDERS)
        }
        recent_session_ids = recent[SESSIONS].select("session_id")
        is_before_window = col("day") < window.start
        missing_session_ids = (
            recent[EVENTS].select("session_id").dropna().subtract(recent_session_ids)
        )
        # Look outside the window: a recent event may get its customer from an older session, and a
        # recent session's duration may depend on older events.
        lookups = {
            SESSIONS: lambda: materialize(
                self.state[SESSIONS].find(materialize(missing_session_ids))
            ),
            EVENTS: lambda: materialize(
                self.state[EVENTS].find(recent_session_ids).filter(is_before_window)
            ),
            ORDERS: lambda: self._last_orders(
                updates[ORDERS], date_str, previous_date
            ).filter(is_before_window),
        }
        lookup_results = run_in_parallel(self.spark, operator.call, lookups.values())
        inputs = {
            table: union_all([recent[table], df])
            for table, df in zip(lookups, lookup_results)
        }
        inputs[CUSTOMERS] = self.state[CUSTOMERS].read()
        snapshot = features.snapshots(
            prepare(inputs, date_str, assume_unique=True), [date_str]
        )
        return materialize_and_validate(snapshot, [date_str], inputs[CUSTOMERS])

    def _last_orders(
        self, new_orders: DataFrame, run_date: str, previous_date: RunDate | None
    ) -> DataFrame:
        """Store and return each customer's latest order before a run date."""
        orders = self.state[ORDERS]
        run_day = day_number(run_date)
        if previous_date is None:
            candidates = [orders.read()]
        else:
            previous_latest = self._carried(previous_date).read()
            upserted = materialize(
                orders.find(new_orders.select("order_id").distinct())
            )
            # Only customers whose latest order was superseded need a full history lookup.
            redelivered = previous_latest.join(upserted, "order_id", "left_semi")
            superseded = materialize(
                redelivered.join(upserted, ["order_id", "seq"], "left_anti")
            )
            candidates = [
                previous_latest.join(superseded, "order_id", "left_anti"),
                upserted,
                orders.read(day=range(day_number(previous_date), run_day)),
                orders.find(superseded.select("customer_id")),
            ]
        prior_orders = (
            union_all(candidates)
            .filter(col("day") < run_day)
            .dropna(subset="customer_id")
        )
        latest = self._carried(run_date)
        latest.replace(
            first_per_key(
                prior_orders, ["customer_id"], [desc("order_time"), "order_id"]
            )
        )
        return latest.read()

    def _carried(self, run_date: RunDate) -> KeyedTable:
        return self._table(f"last_orders/{date_label(run_date)}", ORDERS)

    def _table(
        self, name: str, source_table: ShopTable, range_cols: Sequence[str] = ()
    ) -> KeyedTable:
        schema = source_table.clean_schema(day="integer")
        return KeyedTable(
            self.spark,
            files.join(self._root, name),
            schema,
            [source_table.key],
            range_cols,
        )


def merge_event_loads(
    spark: SparkSession,
    source: Source,
    loads: Sequence[str] = ("..",),
    output: str | None = None,
) -> DataFrame:
    """Merge raw event loads sequentially into a stored table of cleaned events, and return it.

    Each load is a load-time range in the form ``START..END``, where either bound may be omitted;
    the default covers the whole source. A raw row is counted once, even if it is in several loads.
    """
    raw_events = read_table(spark, source, EVENTS)
    events = EventTable(spark, output or new_scratch_path(spark, "events"))
    for period in loads:
        start, separator, end = period.partition("..")
        if not separator:
            raise ValueError(f"load {period!r} is not written START..END")
        events.merge(loaded_between(raw_events, start or None, end or None))
    return events.table.read()


def upsert_latest_features(
    spark: SparkSession,
    source: Source,
    deliveries: Sequence[RunDate] = (),
    output: str | None = None,
) -> DataFrame:
    """Upsert archived snapshots one at a time into the latest features table, and return it.

    ``deliveries`` defaults to every archived date. Upserts are idempotent and order-independent.
    """
    archive = read_table(spark, source, SNAPSHOT_ARCHIVE)
    latest = LatestFeatures(spark, output or new_scratch_path(spark, "latest"))
    for folder_date in deliveries or folder_dates(archive):
        latest.deliver(archive, folder_date)
    return latest.table.read()


def incremental_snapshot(
    spark: SparkSession,
    source: Source,
    run_date: RunDate = SCORING_DATE,
    output: str | None = None,
    on_time_only: bool = False,
) -> DataFrame:
    """Publish a snapshot from saved state and the rows loaded since the last published date.

    A new ``output`` triggers a full load. State is stored under ``state`` and published dates under
    ``snapshots``. With ``on_time_only``, rows loaded on or after the run date are deferred to the
    next run. Do not run this before the run date has begun, since the next run treats all rows
    loaded before that date as already processed.
    """
    date_str = date_label(run_date)
    raw_tables = read_tables(spark, source)
    root = output or new_scratch_path(spark, "rolling")
    store = SnapshotStore.existing(spark, files.join(root, "snapshots"))
    prior_dates = (
        day for day in reversed(store.dates()) if day < date_str and store.receipt(day)
    )
    previous_date = next(prior_dates, None)
    cutoff = date_str if on_time_only else None
    new_rows = {
        table: loaded_between(df, previous_date, cutoff)
        for table, df in raw_tables.items()
    }
    rolling = RollingSnapshots(spark, files.join(root, "state"))
    store.publish(rolling.advance(new_rows, date_str, previous_date))
    return store.read([date_str])
