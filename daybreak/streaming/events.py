"""Streaming jobs that maintain deduplicated event tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from daybreak.functions.rows import union_all
from daybreak.operators.cleaning import attribute_events, parse_valid_rows
from daybreak.operators.joins import near_keys
from daybreak.schema import ATTRIBUTED_EVENT_COLUMNS, EVENTS, SESSIONS, ShopTable
from daybreak.scratch import cached
from daybreak.sources import Source
from daybreak.storage.keyed_table import ADDED, REMOVED, KeyedTable
from daybreak.storage.merges import first_row, upsert_keep_first
from daybreak.streaming.feeds import FILES_PER_BATCH, FeedJob, filter_batch_by_table


class CleanEvents(FeedJob):
    """Deduplicate events, keeping the lowest ``seq`` among rows with a valid timestamp."""

    feeds = (EVENTS,)

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.events = self.table(
            "events", EVENTS.clean_schema(EVENTS.schema.names), "event_id"
        )

    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        return parse_valid_rows(raw_df, table)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        upsert_keep_first(self.events, batch_df, label)

    def current(self) -> DataFrame:
        return self.events.read()


class AttributedEvents(FeedJob):
    """Attribute clean events to their session's customer, regardless of arrival order.

    All events are stored in ``clean`` and merged into ``events`` once their session arrives. Late
    sessions add no cost: an event takes the same number of joins and writes in either order.
    """

    feeds = (SESSIONS, EVENTS)

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.sessions = self.table("sessions", SESSIONS.clean_schema(), "session_id")
        self.clean = self.table(
            "clean", EVENTS.clean_schema(), "event_id", found_by="session_id"
        )
        self.events = self.table(
            "events", EVENTS.clean_schema(customer_id="long"), "event_id"
        )
        if self.events.exists() and not self.clean.exists():
            raise FileNotFoundError(
                f"{self.root} lacks its clean events; start in a new folder"
            )

    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        return parse_valid_rows(raw_df, table).to(table.clean_schema())

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        affected_df = _merge_sessions_and_get_affected_events(
            self.sessions, self.clean, batch_df, label
        )
        upsert_keep_first(self.clean, filter_batch_by_table(batch_df, EVENTS), label)
        changes_df = self.clean.changes(label)
        added_df, removed_df = (
            changes_df.filter(col("weight") == sign) for sign in (ADDED, REMOVED)
        )
        session_ids_df = self.sessions.near(added_df.select("session_id")).select(
            "session_id"
        )
        # A replacement row must retract the old row, even if it has no matching session itself.
        candidates = [
            affected_df,
            near_keys(added_df, session_ids_df),
            near_keys(added_df, removed_df.select("event_id")),
        ]
        with _attribute_and_cache_events(
            union_all(candidates).drop("weight"), self.sessions
        ) as attributed_df:
            self.events.merge_all(attributed_df, first_row, self._if_attributed, label)

    def current(self) -> DataFrame:
        return self.events.read().select(*ATTRIBUTED_EVENT_COLUMNS)

    @staticmethod
    def _if_attributed(old: Column, new: Column) -> Column:
        return when(new["has_session"], new.dropFields("has_session"))


def merge_attributed(
    sessions: KeyedTable, events: KeyedTable, batch_df: DataFrame, label: str
) -> None:
    """Merge a batch of sessions and events, giving each event its session's current customer.

    Unattributed events are also stored, because they still take precedence over later duplicates.
    """
    event_cols = [name for name in events.schema.names if name != "customer_id"]
    candidates_df = union_all(
        [
            _merge_sessions_and_get_affected_events(sessions, events, batch_df, label),
            filter_batch_by_table(batch_df, EVENTS),
        ]
    )
    with _attribute_and_cache_events(
        candidates_df.select(*event_cols), sessions
    ) as attributed_df:
        upsert_keep_first(events, attributed_df.to(events.schema), label)


def _merge_sessions_and_get_affected_events(
    sessions: KeyedTable, events: KeyedTable, batch_df: DataFrame, label: str
) -> DataFrame:
    """Upsert a batch's sessions and return the stored events of the new or changed sessions.

    The result may include false positives. Their customer is unchanged, so they are not rewritten.
    """
    upsert_keep_first(sessions, filter_batch_by_table(batch_df, SESSIONS), label)
    return events.near(
        sessions.changes(label).filter(col("weight") == ADDED).select("session_id")
    )


@contextmanager
def _attribute_and_cache_events(
    events: DataFrame, sessions: KeyedTable
) -> Iterator[DataFrame]:
    """Yield the events with ``customer_id`` and ``has_session``, cached until the context exits."""
    with cached(events):
        sessions_df = sessions.near(events.select("session_id")).hint("merge")
        has_session = col("session_start").isNotNull().alias("has_session")
        joined_df = attribute_events(events, sessions_df, "left")
        with cached(
            joined_df.select(*events.columns, "customer_id", has_session)
        ) as attributed_df:
            yield attributed_df


def stream_clean_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw events into a deduplicated table."""
    return CleanEvents(spark, output).catch_up(source, files_per_batch)


def stream_attribute_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream events and sessions into a table of events attributed to customers."""
    return AttributedEvents(spark, output).catch_up(source, files_per_batch)
