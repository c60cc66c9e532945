"""Small hand-written shop datasets and helpers to build them. All rows are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybreak.schema import (
    CUSTOMERS,
    EVENTS,
    EXPORT_FILES,
    EXPORT_RECEIPTS,
    FEATURES,
    ORDERS,
    RUN_REQUESTS,
    SESSIONS,
    SHOP_TABLES,
    SNAPSHOT_ARCHIVE,
    SNAPSHOT_RERUN,
    ShopTable,
    Table,
)

Rows = Sequence[Mapping[str, object]]

ALL_TABLES = (
    *SHOP_TABLES,
    *(RUN_REQUESTS, SNAPSHOT_ARCHIVE, SNAPSHOT_RERUN, EXPORT_FILES, EXPORT_RECEIPTS),
)

_ARROW_TYPES = {
    "long": pa.int64(),
    "integer": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def to_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Convert rows to Arrow using the table's schema; columns given as strings stay strings."""
    string_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, str)
    }
    types = {
        field.name: (
            pa.string()
            if field.name in string_columns
            else _ARROW_TYPES[field.dataType.typeName()]
        )
        for field in table.schema
    }
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def write_tables(folder: Path, tables: Mapping[Table, Rows]) -> str:
    """Write each table as one Parquet file and return the folder path for use as a job source."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def make_extract(table: ShopTable, *rows: Sequence[object]) -> list[dict[str, object]]:
    """Build rows of the required columns, with ``seq`` in input order and an old ``loaded_at``."""
    return [
        {
            "seq": seq,
            "loaded_at": datetime(2020, 1, 1),
            **dict(zip(table.required, row)),
        }
        for seq, row in enumerate(rows, start=1)
    ]


def make_snapshot_row(
    customer_id: int | None, folder: str = "2025-10-01", **overrides: object
) -> dict:
    """Build a valid archive row for an inactive customer, with optional column overrides."""
    defaults = dict.fromkeys(FEATURES, 0) | {"days_since_last_purchase": -1}
    dates = {"folder_date": date.fromisoformat(folder), "run_date": folder}
    return {"customer_id": customer_id} | dates | defaults | overrides


def make_archive_df(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Build an archive DataFrame from ``make_snapshot_row`` rows."""
    return spark.createDataFrame(to_arrow_table(SNAPSHOT_ARCHIVE, rows))


def make_snapshot_df(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Build a DataFrame with only the snapshot columns from ``make_snapshot_row`` rows."""
    return make_archive_df(spark, *rows).drop("folder_date")


# For the run date 2025-10-01, whose windows start on 2025-09-24 and 2025-09-01.
WORKED_EXAMPLE = {
    CUSTOMERS: make_extract(
        CUSTOMERS,
        (1, "2024-01-05"),
        (2, "2024-02-10"),
        (3, "2025-10-15"),  # signs up after the run date but is still included
        (4, "junk"),  # invalid signup date: excluded despite having activity
        (1, "2024-06-01"),
        (5, "2023-03-03"),
    ),
    SESSIONS: make_extract(
        SESSIONS,
        (10, 1, "2025-09-24 00:00:00"),  # exactly at the start of the 7-day window
        (11, 1, "2025-09-01 00:00:00"),  # has no events
        (12, 1, "2025-09-30 23:45:00"),  # spans the cutoff
        (
            20,
            2,
            "2025-08-31 23:55:00",
        ),  # starts before the 30-day window but has events in it
        (40, 4, "2025-09-25 10:00:00"),
        (50, 5, "2025-10-01 00:00:00"),  # starts at the cutoff, after its event
        (51, 5, "junk"),
        (
            10,
            2,
            "2025-09-26 00:00:00",
        ),  # duplicate session_id with a different customer_id
    ),
    EVENTS: make_extract(
        EVENTS,
        (100, 10, "2025-09-24 00:00:00", "page_view", 7),
        (101, 10, "2025-09-24T03:01:00+03:00", "page_view", 7),
        (102, 10, "2025-09-24 00:02:00", "add_to_cart", 8),
        (103, 10, "2025-09-24 00:05:00", "purchase", None),
        (104, 12, "2025-09-30 23:50:00", "page_view", None),
        (105, 12, "2025-09-30 23:59:01", "wishlist", 9),
        (
            106,
            12,
            "2025-10-01 00:00:00",
            "purchase",
            None,
        ),  # kept by dedup, dropped by the cutoff
        (106, 12, "2025-09-30 23:55:00", "purchase", None),
        (107, 10, "junk", "page_view", 7),
        (
            107,
            10,
            "2025-09-24 00:03:00",
            "page_view",
            7,
        ),  # kept because the row above is invalid
        (200, 20, "2025-08-31 23:55:00", "page_view", 1),
        (201, 20, "2025-09-01 00:00:00", "add_to_cart", 2),
        (202, 20, "2025-09-01 00:01:00", "purchase", None),
        (203, 20, "2025-09-01 00:02:00", "purchase", None),
        (400, 40, "2025-09-25 10:00:00", "page_view", 3),
        (500, 50, "2025-09-30 23:59:59", "page_view", 4),
        (
            501,
            51,
            "2025-09-29 12:00:00",
            "add_to_cart",
            5,
        ),  # its session has an invalid start_time
        (
            900,
            99,
            "2025-09-29 12:00:00",
            "page_view",
            6,
        ),  # orphan: its session does not exist
    ),
    ORDERS: make_extract(
        ORDERS,
        (1000, 1, "2025-09-24 00:05:00", "100.50"),
        (
            1001,
            1,
            "2025-09-30 23:00:00",
            "oops",
        ),  # invalid amount counts as $0; recency is 0 days
        (1002, 1, "2025-10-01 00:00:00", "999"),
        (1000, 1, "2025-09-25 00:00:00", "555"),
        (
            2000,
            2,
            "2025-08-31 23:59:59",
            "40",
        ),  # outside the window but still determines recency
    ),
}
