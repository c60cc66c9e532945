"""Tests for reading tables from folders, databases and buckets."""

import math
import traceback
from contextlib import closing
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybreak.errors import SourceError
from daybreak.plans.features import feature_snapshot
from daybreak.plans.preparation import load_source_tables
from daybreak.schema import EVENTS, EXPORT_FILES, ORDERS, SHOP_TABLES
from daybreak.sources import Database, Folder, open_source, read_table
from tests.support import collect_sorted_rows

# Source schema with non-default names and types, and no sequence or ingestion time columns.
SHOP_DDL = """
CREATE SCHEMA "public";
SET SCHEMA "public";
CREATE TABLE "customers" ("customer_id" INT, "signup_date" DATE, "nickname" VARCHAR(20));
INSERT INTO "customers" VALUES (1, '2024-01-05', ' Zoë '), (2, '2024-01-06', ''), (3, NULL, NULL);
CREATE TABLE "sessions" ("session_id" INT, "customer_id" INT, "start_time" TIMESTAMP);
INSERT INTO "sessions" VALUES (10, 1, '2025-09-30 23:00:00');
CREATE TABLE "events" (
    "event_id" BIGINT, "session_id" INT, "timestamp" TIMESTAMP,
    "event_type" VARCHAR(20), "product_id" DOUBLE
);
INSERT INTO "events" VALUES
    (1, 10, '2025-09-30 23:59:58.499999', 'page_view', 7),
    (5000000000, 10, '2025-09-30 23:59:59.999999', 'page_view', NULL),
    (9000000000, 10, '2025-10-01 00:00:00', 'page_view', 8);
CREATE TABLE "orders" (
    "order_id" INT, "customer_id" INT, "order_time" TIMESTAMP, "total_usd" DECIMAL(10, 2)
);
INSERT INTO "orders" VALUES
    (1, 2, '2025-09-29 00:00:00', 12.50),
    (2, 2, '2025-09-02 00:00:00', NULL)
"""


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Create an embedded in-memory database with Spark's bundled Derby. No port is opened."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    data_source = spark._jvm.org.apache.derby.jdbc.BasicEmbeddedDataSource40()
    data_source.setDatabaseName("memory:shop")
    data_source.setCreateDatabase("create")
    with closing(data_source.getConnection()) as connection:
        for statement in SHOP_DDL.split(";"):
            connection.createStatement().execute(statement)
    return Database(
        "jdbc:derby:memory:shop",
        table_names={
            table.name: table.name.removeprefix("shop_") for table in SHOP_TABLES
        },
        column_names={"event_time": "timestamp"},
        connections=4,
    )


def test_partitioned_jdbc_read_returns_all_rows(spark, database):
    events_df = read_table(spark, database, EVENTS)
    assert events_df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert collect_sorted_rows(events_df, "event_time", "product_id") == [
        (datetime(2025, 9, 30, 23, 59, 58, 499_999), 7),
        (datetime(2025, 9, 30, 23, 59, 59, 999_999), None),
        (datetime(2025, 10, 1), 8),
    ]


def test_features_match_between_database_and_landing_zone(spark, database, tmp_path):
    report_df = load_source_tables(spark, database, str(tmp_path))
    assert collect_sorted_rows(report_df)[0] == ("shop_customers", 3, 3, 2, 6, None)
    columns = ("page_view_cnt_7d", "avg_session_duration_sec_30d", "orders_avg_usd_30d")
    for source in (database, str(tmp_path)):
        assert collect_sorted_rows(feature_snapshot(spark, source), *columns) == [
            (0, 0, 6.25),
            (2, 1.5, 0),
        ]


def test_missing_database_table_error_includes_table_name(spark, database):
    with pytest.raises(SourceError, match="shop_orders"):
        read_table(spark, replace(database, table_names={}), ORDERS)


def test_connection_url_and_settings_resolve_to_same_database():
    # Dummy host and credentials for testing.
    url = "postgresql://etl:p%40ss@db.example:6432/shop?sslmode=require"
    properties = {"user": "etl", "password": "p@ss", "sslmode": "require"}
    settings = {"host": "db.example", "port": 6432, "dbname": "shop", **properties}
    expected = Database("jdbc:postgresql://db.example:6432/shop", properties)
    assert open_source(url) == open_source(settings) == expected
    assert open_source("s3a://bucket/landing") == Folder("s3a://bucket/landing")


# Dummy password for testing.
@pytest.mark.parametrize(
    "address",
    [
        "jdbc:derby:memory:absent;password=hunter2",
        "postgresql://etl:hunter2/x@host/shop",
    ],
)
def test_password_is_not_exposed_in_errors_or_repr(spark, address):
    with pytest.raises(SourceError) as exc_info:
        read_table(spark, address, ORDERS)
    assert "hunter2" not in "".join(traceback.format_exception(exc_info.value))
    assert "hunter2" not in repr(Database(address, {"password": "hunter2"}))


def test_columns_are_cast_to_schema_types(spark, tmp_path):
    source_data = {
        "event_id": pa.array([1, 2], pa.int32()),
        "session_id": [None, None],
        "event_time": ["2025-09-01", "junk"],
        "event_type": ["page_view", None],
        "product_id": [7.0, math.nan],
        "campaign": ["spring", None],
    }
    pq.write_table(pa.table(source_data), tmp_path / "shop_events.parquet")
    events_df = read_table(spark, str(tmp_path), EVENTS)
    assert {dtype for name, dtype in events_df.dtypes if name in EVENTS.ids} == {
        "bigint"
    }
    assert collect_sorted_rows(events_df, "product_id", "campaign") == [
        (7, "spring"),
        (None, None),
    ]


def test_missing_columns_error_includes_column_names(spark, tmp_path):
    orders = pa.table({"order_id": [1], "order_time": [""]})
    pq.write_table(orders, tmp_path / "shop_orders.parquet")
    with pytest.raises(SourceError, match="customer_id, total_usd"):
        read_table(spark, str(tmp_path), ORDERS)


def test_published_files_are_read_as_bucket_objects(spark, tmp_path):
    root = tmp_path / "old exports"
    (root / "run_date=2025-09-01").mkdir(parents=True)
    (root / "run_date=2025-09-01" / "part 1.csv").write_text("é\n", encoding="utf-8")
    objects_df = read_table(spark, f"published:{root}/", EXPORT_FILES)
    assert collect_sorted_rows(objects_df) == [
        ("run_date=2025-09-01/part 1.csv", "é\n", 3)
    ]
    with pytest.raises(SourceError, match="shop_orders"):
        read_table(spark, f"published:{root}", ORDERS)
