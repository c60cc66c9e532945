"""Source adapter for auditing published snapshots in place."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr

from daybreak import files
from daybreak.errors import SourceError
from daybreak.functions.rows import create_literal_df
from daybreak.schema import (
    EXPORT_FILES,
    EXPORT_RECEIPTS,
    SNAPSHOT_ARCHIVE,
    SNAPSHOT_RERUN,
    Table,
)
from daybreak.storage.snapshots import SnapshotStore, VersionedStore


@dataclass(frozen=True)
class Published:
    """Exposes a store's rows as a snapshot archive, and its files and receipts as export tables."""

    root: str

    def store(self, spark: SparkSession) -> SnapshotStore:
        """Open the snapshot store. Raises ``SourceError`` if it does not exist."""
        if not files.exists(spark, self.root):
            raise SourceError(f"there is no folder at {self.root}")
        return SnapshotStore.existing(spark, self.root, "csv")

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the requested snapshot or export table from the store."""
        store = self.store(spark)
        if table is EXPORT_FILES:
            return _read_export_files(store)
        if table is EXPORT_RECEIPTS:
            return _build_receipts(store)
        if table in (SNAPSHOT_ARCHIVE, SNAPSHOT_RERUN):
            return store.archive()
        raise SourceError(f"published snapshots do not include the table {table.name}")


def _read_export_files(store: SnapshotStore) -> DataFrame:
    """Return one row per published, non-hidden file. Files are opened only if ``body`` is used."""
    spark = store.spark
    prefix = files.join(files.qualify_path(store.spark, store.root), "")
    is_versioned = isinstance(store, VersionedStore)
    folders = list(map(store.location, store.dates())) if is_versioned else [store.root]
    folders = [folder for folder in folders if files.exists(spark, folder)]
    binary_df = spark.read.format("binaryFile").load(folders, recursiveFileLookup=True)
    nonempty_files_df = binary_df.select(
        substr("path", lit(len(prefix) + 1)).alias("object_key"),
        col("content").cast("string").alias("body"),
        col("length").alias("size_bytes"),
    )
    # Spark lists zero-byte files in inputFiles() but returns no rows for them.
    paths = (unquote(urlsplit(uri).path) for uri in binary_df.inputFiles())
    keys = [(path.removeprefix(urlsplit(prefix).path),) for path in paths]
    empty_files_df = create_literal_df(spark, keys, "object_key string").join(
        nonempty_files_df, "object_key", "left_anti"
    )
    files_df = nonempty_files_df.union(
        empty_files_df.selectExpr("object_key", "''", "0")
    )
    return files_df.withColumn(
        "object_key", regexp_replace("object_key", "^_versions/[^/]+/", "")
    )


def _build_receipts(store: SnapshotStore) -> DataFrame:
    """Return one receipt per published file, with the row count recorded during verification."""
    if store.file_format != "csv":
        raise SourceError(
            "only CSV files are exports; use audit_snapshot_store instead"
        )
    entries = (
        (run_date, row_count, f"run_date={run_date}/{file_name}")
        for run_date, receipt in store.receipts().items()
        for file_name, row_count in sorted(receipt.file_rows.items())
    )
    rows = [(receipt_id, *entry) for receipt_id, entry in enumerate(entries, start=1)]
    return create_literal_df(store.spark, rows, EXPORT_RECEIPTS.schema)
