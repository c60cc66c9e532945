"""Streaming readers for the raw tables and the base class for streaming jobs.

These jobs never drop late rows and detect duplicates however late they arrive, so a watermark
could never evict their state. State is kept in keyed tables rather than the state store, so it
uses no executor memory and can be queried. Each table records its committed micro-batches, so a
batch replayed after a restart is applied exactly once to each table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybreak import files
from daybreak.errors import SourceError
from daybreak.functions.rows import union_all
from daybreak.schema import ShopTable, Tables
from daybreak.scratch import new_scratch_path
from daybreak.sources import (
    Folder,
    Source,
    conform,
    load_table,
    open_source,
    require_integer_ids,
)
from daybreak.storage.keyed_table import KeyedTable

FILES_PER_BATCH = 1_000
_ALL_FILES = 2**31 - 1


def read_feed(
    spark: SparkSession,
    folder: str,
    table: ShopTable,
    files_per_batch: int = FILES_PER_BATCH,
    file_schema: StructType | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, cast to the table's declared types.

    ``file_schema`` is needed only if the files use other types, such as strings for timestamps.
    """
    reader = spark.readStream.schema(file_schema or table.schema)
    return conform(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder), table
    )


def filter_batch_by_table(batch_df: DataFrame, table: ShopTable) -> DataFrame:
    """Return the rows of a micro-batch that came from the given source table."""
    return batch_df.filter(col("table_name") == table.name)


class FeedJob(ABC):
    """Base streaming job. Its checkpoint and tables share one root and must be kept together."""

    feeds: Sequence[ShopTable]
    # Feeds that ``catch_up`` loads in full in its first batch, so no row has to wait for them.
    static: Sequence[ShopTable] = ()

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "stream")
        self._checkpoint = files.join(self.root, "checkpoint")

    @abstractmethod
    def project(self, raw_df: DataFrame, table: ShopTable) -> DataFrame:
        """Project a raw stream row by row to what the job needs; the scan reads nothing else."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        """Merge a micro-batch of projected rows, tagged with ``table_name``, into the tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, streams: Tables, **trigger: object) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger``, process the available data and stop."""
        for table in self.feeds:
            require_integer_ids(streams[table], table)
        combined_df = union_all(
            self.project(streams[table], table).withColumn(
                "table_name", lit(table.name)
            )
            for table in self.feeds
        )
        return (
            combined_df.writeStream.foreachBatch(
                lambda df, batch_id: self.absorb(df, f"batch_{batch_id}")
            )
            .option("checkpointLocation", self._checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, source: Source, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process new files directly from the source folder, then stop and return the result."""
        folder = open_source(source)
        if not isinstance(folder, Folder):
            raise SourceError(
                "a stream reads a folder of tables; land them there first"
            )
        if files_per_batch < 1:
            raise ValueError("a batch must take at least one file")
        streams = {}
        for table in self.feeds:
            load_table(self.spark, folder, table)
            max_files = _ALL_FILES if table in self.static else files_per_batch
            streams[table] = conform(folder.stream(self.spark, table, max_files), table)
        self.start(streams).awaitTermination()
        return self.current()

    def table(
        self, name: str, schema: StructType, *key_cols: str, found_by: str = ""
    ) -> KeyedTable:
        """Return a state table, partitioned by its leading id or day key column.

        ``found_by`` names an additional id or day column that the job uses for lookups.
        """
        partition_cols = [
            c for c in (key_cols[0], found_by) if c == "day" or c.endswith("_id")
        ]
        return KeyedTable(
            self.spark, files.join(self.root, name), schema, key_cols, partition_cols
        )
