"""Tables stored at ``<folder>/<name>.parquet``, each as a single file or a directory of files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from daybreak import files
from daybreak.errors import SourceError
from daybreak.schema import Table
from daybreak.storage.outputs import overwrite_table

# With the default maxFileAge, a stream ignores new files dated over a week before the newest file.
_FOREVER = "36500d"


@dataclass(frozen=True)
class Folder:
    """A directory of Parquet tables on any file system accessible to Spark.

    Attributes:
        table_names: mapping from canonical to source table names, where they differ.
        column_names: mapping from canonical to source column names, where they differ.
    """

    path: str
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)

    def location(self, table: Table) -> str:
        """Return the path to a table's Parquet data."""
        return files.join(
            self.path, f"{self.table_names.get(table.name, table.name)}.parquet"
        )

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read all columns of a table using canonical names, treating naive timestamps as UTC."""
        reader = spark.read.schema(self._schema(spark, table))
        return apply_column_mapping(
            reader.parquet(self.location(table)), self.column_names
        )

    def stream(
        self, spark: SparkSession, table: Table, files_per_batch: int
    ) -> DataFrame:
        """Like ``load``, but return a streaming DataFrame over existing and new files."""
        reader = spark.readStream.schema(self._schema(spark, table))
        path = self.location(table)
        if files.is_file(spark, path):
            # Streaming requires a directory or glob, so convert a single file's path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        stream_reader = reader.option("maxFilesPerTrigger", files_per_batch).option(
            "maxFileAge", _FOREVER
        )
        return apply_column_mapping(stream_reader.parquet(path), self.column_names)

    def save(self, table: Table, df: DataFrame) -> None:
        """Write a table, overwriting any existing data."""
        overwrite_table(df, self.location(table))

    def _schema(self, spark: SparkSession, table: Table) -> StructType:
        path = self.location(table)
        try:
            source_schema = spark.read.parquet(path).schema
        except AnalysisException as error:
            raise SourceError(f"cannot read table {table.name} at {path}") from error
        # Reading NTZ columns as TimestampType reinterprets the stored microseconds at no cost.
        return StructType(
            [
                (
                    StructField(column.name, TimestampType())
                    if isinstance(column.dataType, TimestampNTZType)
                    else column
                )
                for column in source_schema
            ]
        )


def apply_column_mapping(df: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    """Rename source columns to canonical names, dropping unmapped columns that would collide."""
    renames = {src: name for name, src in column_names.items() if src in df.columns}
    pruned_df = df.drop(*(name for name in renames.values() if name not in renames))
    return (
        pruned_df.toDF(*(renames.get(name, name) for name in pruned_df.columns))
        if renames
        else df
    )
