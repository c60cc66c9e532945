"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybreak import files
from daybreak.scratch import new_scratch_path

# Keep batches small: a UDF's intermediate arrays are tens of times larger than its input text.
BATCH_BYTES = 1 << 20

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_contexts_with_package: WeakSet = WeakSet()
_ship_package_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's small batches, yielding any number of column mappings."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)
    names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed = (batch.rename_columns(names) for batch in batches)
        for columns in func(
            part for batch in renamed for part in _split_batch(batch, batch_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)
        # Free unused memory: this worker may idle alongside others until the application ends.
        pa.default_memory_pool().release_unused()

    # Use positional column names because Spark would parse a dot as nested field access.
    return df.toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(
        process_partition, schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded batch to produce the columns in ``schema``."""
    return map_partitions(df, partial(map, func), schema)


def with_derived_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` derives from ``column``, replacing any with the same name."""
    derived_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*derived_schema.names).schema

    def add_columns(batch: pa.RecordBatch) -> Columns:
        return {**batch_to_columns(batch), **func(batch[column])}

    output_ddl = StructType([*passthrough_schema, *derived_schema]).toNullable().toDDL()
    return map_partitions(df, partial(map, add_columns), output_ddl, batch_bytes)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group to produce ``schema``. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def batch_to_columns(batch: pa.RecordBatch | pa.Table, **extra_columns: object) -> dict:
    """Convert a batch to a dict of columns, adding or overwriting with ``extra_columns``."""
    return dict(zip(batch.column_names, batch.columns), **extra_columns)


def rows(batch: pa.RecordBatch | pa.Table, *names: str) -> Iterator[tuple]:
    """Iterate over the selected columns of a batch as row tuples of Python values."""
    return zip(*(batch[name].to_pylist() for name in names))


def records_to_columns(records: Iterable[Sequence], *names: str) -> dict[str, list]:
    """Transpose records into a dict of columns. This is the inverse of ``rows``."""
    records = list(records)
    return {name: [record[i] for record in records] for i, name in enumerate(names)}


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list column with one row per array. Requires at least one array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def mask_to_index_lists(mask: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column with the indices of the true values in each row of a 2D mask."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1]
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and per-row lengths. Null lists have length 0."""
    lengths = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), np.asarray(lengths)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += np.asarray(pc.binary_length(column).fill_null(0))
        elif pa.types.is_list(column.type):
            row_bytes += 4 * np.asarray(
                pc.list_value_length(column).fill_null(0), np.int64
            )
    starts = np.flatnonzero(np.diff(np.cumsum(row_bytes) // batch_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        # Copy instead of slicing: the JVM cannot read list or string columns at a nonzero offset.
        yield batch.take(np.arange(start, end))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(
        values: Sequence | np.ndarray | pa.Array, dtype: pa.DataType
    ) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
    )


def _prepare_arrow_udf(spark: SparkSession, schema: str) -> pa.Schema:
    with _ship_package_lock:
        if spark.sparkContext not in _contexts_with_package:
            _ship_package(spark)
            _contexts_with_package.add(spark.sparkContext)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file, so it need not be installed on them."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("daybreak", resources.files("daybreak"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = files.qualify_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
