"""Read tables from any source and conform them to their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, when
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from daybreak.errors import SourceError
from daybreak.functions.numbers import nan_to_null
from daybreak.functions.times import utc_time
from daybreak.schema import SHOP_TABLES, ShopTable, Table, Tables
from daybreak.scratch import materialize
from daybreak.session import run_in_parallel
from daybreak.sources.database import Database
from daybreak.sources.folder import Folder
from daybreak.sources.published import Published

Source = str | Mapping[str, object] | Folder | Database | Published

_DATABASE_ADDRESS = re.compile(r"jdbc:|postgres(ql)?(\+\w+)?://")
_PUBLISHED_PREFIX = "published:"


def open_source(source: Source) -> Folder | Database | Published:
    """Resolve ``source`` to a source object without reading any data.

    A mapping holds PostgreSQL connection settings. A string is a database URL, a snapshot store
    path prefixed with ``published:``, or otherwise the path to a directory of tables.
    """
    if isinstance(source, (Folder, Database, Published)):
        return source
    if isinstance(source, Mapping):
        return Database.from_settings(**source)
    uri = str(source)
    if uri.startswith(_PUBLISHED_PREFIX):
        return Published(uri.removeprefix(_PUBLISHED_PREFIX))
    return Database.from_address(uri) if _DATABASE_ADDRESS.match(uri) else Folder(uri)


def open_published(source: Source) -> Published:
    """Resolve ``source`` as a snapshot store. The ``published:`` prefix is optional."""
    resolved_source = open_source(source)
    if isinstance(resolved_source, Database):
        raise SourceError("a database is not a snapshot store")
    return (
        Published(resolved_source.path)
        if isinstance(resolved_source, Folder)
        else resolved_source
    )


def renamed(
    source: Source, table_names: Mapping[str, str], column_names: Mapping[str, str]
) -> Folder | Database:
    """Return a copy of a folder or database source with the given table and column mappings."""
    resolved_source = open_source(source)
    if isinstance(resolved_source, Published):
        raise SourceError("the names in a snapshot store are fixed")
    return replace(resolved_source, table_names=table_names, column_names=column_names)


def load_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its source types.

    Raises ``SourceError`` if the table, a required column or a mapped column is missing.
    """
    resolved_source = open_source(source)
    df = resolved_source.load(spark, table)
    column_map = (
        {} if isinstance(resolved_source, Published) else resolved_source.column_names
    )
    expected = [
        name
        for name in table.schema.names
        if name in table.required or name in column_map
    ]
    if missing := [
        column_map.get(name, name) for name in expected if name not in df.columns
    ]:
        raise SourceError(
            f"table {table.name} lacks required columns: {', '.join(missing)}"
        )
    return df


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared types."""
    resolved_source = open_source(source)
    df = conform(load_table(spark, resolved_source, table), table)
    # Checkpoint database reads so repeated scans within a job see the same rows.
    return materialize(df) if isinstance(resolved_source, Database) else df


def read_tables(
    spark: SparkSession, source: Source, tables: Sequence[ShopTable] = SHOP_TABLES
) -> Tables:
    """Read the given raw shop tables (all four by default)."""
    dfs = run_in_parallel(spark, lambda table: read_table(spark, source, table), tables)
    raw = dict(zip(tables, dfs))
    for table, df in raw.items():
        if table.parent in raw:
            join_key = table.parent.key
            if (
                df.schema[join_key].dataType
                != raw[table.parent].schema[join_key].dataType
            ):
                raise SourceError(
                    f"{join_key} is text in only one of {table} and {table.parent}"
                )
    return raw


def require_integer_ids(df: DataFrame, table: ShopTable) -> DataFrame:
    """Validate that IDs are integers, as range partitioning requires, and return ``df`` unchanged."""
    if invalid_columns := [
        name for name in table.ids if df.schema[name].dataType != LongType()
    ]:
        raise SourceError(
            f"incremental jobs and streams need integers in {', '.join(invalid_columns)}"
        )
    return df


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types, passing undeclared columns through unchanged.

    Parsing a shop table's time and amount columns is deferred to cleaning, since invalid values
    are expected there and must be counted. String and binary IDs are opaque: strings are kept and
    binary is hex-encoded. Any other invalid cast fails the job, regardless of session settings.
    """
    deferred_columns = (
        (table.time, table.amount) if isinstance(table, ShopTable) else ()
    )
    conversions = {}
    for field in df.schema:
        if field.name not in table.schema.names:
            continue
        source_type = field.dataType
        target_type = table.schema[field.name].dataType
        is_ntz = isinstance(source_type, TimestampNTZType)
        if source_type == target_type or (
            field.name in deferred_columns and not is_ntz
        ):
            continue
        if is_ntz or isinstance(target_type, TimestampType):
            conversions[field.name] = utc_time(col(field.name), source_type)
        elif not field.name.endswith("_id") or not isinstance(
            source_type, (StringType, BinaryType)
        ):
            conversions[field.name] = _cast_or_raise(
                field.name, source_type, target_type
            )
        elif isinstance(source_type, BinaryType):
            conversions[field.name] = F.hex(field.name)
    return df.withColumns(conversions) if conversions else df


def _cast_or_raise(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = nan_to_null(col(name), source_type)
    if isinstance(source_type, IntegralType) and target_type == LongType():
        return value.cast(target_type)
    cast_error = raise_error(
        f"{name} holds a value that is no {target_type.simpleString()}"
    )
    return when(value.isNotNull(), coalesce(value.try_cast(target_type), cast_error))
