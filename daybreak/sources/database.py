"""Relational database source using parallel, range-partitioned JDBC reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType, StructType

from daybreak.errors import SourceError
from daybreak.schema import Table
from daybreak.sources.folder import apply_column_mapping

_POSTGRES_PORT = 5432


@dataclass(frozen=True)
class Database:
    """A database source for input tables. Its JDBC driver JAR must be on Spark's classpath.

    Attributes:
        url: JDBC URL. Like ``properties``, it may contain credentials, so it is never printed.
        properties: connection properties such as ``user``, ``password`` and ``sslmode``.
        schema: database schema containing the tables.
        table_names: mapping from canonical to source table names, where they differ.
        column_names: mapping from canonical to source column names, where they differ.
        connections: number of JDBC partitions to read concurrently per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "public"
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    @classmethod
    def from_settings(
        cls,
        host: str,
        dbname: str,
        port: int | str = _POSTGRES_PORT,
        schema: str = "public",
        **properties: object,
    ) -> Database:
        """Create a PostgreSQL source. Extra keyword arguments become connection properties."""
        if ":" in host:
            host = f"[{host}]"
        jdbc_props = {
            name: str(value) for name, value in properties.items() if value is not None
        }
        return cls(f"jdbc:postgresql://{host}:{port}/{dbname}", jdbc_props, schema)

    @classmethod
    def from_address(cls, url: str) -> Database:
        """Create a source from a JDBC URL or ``postgresql://user:password@host:port/db?schema=name``."""
        if url.startswith("jdbc:"):
            return cls(url)
        parts = urlsplit(url)
        try:
            host = parts.hostname
            port = parts.port or _POSTGRES_PORT
        except ValueError:
            # Suppress the parser's error, which may leak part of the password.
            raise SourceError("the database address has an invalid port") from None
        if not host:
            raise SourceError("the database address has no host")
        credentials = {"user": parts.username, "password": parts.password}
        properties = {
            name: unquote(value) for name, value in credentials.items() if value
        }
        properties.update(parse_qsl(parts.query))
        return cls.from_settings(host, parts.path.lstrip("/"), port, **properties)

    def load(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read all columns of a table and map them to their canonical names."""
        dbtable = f"{_quote_identifier(self.schema)}.{_quote_identifier(self.table_names.get(table.name, table.name))}"
        try:
            source_schema = self._reader(spark).load(dbtable=dbtable).schema
            partition_opts = self._ranges(
                spark, dbtable, self._split_column(table, source_schema)
            )
        except (Py4JJavaError, PySparkException) as error:
            raise SourceError(
                f"cannot read table {dbtable}: {self._redacted(error)}"
            ) from None
        df = self._reader(spark).load(dbtable=dbtable, **partition_opts)
        return apply_column_mapping(df, self.column_names)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        # Without fetchsize, PostgreSQL returns an entire partition at once. Without
        # preferTimestampNTZ, timestamps would be shifted by the executor's time zone.
        defaults = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").options(
            **{**defaults, **self.properties, "url": self.url}
        )

    def _split_column(self, table: Table, source_schema: StructType) -> str | None:
        # Prefer seq: it is unique and dense, so it partitions more evenly than IDs.
        int_columns = {
            col.name for col in source_schema if isinstance(col.dataType, IntegralType)
        }
        candidates = (
            self.column_names.get(name, name) for name in ("seq", *table.required)
        )
        return next((name for name in candidates if name in int_columns), None)

    def _ranges(
        self, spark: SparkSession, dbtable: str, column: str | None
    ) -> dict[str, str]:
        if column is None:
            return {}
        bounds_query = f"SELECT MIN({_quote_identifier(column)}) AS lo, MAX({_quote_identifier(column)}) AS hi FROM {dbtable}"
        lower_bound, upper_bound = self._reader(spark).load(query=bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }

    def _redacted(self, error: Exception) -> str:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        for secret in filter(None, (self.url, self.properties.get("password"))):
            message = message.replace(secret, "***")
        return message


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
