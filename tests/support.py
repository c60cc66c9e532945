"""Shared test helpers for the Spark session, sample data and comparisons with DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybreak.session import build_session
from daybreak.specs import load_specification

# The tests run thousands of tiny queries, so it is faster to use only the JVM's C1 JIT compiler.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def get_sample_folder(scale_factor: str) -> str:
    """Return the sample data folder for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def start_session(tmp_dir: Path) -> SparkSession:
    """Start a local Spark session in a DST time zone to expose time-zone-dependent results."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            source = f"read_parquet('{files}', hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {source}")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, spec_name: str, folder: str | Path) -> None:
    """Assert that a job's result matches the output of its SQL specification."""
    assert_same_table(result.toArrow(), run_sql(load_specification(spec_name), folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            diff_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            assert (
                actual.slice(diff_index, 1).to_pylist()
                == expected.slice(diff_index, 1).to_pylist()
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps as naive UTC."""
    table = _normalise_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _normalise_table(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
