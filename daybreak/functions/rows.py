"""Helpers for combining conditions, reshaping rows, and creating and unioning DataFrames."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``OR``."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``AND``."""
    return reduce(operator.and_, conditions)


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator for ``select`` that emits one row per struct, with fields as columns."""
    return inline(array(*structs))


def aggregate_to_rows(
    df: DataFrame, structs: Iterable[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute structs of aggregates in a single pass and emit one row per group and struct."""
    return (
        df.groupBy(*by).agg(array(*structs).alias("_rows")).select(*by, inline("_rows"))
    )


def with_total(report: DataFrame, value_col: str, total_col: str) -> DataFrame:
    """Add a column's grand total to every row. Use only on reports that stay small at any scale."""
    agg_df = report.agg(
        collect_list(struct("*")).alias("_rows"), F.sum(value_col).alias(total_col)
    )
    return agg_df.select(inline("_rows"), total_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, **dimensions: Sequence[object]) -> DataFrame:
    """Build the Cartesian product of dimension values, so reports include groups with no data."""
    grid_df = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid_df = grid_df.withColumn(name, explode(lit(list(values))))
    return grid_df.select(*dimensions)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the plan as a literal. ``createDataFrame`` would start Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    return spark.tvf.inline(from_json(lit(rows_json), ArrayType(schema)))


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
