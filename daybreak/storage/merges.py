"""Merge strategies for keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from daybreak.functions.rows import any_of, make_struct, union_all
from daybreak.storage.keyed_table import ADDED, REMOVED, KeyedTable

# How to combine two partial results of each aggregate function.
_COMBINERS: dict[str, Callable[[Column, Column], Column]] = {
    "sum": lambda left, right: left + right,
    "min": least,
    "max": greatest,
}


def upsert_keep_first(table: KeyedTable, rows: DataFrame, label: str = "") -> None:
    """Upsert rows, keeping the one with the lowest ``seq`` per key regardless of arrival order."""
    table.merge_all(rows.select(*table.schema.names), first_row, lowest_seq, label)


def first_row(rows: Column) -> Column:
    """Return an aggregate that selects the non-null struct with the lowest ``seq``."""
    return min_by(rows, when(rows.isNotNull(), struct(rows["seq"])))


def lowest_seq(old: Column, new: Column) -> Column:
    """Return the stored row if it exists and has the lower ``seq``, otherwise the incoming row.

    Ties go to the incoming row: it is the same raw row, but may have been enriched since.
    """
    return when(old["seq"] < new["seq"], old).otherwise(new)


def apply_count_deltas(table: KeyedTable, deltas_df: DataFrame, label: str) -> None:
    """Add signed deltas, any number per key, to the stored counts and delete all-zero rows."""

    def add_counts(old: Column, new: Column) -> Column:
        counts = {
            name: coalesce(old[name], lit(0)) + new[name] for name in table.values
        }
        return when(
            any_of(count != 0 for count in counts.values()), make_struct(**counts)
        )

    net_deltas = (coalesce(F.sum(name), lit(0)).alias(name) for name in table.values)
    table.merge(deltas_df.groupBy(*table.key).agg(*net_deltas), add_counts, label)


def update_rollup(
    table: KeyedTable,
    source: KeyedTable,
    measures: Mapping[str, tuple[str, Column]],
    label: str,
) -> None:
    """Apply the changes from one merge of ``source`` to ``table``, its rollup by ``table.key``.

    Groups with only inserts are updated incrementally. A minimum or maximum cannot be retracted,
    so the rare groups with a removed row are recomputed from ``source``.

    Args:
        measures: maps each value column to ``sum``, ``min`` or ``max`` and its non-null input.
    """

    def aggregate(rows: DataFrame) -> DataFrame:
        agg_exprs = (
            call_function(*measures[name]).alias(name) for name in table.values
        )
        return rows.groupBy(*table.key).agg(struct(*agg_exprs).alias("totals"))

    def resolve(old: Column, new: Column) -> Column:
        totals = new["totals"]
        combined = {
            n: _COMBINERS[measures[n][0]](old[n], totals[n]) for n in table.values
        }
        return when(old.isNull() | new["is_whole"], totals).otherwise(
            make_struct(**combined)
        )

    changes_df = source.changes(label).dropna(subset=table.key)
    increments_df = aggregate(changes_df.filter(col("weight") == ADDED)).withColumn(
        "is_whole", lit(False)
    )
    stale_keys_df = (
        changes_df.filter(col("weight") == REMOVED).select(*table.key).distinct()
    )
    recomputed_df = aggregate(source.find(stale_keys_df))
    updates = [
        increments_df.join(stale_keys_df, table.key, "left_anti"),
        stale_keys_df.join(recomputed_df, table.key, "left").withColumn(
            "is_whole", lit(True)
        ),
    ]
    table.merge(union_all(updates), resolve, label)
