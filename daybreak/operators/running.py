"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    spark_partition_id,
)

from daybreak.scratch import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>``: the cumulative sum or maximum per group, including the current row.

    A plain window would send each group to one task. Instead, rows are range-partitioned evenly on
    ``by`` and ``order``, accumulated within each partition, and combined with their group's totals
    from preceding partitions.

    ``by`` may be empty, but its values must not be null, and together with ``order`` it must
    uniquely identify a row. The aggregates ignore nulls; a sum with no non-null values is 0.
    """
    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    partition_cols = [*by, "_slice"]

    # With an empty ``by`` this runs in one task, which is harmless at one row per partition.
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = (
        partitioned.groupBy(*partition_cols)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            *partition_cols,
            lag("_slice").over(group_window).alias("_continues"),
            *(
                agg_fn(name).over(preceding_window).alias(f"_before_{name}")
                for name, agg_fn in agg_fns.items()
            ),
        )
        .filter(col("_continues").isNotNull())
    )

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_running_total(name: str) -> Column:
        local_total = agg_fns[name](name).over(running_window)
        preceding_total = col(f"_before_{name}")
        if name in maxima:
            return greatest(local_total, preceding_total)
        return coalesce(local_total, lit(0)) + coalesce(preceding_total, lit(0))

    # At most one row per partition is broadcast, as only its first group can have started earlier.
    return partitioned.join(broadcast(preceding_totals), partition_cols, "left").select(
        *df.columns,
        *(compute_running_total(name).alias(f"running_{name}") for name in agg_fns),
    )
