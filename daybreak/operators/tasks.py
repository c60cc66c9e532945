"""Partition sizing based on row counts.

Adaptive query execution sizes a task by its compressed input bytes, and never creates more tasks
than ``spark.sql.shuffle.partitions``. Narrow rows take ten times those bytes in a sort or a hash
table, and more if the task replicates them. Such steps set their partition count explicitly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK = 500_000

# Below this, the startup overhead of another task outweighs the time it saves.
_MIN_ROWS_PER_TASK = 20_000


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that keeps tasks small and, given enough rows, uses every core."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 2)


def dealt(rows: DataFrame, size: int | None, *by: Column | str) -> DataFrame:
    """Repartition for a step that holds up to ``size`` rows. No-op if ``size`` is None.

    A subsequent aggregation or window whose keys include ``by`` needs no additional shuffle.
    """
    return (
        rows
        if size is None
        else rows.repartition(estimate_num_partitions(rows.sparkSession, size), *by)
    )


def is_large(spark: SparkSession, size: int | None) -> bool:
    """Return whether ``size`` rows are too many for Spark's default of one task per core."""
    return (
        size is not None
        and size > spark.sparkContext.defaultParallelism * ROWS_PER_TASK
    )


def repartition_if_large(
    rows: DataFrame, size: int | None, *by: Column | str
) -> DataFrame:
    """Repartition large inputs with ``dealt``; leave small ones for Spark to coalesce or broadcast."""
    return dealt(rows, size, *by) if is_large(rows.sparkSession, size) else rows
