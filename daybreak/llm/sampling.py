"""Bounded sampling for model fitting and pivot selection, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, struct, substring


def excerpt(text: Column | str, max_chars: int, sample_hash: Column) -> Column:
    """Return a substring of at most ``max_chars``, at an offset derived from ``sample_hash``."""
    num_offsets = greatest(length(text) - max_chars + 1, lit(1))
    return substring(text, (pmod(sample_hash, num_offsets) + 1).cast("int"), max_chars)


def bottom_k_sample(df: DataFrame, value: Column, sample_hash: Column, k: int) -> list:
    """Collect ``value`` from at most ``k`` rows with a low ``sample_hash``, in hash order.

    Rows are first reduced to the minimum in each of a fixed number of hash buckets. A plain top-k
    would instead have every task send its own ``k`` rows to a single node.
    """
    hashed_df = df.select(sample_hash.alias("draw"), value.alias("value"))
    bucket_min_df = hashed_df.groupBy(pmod("draw", lit(2 * k))).agg(
        F.min(struct("draw", "value")).alias("lowest")
    )
    return [
        row.lowest.value
        for row in bucket_min_df.orderBy("lowest.draw").limit(k).collect()
    ]
