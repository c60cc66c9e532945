"""Tiled pairwise comparison of rows within groups that may be too large for a single task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from daybreak.llm import batches
from daybreak.scratch import stored


def map_tiles(
    df: DataFrame,
    by: Sequence[str],
    spread_by: Sequence[str],
    load: Column,
    step: Callable[[pa.Table, pa.Table], batches.Columns],
    schema: str,
    least_fill: float = 1.0,
) -> DataFrame:
    """Apply ``step(left, right)`` per tile, covering each left-right pair in a group exactly once.

    The boolean columns ``left`` and ``right`` mark which sides a row belongs to, possibly both.
    Each side of a group is hash-partitioned into blocks on ``spread_by``, and each pair of blocks
    forms a tile that can be processed independently. ``load`` is the fraction of a block that one
    row occupies. The ``by`` columns must not be null, and ``df`` is read twice.

    When one side is small and therefore cheap to replicate, its total load is used as the fill
    factor for the other side's blocks, with a minimum of ``least_fill``.
    """
    sides = ("left", "right")
    loads = [F.sum(when(col(side), load)) for side in sides]
    fill_factors = (
        least(greatest(other_load, lit(least_fill)), lit(1))
        for other_load in reversed(loads)
    )
    block_counts = (
        ceil(side_load / fill).alias(f"{side}_blocks")
        for side, side_load, fill in zip(sides, loads, fill_factors)
    )
    split_groups = stored(
        df.groupBy(*by).agg(*block_counts).filter("left_blocks > 1 OR right_blocks > 1")
    )

    left_blocks, right_blocks = (
        greatest(f"{side}_blocks", lit(1)).cast("int") for side in sides
    )
    tile_row, tile_col = (
        pmod(xxhash64(*spread_by), count).cast("int")
        for count in (left_blocks, right_blocks)
    )
    row_tiles = transform(
        sequence(lit(0), right_blocks - 1), lambda i: array(tile_row, i)
    )
    col_tiles = transform(
        sequence(lit(0), left_blocks - 1), lambda i: array(i, tile_col)
    )
    tiles = (
        when(~col("right"), row_tiles)
        .when(~col("left"), col_tiles)
        .otherwise(
            concat(row_tiles, array_remove(col_tiles, array(tile_row, tile_col)))
        )
    )
    replicated = (
        df.join(split_groups, list(by), "left")
        .withColumn("tile", explode(tiles))
        .withColumn("left", col("left") & (col("tile")[0] == tile_row))
        .withColumn("right", col("right") & (col("tile")[1] == tile_col))
        .drop("left_blocks", "right_blocks")
    )

    def process_tile(tile: pa.Table) -> batches.Columns:
        left = tile.filter(tile["left"])
        right = tile.filter(tile["right"])
        return step(left, right) if len(left) and len(right) else defaultdict(list)

    return batches.map_groups(replicated, [*by, "tile"], process_tile, schema)
