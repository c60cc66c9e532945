"""Column expressions for purchase funnel stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when, zeroifnull

from daybreak.functions.numbers import ratio_or_zero
from daybreak.schema import FUNNEL_STAGES

# Count column name for each funnel stage.
STAGE_COUNT_COLUMNS = tuple(f"{stage}_cnt" for stage in FUNNEL_STAGES)


def stage_number() -> Column:
    """Return the event's 1-based funnel position, or 0 if its type matches no stage exactly."""
    position = array_position(lit(list(FUNNEL_STAGES)), col("event_type"))
    return zeroifnull(position).cast("int")


def stage_increments(increment: Column) -> dict[str, Column]:
    """Return per-stage count increments: ``increment`` for the event's stage, 0 for the others."""
    return {
        name: when(col("event_type") == stage, increment).otherwise(0)
        for name, stage in zip(STAGE_COUNT_COLUMNS, FUNNEL_STAGES)
    }


def conversion_rates(suffix: str = "") -> dict[str, Column]:
    """Compute conversion rates from the stage counts ending in ``suffix``. Rates can exceed 1."""
    views, carts, _, purchases = (col(name + suffix) for name in STAGE_COUNT_COLUMNS)
    return {
        f"view_to_cart_conv{suffix}": ratio_or_zero(carts, views),
        f"cart_to_purchase_conv{suffix}": ratio_or_zero(purchases, carts),
    }
