"""Column expressions for numeric parsing, safe division and comparison."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    log1p,
    nanvl,
    signum,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Accepted numeric formats. Spark's casts are more lenient: they accept "NaN", "1d" or hexadecimal.
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def dollar_amount(value: Column, stored_as: DataType) -> Column:
    """Parse a string or numeric order total. Refunds stay negative; null or invalid becomes 0."""
    if isinstance(stored_as, StringType):
        value = when(trim(value).rlike(rf"\A{DECIMAL_PATTERN}\z"), value)
    return coalesce(finite_or_null(value.try_cast("double")), lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return when((value > -math.inf) & (value < math.inf), value)


def nan_to_null(value: Column, stored_as: DataType) -> Column:
    """Replace NaN with null in floating-point columns, leaving other types unchanged."""
    return (
        nanvl(value, lit(None))
        if isinstance(stored_as, (DoubleType, FloatType))
        else value
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0.0 if either operand is null or the denominator is not positive."""
    return coalesce(when(denominator > 0, numerator / denominator), lit(0.0))


def signed_log(value: Column | str) -> Column:
    """Compress long tails with ``sign(x) * ln(1 + |x|)``, which also handles zero and negatives."""
    return signum(value) * log1p(F.abs(value))


def differs(
    left: Column, right: Column, rel_tol: float, abs_tol: float = 0.0
) -> Column:
    """Return whether two doubles differ beyond the given tolerances. The result is never null.

    Finite values differ only if their absolute difference exceeds both ``abs_tol`` and ``rel_tol``
    times the larger magnitude. Null, NaN and the infinities each equal only themselves.
    """
    abs_diff = F.abs(finite_or_null(left) - finite_or_null(right))
    tolerance = greatest(lit(abs_tol), F.abs(left) * rel_tol, F.abs(right) * rel_tol)
    return coalesce(abs_diff > tolerance, ~left.eqNullSafe(right))
