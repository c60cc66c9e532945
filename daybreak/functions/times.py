"""Date and timestamp parsing and arithmetic in UTC.

Epoch days are counted from 1970-01-01 and computed from microseconds, so results do not depend on
the session or system time zone, and a day is always 24 hours long.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Accepted ISO 8601 formats. Spark's cast is more lenient: it accepts "2025-9" or a time alone.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})"

RunDate = str | date


def as_run_date(value: RunDate) -> date:
    """Parse a run date argument. Raises ``ValueError`` unless it is a valid YYYY-MM-DD date."""
    text = str(value).strip(" ")
    try:
        if re.fullmatch(DATE_PATTERN, text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"run date {value!r} is not in the calendar") from error
    raise ValueError(f"run date {value!r} is not written YYYY-MM-DD")


def date_label(run_date: RunDate) -> str:
    """Validate a run date and format it as YYYY-MM-DD."""
    return as_run_date(run_date).isoformat()


def format_run_dates(run_dates: Iterable[RunDate]) -> list[str]:
    """Return the distinct run dates as YYYY-MM-DD strings in ascending order."""
    return sorted(set(map(date_label, run_dates)))


def day_number(run_date: RunDate) -> int:
    """Convert a run date to an epoch day."""
    return (as_run_date(run_date) - date(1970, 1, 1)).days


def cutoff_timestamp(run_date: RunDate) -> Column:
    """Return midnight UTC at the start of a run date, the exclusive cutoff for feature data."""
    return epoch_day_to_timestamp(day_number(run_date))


def epoch_day_to_timestamp(epoch_day: Column | int) -> Column:
    """Return midnight UTC at the start of an epoch day."""
    return timestamp_micros(lit(epoch_day * MICROS_PER_DAY))


def format_epoch_day(epoch_day: Column | str) -> Column:
    """Format an epoch day as YYYY-MM-DD."""
    return date_from_unix_date(epoch_day).cast("string")


def to_epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC epoch day."""
    return _micros_to_days(unix_micros(timestamp)).cast("int")


def elapsed_days(earlier: Column | str, later: Column | str) -> Column:
    """Count full 24-hour periods between timestamps; ``datediff`` would count date boundaries."""
    return _micros_to_days(elapsed_micros(earlier, later))


def elapsed_seconds(earlier: Column | str, later: Column | str) -> Column:
    """Return the seconds between two timestamps, including the fractional part."""
    return elapsed_micros(earlier, later) / MICROS_PER_SECOND


def elapsed_micros(earlier: Column | str, later: Column | str) -> Column:
    """Return the microseconds between two timestamps."""
    return unix_micros(later) - unix_micros(earlier)


def parse_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD``, ignoring surrounding spaces. Invalid input becomes null."""
    trimmed = trim(text)
    return when(_matches_pattern(trimmed, DATE_PATTERN), trimmed).try_cast("date")


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or timestamp, ignoring surrounding spaces. Invalid input becomes null.

    The time defaults to midnight and the time zone to UTC.
    """
    trimmed = trim(text)
    with_timezone = (
        when(
            _matches_pattern(trimmed, DATE_PATTERN), concat(trimmed, lit("T00:00:00Z"))
        )
        .when(
            _matches_pattern(trimmed, DATE_PATTERN + _TIME_PATTERN),
            concat(trimmed, lit("Z")),
        )
        .when(
            _matches_pattern(trimmed, DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            trimmed,
        )
    )
    return with_timezone.try_cast(TimestampType())


def utc_time(value: Column, stored_as: DataType) -> Column:
    """Convert a string, date or timestamp to ``TimestampType``, treating naive values as UTC."""
    if isinstance(stored_as, TimestampType):
        return value
    if isinstance(stored_as, TimestampNTZType):
        since_epoch = value - expr("TIMESTAMP_NTZ '1970-01-01'")
        return timestamp_seconds(
            since_epoch.cast("interval second").cast("decimal(20,6)")
        )
    if isinstance(stored_as, DateType):
        return epoch_day_to_timestamp(unix_date(value))
    if isinstance(stored_as, StringType):
        return parse_time(value)
    raise TypeError(
        f"cannot read a time from a column of type {stored_as.simpleString()}"
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    # Year 0000 is invalid. Anchor with \z because Java's "$" also matches before a final newline.
    return text.rlike(rf"\A(?!0000){pattern}\z")


def _micros_to_days(micros: Column) -> Column:
    # Subtract the remainder first to keep the floating-point division exact.
    return ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("long")
