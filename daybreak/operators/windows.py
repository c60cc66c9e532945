"""Trailing time windows for feature aggregation."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from daybreak.functions.rows import labels
from daybreak.functions.times import (
    RunDate,
    format_run_dates,
    day_number,
    epoch_day_to_timestamp,
    to_epoch_day,
)
from daybreak.operators.tasks import dealt, estimate_num_partitions
from daybreak.schema import SNAPSHOT_WINDOWS, ShopTable

# Long backfills are published in batches of this many dates, so an interruption loses little work.
DATES_PER_PASS = 32

_MAX_BROADCAST_CALENDAR = 1_000_000

# The earliest epoch day a timestamp can represent. No window needs to start before it.
_FIRST_DAY = -106_751_991


class TrailingWindows:
    """The half-open intervals ``[T - N days, T)`` for each run date T and window length N.

    Rows are assigned to a run date by ``run_day``, its epoch day. Their ``age`` is 1 on the day
    before it, 2 on the day before that and so on, so an N-day window contains ages up to N.

    ``sizes`` holds each table's row count. It is used to scale the partition count when rows are
    replicated across run dates, keeping memory per task bounded. It never affects results.
    """

    def __init__(
        self,
        run_dates: Iterable[RunDate],
        lengths: Iterable[int] = SNAPSHOT_WINDOWS,
        sizes: Mapping[ShopTable, int] | None = None,
    ) -> None:
        self.sizes = sizes or {}
        self.run_dates = format_run_dates(run_dates)
        self.run_days = [day_number(run_date) for run_date in self.run_dates]
        self.lengths = sorted(set(lengths))
        if not self.run_dates:
            raise ValueError("there must be at least one run date")
        if not self.lengths or not all(map(_is_window_length, self.lengths)):
            raise ValueError("window lengths must be whole days, at least 1")
        self.first_day = max(self.run_days[0] - self.lengths[-1], _FIRST_DAY)

    def cover(self, time_col: str) -> Column:
        """Return whether a timestamp is between the first window's start and the last one's end."""
        return in_window(
            time_col, self.run_days[-1], self.run_days[-1] - self.first_day
        )

    def within(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter to rows that fall in at least one window, without replicating them."""
        calendar = self._calendar(df.sparkSession)
        return df.join(calendar, to_epoch_day(time_col) == col("_day"), "left_semi")

    def spread(
        self, df: DataFrame, table: ShopTable, *partition_cols: str
    ) -> DataFrame:
        """Repartition a table for the number of rows that ``assign`` will produce."""
        days, max_length = self.run_days, self.lengths[-1]
        max_overlap = max(
            bisect_left(days, day + max_length) - i for i, day in enumerate(days)
        )
        return dealt(
            df, self.sizes[table] * max_overlap if self.sizes else None, *partition_cols
        )

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Replicate each row per run date whose window covers it; add ``run_day`` and ``age``."""
        df = df.filter(self.cover(time_col)).withColumn("_day", to_epoch_day(time_col))
        if len(self.run_days) == 1:
            assigned = self.for_every_date(df)
        else:
            assigned = df.join(self._calendar(df.sparkSession), "_day")
        return assigned.withColumn("age", col("run_day") - col("_day")).drop("_day")

    def for_every_date(self, df: DataFrame, row_count: int = 0) -> DataFrame:
        """Replicate each row for every ``run_day``. ``row_count`` is the approximate input size."""
        if len(self.run_days) == 1:
            return df.withColumn("run_day", lit(self.run_days[0]))
        # Adaptive query execution sizes partitions by input and does not account for the explode.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            num_partitions,
            estimate_num_partitions(df.sparkSession, row_count * len(self.run_days)),
        )
        return df.repartition(num_partitions).withColumn(
            "run_day", explode(lit(self.run_days))
        )

    def measures(self, **templates: str) -> dict[str, str]:
        """Map ``<measure>_<N>d`` to its SQL aggregate, with a FILTER clause for ``{in_window}``."""
        return {
            f"{measure}_{days}d": template.format(
                in_window=f"FILTER (WHERE age <= {days})"
            )
            for measure, template in templates.items()
            for days in self.lengths
        }

    def _calendar(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table pairing each ``run_day`` with every ``_day`` in its longest window."""
        days = sequence(col("run_day") - self.lengths[-1], col("run_day") - 1)
        run_days_df = labels(spark, run_day=self.run_days)
        calendar = run_days_df.select("run_day", explode(days).alias("_day"))
        can_broadcast = len(self.run_days) * self.lengths[-1] <= _MAX_BROADCAST_CALENDAR
        return broadcast(calendar) if can_broadcast else calendar.hint("merge")


def in_window(time_col: str, run_day: int, length: int) -> Column:
    """Return whether a timestamp falls in the ``length`` days before the start of ``run_day``."""
    ts = col(time_col)
    return (ts >= epoch_day_to_timestamp(max(run_day - length, _FIRST_DAY))) & (
        ts < epoch_day_to_timestamp(run_day)
    )


def batch_run_dates(run_dates: Iterable[RunDate]) -> list[list[str]]:
    """Split run dates, oldest first, into batches that are built and published together."""
    dates = format_run_dates(run_dates)
    starts = range(0, len(dates), DATES_PER_PASS)
    return [dates[start : start + DATES_PER_PASS] for start in starts]


def window_columns(
    measures: Iterable[str], lengths: Sequence[int] = SNAPSHOT_WINDOWS
) -> list[str]:
    """Return the column name for each measure and window length."""
    return [f"{measure}_{days}d" for measure in measures for days in lengths]


def _is_window_length(days: object) -> bool:
    return isinstance(days, int) and days >= 1
