"""Tests for scalar parsing and arithmetic functions."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, expr, lit

from daybreak.functions import numbers, times
from tests.support import collect_sorted_rows

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def evaluate(spark, column_fn, values):
    """Evaluate ``column_fn(column, data_type)`` on each value, preserving input order."""
    df = spark.tvf.posexplode(array(*map(lit, values)))
    result_df = df.withColumn("result", column_fn(df["col"], df.schema["col"].dataType))
    return [result for _, result in collect_sorted_rows(result_df, "pos", "result")]


def test_timestamps_are_parsed_strictly_as_utc(spark):
    cases = {
        "2025-09-01": datetime(2025, 9, 1),
        "  2024-02-29 ": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-09-01T03:00:00+03:00": datetime(2025, 9, 1),
        "2025-09-01T00:00:00.000001-09:30": datetime(2025, 9, 1, 9, 30, 0, 1),
        "2025-09-01 00:00:00.5Z": datetime(2025, 9, 1, 0, 0, 0, 500_000),
    }
    invalid = [
        *(
            "2025-02-30",
            "0000-01-01",
            "2025-9-1",
            "2025",
            "12:00:00",
            "2025-09-01Z",
            "",
            None,
        ),
        *(
            "2025-09-01 24:00:00",
            "2025-09-01 10:00",
            "2025-09-01 10:00:00.1234567",
            "now",
        ),
        *("2025-09-01\n", "\t2025-09-01", "２０２５-09-01", "2025-09-01 10:00:00+0300"),
    ]
    cases |= dict.fromkeys(invalid)
    assert dict(zip(cases, evaluate(spark, times.utc_time, list(cases)))) == cases


@pytest.mark.parametrize(
    "literal, expected",
    [
        (
            "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001'",
            datetime(2025, 3, 9, 2, 30, 0, 1),
        ),
        ("TIMESTAMP '2025-03-09 02:30:00+01:00'", datetime(2025, 3, 9, 1, 30)),
        ("DATE '1969-12-31'", datetime(1969, 12, 31)),
    ],
)
def test_date_and_timestamp_types_are_converted_to_utc(spark, literal, expected):
    assert evaluate(spark, times.utc_time, [expr(literal)]) == [expected]


def test_utc_time_rejects_numeric_input(spark):
    with pytest.raises(TypeError, match="int"):
        evaluate(spark, times.utc_time, [20250901])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(
            datetime(2, 1, 1),
            datetime(9998, 1, 1),
            timezones=st.integers(-840, 840).map(
                lambda m: timezone(timedelta(minutes=m))
            ),
        ),
        min_size=1,
    )
)
def test_iso_timestamps_map_to_utc_epoch_day(spark, instants):
    iso_strings = [instant.isoformat() for instant in instants]
    epoch_days = evaluate(
        spark, lambda col, _: times.to_epoch_day(times.parse_time(col)), iso_strings
    )
    assert epoch_days == [(instant - EPOCH).days for instant in instants]


def test_elapsed_time_counts_whole_days_and_fractional_seconds(spark):
    timestamps = ["2024-01-01 07:08:00", "2025-09-30", "2025-09-30 23:59:59.25"]

    def measure_until_cutoff(elapsed_fn):
        cutoff = times.cutoff_timestamp("2025-10-01")
        return evaluate(
            spark, lambda col, _: elapsed_fn(times.parse_time(col), cutoff), timestamps
        )

    assert measure_until_cutoff(times.elapsed_days) == [638, 1, 0]
    assert measure_until_cutoff(times.elapsed_seconds)[1:] == [86_400.0, 0.75]


@pytest.mark.parametrize(
    "value",
    ["2025-02-30", "20251001", "2025-10-01 12:00:00", "", None, datetime(2025, 10, 1)],
)
def test_run_date_must_be_a_calendar_date(value):
    with pytest.raises(ValueError, match="run date"):
        times.as_run_date(value)


def test_run_dates_are_trimmed_sorted_and_distinct():
    run_dates = times.format_run_dates([" 2025-10-01 ", date(2025, 9, 1), "2025-10-01"])
    assert run_dates == ["2025-09-01", "2025-10-01"]


def test_valid_amounts_are_preserved_and_invalid_amounts_default_to_zero(spark):
    cases = {
        " 12.50 ": 12.5,
        "-3": -3.0,
        "+1e2": 100.0,
        ".5": 0.5,
        "1e-9": 1e-9,
        "1e30": 1e30,
    }
    invalid = [
        "NaN",
        "inf",
        "1e999",
        "$1",
        "1,5",
        "1 USD",
        "1d",
        "0x1p3",
        "1\n",
        ".",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid, 0.0)
    assert (
        dict(zip(cases, evaluate(spark, numbers.dollar_amount, list(cases)))) == cases
    )
    doubles = [-1.5, math.nan, math.inf, None]
    assert evaluate(spark, numbers.dollar_amount, doubles) == [-1.5, 0.0, 0.0, 0.0]


def test_ratio_is_zero_for_null_input_or_non_positive_denominator(spark):
    pairs = [[3, 2], [3, 0], [3, -1], [None, 2], [3, None]]
    ratios = evaluate(
        spark, lambda pair, _: numbers.ratio_or_zero(pair[0], pair[1]), pairs
    )
    assert ratios == [1.5, 0.0, 0.0, 0.0, 0.0]


def test_doubles_differ_only_beyond_both_tolerances(spark):
    same = [[0.0, 9e-9], [1e6, 1e6 + 9], [math.inf, math.inf], [None, None]]
    different = [
        [0.0, 2e-8],
        [1e6, 1e6 + 11],
        [math.inf, 1e308],
        [None, 0.0],
        [1e308, -1e308],
    ]
    actual = evaluate(
        spark, lambda p, _: numbers.differs(p[0], p[1], 1e-5, 1e-8), same + different
    )
    assert actual == [False] * len(same) + [True] * len(different)
