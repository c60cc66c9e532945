"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from daybreak.operators import sketches
from daybreak.plans import audits, features, profiling
from daybreak.schema import CUSTOMERS, SHOP_TABLES
from daybreak.specs import expand_query_references
from tests.support import collect_sorted_rows, run_sql, get_sample_folder


@pytest.fixture(params=["messy", "large"])
def source(request, messy):
    return messy if request.param == "messy" else get_sample_folder("sf0.1")


def run_exact_query(sql, source):
    return [
        tuple(row.values())
        for row in run_sql(expand_query_references(sql), source).to_pylist()
    ]


def is_close(estimate, exact, abs_tol, rel_tol):
    return (estimate == 0) == (exact == 0) and abs(estimate - exact) <= max(
        abs_tol, rel_tol * exact
    )


def test_key_cardinality_is_within_five_percent(spark, source):
    estimates = collect_sorted_rows(profiling.approx_key_cardinality(spark, source))
    assert len(estimates) == 8
    for table, column, non_null_count, estimate in estimates:
        [expected] = run_exact_query(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}", source
        )
        assert non_null_count == expected[0] and is_close(
            estimate, expected[1], 2, 0.05
        )


def test_cardinality_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    ids = spark.range(200_000, numPartitions=1).toDF("customer_id")
    baseline, with_duplicates = (
        collect_sorted_rows(sketches.key_cardinality(df, CUSTOMERS), "approx_distinct")
        for df in (ids, ids.union(ids).repartition(13))
    )
    assert baseline == with_duplicates


def test_product_estimates_are_close_for_every_customer(spark, source):
    expected = run_exact_query(
        """
        SELECT customer_id,
               count(DISTINCT product_id) FILTER (event_time >= DATE '2025-10-01' - 30),
               count(DISTINCT product_id) FILTER (event_time >= DATE '2025-10-01' - 365),
               count(DISTINCT product_id)
        FROM ${clean_customers} LEFT JOIN ${attribute_events} USING (customer_id)
        GROUP BY ALL ORDER BY ALL
        """,
        source,
    )
    estimates = collect_sorted_rows(features.approx_unique_products(spark, source))
    assert [row[0] for row in estimates] == [row[0] for row in expected]
    for estimated_row, expected_row in zip(estimates, expected):
        assert all(
            is_close(a, b, 1, 0.05) for a, b in zip(estimated_row[1:], expected_row[1:])
        )


def test_active_customer_estimates_are_close_on_every_date(spark, source):
    expected = run_exact_query(
        """
        SELECT (start_time::DATE + age)::VARCHAR, count(*),
               count(DISTINCT customer_id) FILTER (age <= 7), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(range(1, 31))::INTEGER AS age FROM ${clean_sessions})
        WHERE customer_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """,
        source,
    )
    estimates = collect_sorted_rows(profiling.approx_active_customers(spark, source))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    for estimated_row, expected_row in zip(estimates, expected):
        assert all(
            is_close(a, b, 3, 0.05) for a, b in zip(estimated_row[2:], expected_row[2:])
        )


def test_quantiles_are_observed_values_within_rank_error(spark, source):
    sql = "SELECT folder_date, feature, list(x ORDER BY x) FROM ${archive_values} GROUP BY ALL"
    feature_values = {
        row[:2]: [x for x in row[2] if x is not None]
        for row in run_exact_query(sql, source)
    }
    estimates = collect_sorted_rows(audits.approx_feature_quantiles(spark, source))
    assert len(estimates) == 5 * len(feature_values)
    for folder_date, feature, percentile, count, estimate in estimates:
        values = feature_values[folder_date, feature]
        assert count == len(values) and estimate in (values or [None])
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * count - 1


def test_frequent_keys_match_exact_counts_at_one_percent_threshold(spark, source):
    expected = [
        (table.name, column, *row)
        for table in SHOP_TABLES
        for column in table.ids[1:]
        for row in run_exact_query(
            f"""
            SELECT {column}, sum(count(*)) OVER () AS filled, count(*) AS held
            FROM {table.name} WHERE {column} IS NOT NULL
            GROUP BY {column} QUALIFY held * 100 >= filled
            """,
            source,
        )
    ]
    assert collect_sorted_rows(profiling.approx_frequent_keys(spark, source)) == sorted(
        expected
    )
