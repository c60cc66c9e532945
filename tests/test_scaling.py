"""Tests for skew handling, shuffle avoidance, column pruning and predicate pushdown."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id, zeroifnull

from daybreak.functions.times import day_number
from daybreak.operators import attrition
from daybreak.operators.cleaning import prepare
from daybreak.operators.joins import filter_by_keys, find_hot_keys, salted_join
from daybreak.operators.running import with_running_totals
from daybreak.plans.exports import read_snapshot_csv
from daybreak.plans.features import plan_snapshots
from daybreak.plans.preparation import clean_events, prepare_sources
from daybreak.schema import EVENTS, ORDERS
from daybreak.scratch import stored
from daybreak.sources import read_tables
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark) -> Iterator[None]:
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are 0 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, facts, how):
    dim_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    unsalted_df = facts.join(dim_df, "key", how)
    salted_df = salted_join(
        facts, dim_df, ["key"], "id", how, find_hot_keys(facts, ["key"], 100)
    )
    assert_same_table(salted_df.toArrow(), unsalted_df.toArrow())
    assert (
        largest_partition_fraction(salted_df) < 0.2
        and largest_partition_fraction(unsalted_df) > 1 / 3
    )


def test_salted_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, facts, ["key"], "id", "full")


@pytest.mark.parametrize("spread_by", [None, "id"])
@pytest.mark.parametrize("key_count", [0, 10, 300])
def test_filter_by_keys_below_and_above_broadcast_limit(
    spark, facts, key_count, spread_by
):
    keys_df = spark.range(key_count).selectExpr("id * 2 - 4 AS key")
    filtered_df = filter_by_keys(facts, keys_df, spread_by, broadcast_limit=200)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        facts.join(keys_df, "key", "left_semi"), *facts.columns
    )
    assert ("SortMergeJoin" in get_physical_plan(filtered_df)) == (key_count > 200)


def test_running_totals_match_window_function_and_reduce_skew(facts):
    df = facts.selectExpr(
        "nvl(key, 0) AS key", "id", "nullif(id % 7, 0) AS a", "id % 9973 AS b"
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = df.withColumns(
        {
            "running_a": zeroifnull(F.sum("a").over(window)),
            "running_b": F.max("b").over(window),
        }
    )
    actual_df = with_running_totals(df, ["key"], [desc("id")], sums=["a"], maxima=["b"])
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())
    assert largest_partition_fraction(actual_df.where("running_a >= 0")) < 0.5
    assert largest_partition_fraction(expected_df.where("running_a >= 0")) > 2 / 3


def test_partial_deduplication_runs_before_shuffle(spark, messy):
    map_side_plan = get_physical_plan(clean_events(spark, messy)).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", map_side_plan)


@pytest.mark.parametrize(
    "run_dates", [["2025-10-01"], ["2025-09-01", "2025-09-08", "2025-10-01"]]
)
def test_snapshot_shuffles_by_event_id_once_and_avoids_python_udfs(
    spark, messy, run_dates
):
    plan = get_physical_plan(plan_snapshots(read_tables(spark, messy), run_dates))
    assert plan.count("hashpartitioning(event_id") == 1
    assert len(re.findall(r"WindowGroupLimit \[event_id.* Partial", plan)) == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    unused_columns = set(EVENTS.schema.names) - {"seq", *EVENTS.required}
    assert not any(f"{name}#" in plan for name in unused_columns)


def test_assume_unique_enables_cutoff_predicate_pushdown(spark, messy):
    prepared = prepare(
        read_tables(spark, messy, [ORDERS]), "2025-10-01", assume_unique=True
    )
    plan = get_physical_plan(prepared[ORDERS])
    assert "LessThan(order_time" in plan and "Exchange" not in plan


def test_old_events_are_reduced_to_two_rows_per_session_before_join(spark, sample):
    raw = read_tables(spark, sample)
    events_df = prepare(raw, "2025-10-01", detail_from=day_number("2025-09-01"))[EVENTS]
    old_events_df = events_df.where("event_time < TIMESTAMP '2025-09-01 00:00:00Z'")
    assert (
        old_events_df.groupBy("session_id").count().agg(F.max("count")).first()[0] == 2
    )
    # Hot key detection for the session join scans only recent events.
    assert "GreaterThanOrEqual(event_time" in get_physical_plan(events_df)


def test_reports_do_not_recompute_cleaning_or_parsing(spark, messy):
    assert not re.search(
        "Window|Join", get_physical_plan(prepare_sources(spark, messy))
    )
    assert not re.search(
        "Exchange|Generate", get_physical_plan(read_snapshot_csv(spark, messy))
    )


def test_wide_columns_are_shuffled_only_for_rejected_rows(spark, messy):
    raw = read_tables(spark, messy)
    rejections_df = attrition.get_rejections(raw, "2025-10-01")[EVENTS]
    assert "referrer" not in get_physical_plan(rejections_df)
    plan = get_physical_plan(
        attrition.get_rejected_rows(raw[EVENTS], stored(rejections_df))
    )
    assert re.search(
        r"Exchange hashpartitioning\(seq.*\n.*BroadcastHashJoin .* LeftSemi", plan
    )
