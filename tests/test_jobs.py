"""Tests for behaviour shared by all jobs: the CLI, scratch space and empty input."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybreak import cli
from daybreak.plans.features import feature_snapshot
from daybreak.scratch import new_scratch_path
from tests.support import collect_sorted_rows

# These reports emit a fixed number of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_key_cardinality": 8,
    "arrival_delays": 18,
    "check_no_leakage": 6,
    "feature_correlations": 136,
    "feature_predictive_power": 34,
    "feature_summary": 18,
    "funnel_totals": 4,
    "late_data_impact": 17,
    "load_source_tables": 4,
    "orphan_counts": 3,
    "prepare_sources": 4,
    "profile_sources": 14,
    "purchase_model_backtest": 7,
    "reconcile_feature_builds": 17,
    "table_overview": 28,
    "time_bounds": 4,
}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_options_are_passed_to_job(spark, run, worked, tmp_path, monkeypatch):
    monkeypatch.setenv("SHOP_SOURCE", worked)
    options = (
        "--run-date",
        "2025-09-25",
        "--window-days",
        1,
        400,
        "--save",
        tmp_path / "result",
    )
    assert run("custom_window_features", "--source-env", "SHOP_SOURCE", *options) == 0
    saved_df = spark.read.parquet(str(tmp_path / "result")).filter("orders_cnt > 0")
    assert collect_sorted_rows(saved_df, "customer_id", "window_days") == [
        (1, 1),
        (1, 400),
        (2, 400),
    ]


def make_string_id(numeric_id):
    """Build a synthetic ID that needs CSV quoting. Each even/odd pair differs only in case."""
    return numeric_id and f'{("id", "ID")[numeric_id % 2]},"{numeric_id // 2}'


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared"}
    )
    first_path, second_path = (
        new_scratch_path(cluster_session, "trial") for _ in range(2)
    )
    assert first_path.startswith("hdfs://cluster/shared/") and first_path != second_path
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", {}), "trial")
