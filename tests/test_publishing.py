"""Tests for snapshot publishing: written output, overwrites on rerun and failure handling."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from daybreak import files
from daybreak.errors import QualityError
from daybreak.operators import windows
from daybreak.plans import audits
from daybreak.plans.features import plan_snapshots
from daybreak.schema import SNAPSHOT_COLUMNS
from daybreak.storage.snapshots import (
    Receipt,
    SnapshotStore,
    ValidSnapshots,
    VersionedStore,
)
from tests.shops import (
    WORKED_EXAMPLE,
    make_snapshot_df,
    make_snapshot_row,
    write_tables,
)
from tests.support import get_file_mtimes, collect_sorted_rows

SEPTEMBER, OCTOBER = "2025-09-01", "2025-10-01"


@pytest.fixture(params=["csv", "parquet"])
def store(request, spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"), request.param)


def make_valid_snapshot(spark, run_date, *customer_ids):
    float_edge_cases = {"orders_sum_usd_30d": 0.1 + 0.2, "orders_avg_usd_30d": -1e-300}
    rows = (
        make_snapshot_row(customer_id, run_date, **float_edge_cases)
        for customer_id in customer_ids
    )
    return ValidSnapshots(make_snapshot_df(spark, *rows), [run_date], len(customer_ids))


def test_snapshot_and_receipt_round_trip(spark, store):
    snapshot = make_valid_snapshot(spark, OCTOBER, -1, 2**63 - 1)
    (receipt,) = store.publish(snapshot)
    assert receipt == Receipt(OCTOBER, 2, f"{store.root}/run_date={OCTOBER}")
    assert store.receipts() == {OCTOBER: receipt}
    assert store.read().dtypes == snapshot.rows.dtypes
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(snapshot.rows)


def test_rerun_overwrites_only_its_own_partition(spark, store):
    store.publish(make_valid_snapshot(spark, SEPTEMBER, 1))
    store.publish(make_valid_snapshot(spark, OCTOBER, 1, 2))
    september_mtimes = get_file_mtimes(store.location(SEPTEMBER))
    store.publish(make_valid_snapshot(spark, OCTOBER, 3))
    assert collect_sorted_rows(store.read(), "run_date", "customer_id") == [
        (SEPTEMBER, 1),
        (OCTOBER, 3),
    ]
    assert store.receipts()[OCTOBER].rows == 1
    assert get_file_mtimes(store.location(SEPTEMBER)) == september_mtimes


def test_failed_write_preserves_previous_version(spark, store):
    snapshot = make_valid_snapshot(spark, OCTOBER, 1)
    store.publish(snapshot)
    mtimes_before = get_file_mtimes(store.root)
    failing_expr = raise_error("lost").cast("long")
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="lost"):
        store.write(
            snapshot.rows.repartition(2).withColumn("customer_id", failing_expr)
        )
    assert get_file_mtimes(store.root) == mtimes_before


def test_verify_distinguishes_count_mismatch_missing_and_empty_partitions(
    spark, store, tmp_path
):
    (receipt,) = store.publish(make_valid_snapshot(spark, OCTOBER, 1))
    with pytest.raises(QualityError, match="has 1 rows, not 2"):
        store.verify([replace(receipt, rows=2)])
    unpublished_receipt = Receipt(SEPTEMBER, 1, store.location(SEPTEMBER))
    with pytest.raises(FileNotFoundError, match=SEPTEMBER):
        store.verify([unpublished_receipt])
    (tmp_path / "store" / f"run_date={SEPTEMBER}").mkdir()
    with pytest.raises(QualityError, match="is empty"):
        store.verify([unpublished_receipt])


def test_store_can_be_audited_in_place(spark, store, worked):
    store.publish(make_valid_snapshot(spark, SEPTEMBER, 1, 2, 3, 5))
    store.publish(make_valid_snapshot(spark, OCTOBER, 1, 2, 3))
    source = f"published:{store.root}"
    failures_df = audits.validate_snapshots(spark, source, shop=worked).filter(
        "NOT passed"
    )
    assert collect_sorted_rows(failures_df) == [
        (date(2025, 10, 1), "row_count", 1, False)
    ]
    assert collect_sorted_rows(
        audits.customer_set_diff(spark, source), "customer_id"
    ) == [(5,)]
    assert (
        collect_sorted_rows(audits.snapshot_value_diff(spark, source, rerun=source))
        == []
    )


def test_read_rejects_csv_with_wrong_column_order(spark, tmp_path):
    (tmp_path / f"run_date={OCTOBER}").mkdir()
    lines = [",".join(reversed(SNAPSHOT_COLUMNS)), ",".join(["1"] * 19)]
    (tmp_path / f"run_date={OCTOBER}" / "features.csv").write_text("\n".join(lines))
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        SnapshotStore(spark, str(tmp_path), "csv").read().collect()


@pytest.mark.parametrize("kind", [SnapshotStore, VersionedStore])
def test_failed_verification_preserves_published_snapshot(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path))
    store.publish(make_valid_snapshot(spark, OCTOBER, 1))
    with pytest.raises(QualityError, match="has 2 rows, not 3"):
        store.publish(replace(make_valid_snapshot(spark, OCTOBER, 2, 3), customers=3))
    assert collect_sorted_rows(
        SnapshotStore.existing(spark, store.root).read(), "customer_id"
    ) == [(1,)]


def test_strict_audit_is_read_only_and_distinguishes_empty_from_missing(
    spark, store, tmp_path
):
    store.publish(make_valid_snapshot(spark, SEPTEMBER, 1, 1))
    store.publish(make_valid_snapshot(spark, OCTOBER, 1))
    part_files = list(Path(store.location(OCTOBER)).glob("part-*"))
    for path in part_files:
        path.write_bytes(b"")
    mtimes_before = get_file_mtimes(store.root)
    with pytest.raises(
        QualityError, match=f"empty_object .*{OCTOBER}.* invalid .*{SEPTEMBER}"
    ):
        audits.audit_snapshot_store(spark, store.root, strict=True)
    assert get_file_mtimes(store.root) == mtimes_before
    for path in part_files:
        path.unlink()
    with pytest.raises(FileNotFoundError, match="not_found"):
        audits.audit_snapshot_store(spark, store.root, strict=True)
