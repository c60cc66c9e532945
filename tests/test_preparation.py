"""Tests for ingesting, cleaning, preparing and profiling the raw tables."""

import json

import pyarrow.parquet as pq
import pytest

from daybreak.errors import QualityError, SourceError
from daybreak.operators.cleaning import clean
from daybreak.plans import preparation, profiling
from daybreak.schema import CUSTOMERS, EVENTS, ORDERS, SHOP_TABLES
from daybreak.sources import read_table, read_tables
from tests.shops import WORKED_EXAMPLE, write_tables
from tests.support import assert_same_table, get_file_mtimes, collect_sorted_rows


@pytest.mark.parametrize("table", SHOP_TABLES, ids=repr)
def test_clean_is_idempotent(spark, messy, table):
    cleaned_df = clean(read_table(spark, messy, table), table)
    assert_same_table(clean(cleaned_df, table).toArrow(), cleaned_df.toArrow())


def test_load_preserves_values_and_overwrites_previous_load(
    spark, messy, worked, tmp_path
):
    preparation.load_source_tables(spark, worked, str(tmp_path))
    preparation.load_source_tables(spark, messy, str(tmp_path))
    for table, loaded_df in read_tables(spark, str(tmp_path)).items():
        assert_same_table(
            loaded_df.toArrow(), pq.read_table(f"{messy}/{table.name}.parquet")
        )


def test_load_writes_nothing_if_any_selected_table_is_missing(spark, tmp_path):
    source = write_tables(tmp_path / "source", {CUSTOMERS: WORKED_EXAMPLE[CUSTOMERS]})
    landing_dir = tmp_path / "landing"
    with pytest.raises(SourceError, match="shop_sessions"):
        preparation.load_source_tables(spark, source, str(landing_dir))
    with pytest.raises(SourceError, match="shop_returns"):
        preparation.load_source_tables(
            spark, source, str(landing_dir), ["shop_returns"]
        )
    assert not landing_dir.exists()

    report_df = preparation.load_source_tables(
        spark, source, str(landing_dir), ["shop_customers"]
    )
    assert collect_sorted_rows(report_df, "table_name", "row_count") == [
        ("shop_customers", 6)
    ]


def test_prepare_sources_rejects_source_as_output_path(spark, tmp_path):
    source = write_tables(tmp_path, WORKED_EXAMPLE)
    mtimes_before = get_file_mtimes(source)
    with pytest.raises(ValueError, match="source folder"):
        preparation.prepare_sources(spark, source, output=f"file://{source}/")
    assert get_file_mtimes(source) == mtimes_before


def test_prepared_and_rejected_rows_reconcile_with_raw_rows(spark, messy, tmp_path):
    output_dirs = [str(tmp_path / "prepared"), str(tmp_path / "rejected")]
    preparation.prepare_sources(spark, messy, output=output_dirs[0])
    preparation.rejected_source_rows(spark, messy, output=output_dirs[1])
    raw, prepared, rejected = (
        read_tables(spark, path) for path in (messy, *output_dirs)
    )

    for table in SHOP_TABLES:
        dropped_df = raw[table].join(prepared[table], "seq", "left_anti")
        assert_same_table(
            rejected[table].drop("reason").toArrow(), dropped_df.toArrow()
        )
    assert "customer_id" in prepared[EVENTS].columns
    assert ("total_usd", "double") in prepared[ORDERS].dtypes
    assert ("signup_date", "timestamp") in prepared[CUSTOMERS].dtypes
    with pytest.raises(ValueError, match="already attributed"):
        preparation.attribute_events(spark, output_dirs[0])


def test_strict_leakage_check_reports_only_leaking_columns(spark, worked):
    with pytest.raises(QualityError, match="event_time.*order_time.*start_time"):
        preparation.check_no_leakage(spark, worked, "2025-10-01", strict=True)
    report_df = preparation.check_no_leakage(spark, worked, "2025-10-02", strict=True)
    assert collect_sorted_rows(report_df, "passed") == [(True,)] * 6


def test_missing_funnel_stage_nulls_its_counts_and_adjacent_conversions(spark, worked):
    assert collect_sorted_rows(profiling.funnel_totals(spark, worked)) == [
        (1, "page_view", 9, 6, None),
        (2, "add_to_cart", 3, 3, 1 / 3),
        (3, "checkout", None, None, None),
        (4, "purchase", 5, 3, None),
    ]


def test_preview_returns_first_rows_by_seq_with_all_columns(spark, messy):
    preview = collect_sorted_rows(profiling.table_preview(spark, messy))
    for table in SHOP_TABLES:
        head = (
            pq.read_table(f"{messy}/{table.name}.parquet")
            .sort_by("seq")
            .to_pylist()[:3]
        )
        expected = [
            (n, r["seq"], r[table.key], list(r)) for n, r in enumerate(head, start=1)
        ]
        actual = [
            (*row[1:4], list(json.loads(row[4])))
            for row in preview
            if row[0] == table.name
        ]
        assert actual == expected


def test_overview_profiles_every_column(spark, messy):
    expected = []
    for table in SHOP_TABLES:
        columns = pq.read_table(f"{messy}/{table.name}.parquet").to_pydict()
        for position, (name, values) in enumerate(columns.items(), start=1):
            byte_sizes = [
                len(value.encode()) for value in values if isinstance(value, str)
            ]
            metadata = (
                table.name,
                position,
                name,
                table.schema[name].dataType.simpleString(),
            )
            size_stats = (
                (sum(byte_sizes), max(byte_sizes)) if byte_sizes else (None, None)
            )
            counts = (len(values), values.count(None))
            expected.append((*metadata, name in table.required, *counts, *size_stats))
    assert collect_sorted_rows(profiling.table_overview(spark, messy)) == sorted(
        expected
    )
