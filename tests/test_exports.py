"""Tests for reading and validating CSV exports, using synthetic corrupted files."""

import pytest

from daybreak.errors import QualityError
from daybreak.plans import audits, exports
from daybreak.schema import EXPORT_FILES, EXPORT_RECEIPTS, SNAPSHOT_COLUMNS
from tests.shops import write_tables
from tests.support import collect_sorted_rows

HEADER = ",".join(SNAPSHOT_COLUMNS)
JULY = "run_date=2023-07-01"
AUGUST = "run_date=2023-08-01"


def make_csv_line(customer_id, run_date="2023-07-01", last="1.5"):
    return ",".join([customer_id, run_date, *["1"] * 16, last])


BUCKET = {
    f"{JULY}/a.csv": f"\r\n{HEADER}\r\n{make_csv_line('1')}\r\n\r\n{make_csv_line('1')}\r\n{make_csv_line('', last='')}",
    f"{JULY}/b.csv": f"{HEADER}\n{make_csv_line('2', last='1e999')}\n{make_csv_line('9' * 19)}\n3,2023-07",
    f"{JULY}/c.csv": f"{HEADER.upper()}\n{make_csv_line('4')}\n",
    f"{JULY}/d.csv": "\n",
    f"{AUGUST}/a.csv": f"{HEADER}\n{make_csv_line('+5', 'mislabelled')}\n",
    f"tmp/{AUGUST}/a.csv": "",
}


def write_bucket_tables(folder, *receipts):
    tables = {
        EXPORT_FILES: [
            {"object_key": key, "body": body} for key, body in BUCKET.items()
        ],
        EXPORT_RECEIPTS: [
            {"receipt_id": receipt_id, "object_key": key, "claimed_rows": row_count}
            for receipt_id, (key, row_count) in enumerate(receipts)
        ],
    }
    return write_tables(folder, tables)


def test_reads_one_run_date_and_quarantines_rejected_rows_with_reasons(spark, tmp_path):
    valid_df = exports.read_snapshot_csv(
        spark, write_bucket_tables(tmp_path), "2023-07-01", str(tmp_path)
    )
    assert collect_sorted_rows(valid_df, "customer_id", "orders_avg_usd_30d") == [
        (1, 1.5),
        (1, 1.5),
        (None, None),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))
    assert collect_sorted_rows(rejected_df, "object_key", "line_no", "reason") == [
        (f"{JULY}/b.csv", 2, "bad_value"),
        (f"{JULY}/b.csv", 3, "bad_value"),
        (f"{JULY}/b.csv", 4, "wrong_field_count"),
        (f"{JULY}/c.csv", 1, "wrong_header"),
        (f"{JULY}/d.csv", 1, "empty_file"),
    ]


def test_compaction_is_idempotent_and_writes_one_file_per_date(spark, tmp_path):
    source = write_bucket_tables(tmp_path)
    output = tmp_path / "compacted"
    for _ in range(2):
        assert collect_sorted_rows(
            exports.compact_exports(spark, source, str(output))
        ) == [
            ("2023-07-01", 2, 2, 3, 1, 2, 2.0),
            ("2023-08-01", 1, 0, 0, 0, 1, 1.0),
        ]
        assert sorted(path.parent.name for path in output.glob("*/*.parquet")) == [
            JULY,
            AUGUST,
        ]
    archived_files = (output / "_versions").rglob("*.parquet")
    assert sorted(path.parent.name for path in archived_files) == [JULY, AUGUST]
    august_df = spark.read.parquet(str(output / AUGUST))
    assert collect_sorted_rows(august_df, "customer_id", "exported_run_date") == [
        (5, "mislabelled")
    ]
    audit_df = audits.feature_consistency_audit(spark, f"published:{output}")
    assert collect_sorted_rows(
        audit_df.filter("rule_name = 'date_label'"), "violations"
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    "receipt, error, status",
    [
        (("gone.csv", 1), FileNotFoundError, "not_found"),
        ((f"tmp/{AUGUST}/a.csv", 1), QualityError, "empty_object"),
        ((f"{JULY}/a.csv", 2), QualityError, "count_mismatch"),
        (("gone.csv", 0), QualityError, "no_rows"),
    ],
)
def test_strict_verification_distinguishes_failure_types(
    spark, tmp_path, receipt, error, status
):
    with pytest.raises(error, match=f"uploads failed: {status} "):
        exports.verify_saved_snapshots(
            spark, write_bucket_tables(tmp_path, receipt), strict=True
        )


def test_strict_verification_accepts_valid_receipt(spark, tmp_path):
    source = write_bucket_tables(tmp_path, (f"{JULY}/a.csv", 3))
    report_df = exports.verify_saved_snapshots(spark, source, strict=True)
    assert collect_sorted_rows(report_df, "status") == [("ok",)]


def test_all_checks_detect_zero_byte_file_on_disk(spark, tmp_path):
    folder = tmp_path / "the bucket" / JULY
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(valid_csv := f"{HEADER}\n{make_csv_line('1')}\n")
    (folder / "b é+%20.csv").touch()
    source = f"published:{folder.parent}"
    empty_file_key = f"{JULY}/b é+%20.csv"
    assert collect_sorted_rows(exports.list_snapshots(spark, source)) == [
        ("2023-07-01", 2, len(valid_csv), 1)
    ]
    headers_df = exports.check_export_columns(spark, source)
    assert collect_sorted_rows(headers_df, "object_key", "status") == [
        (f"{JULY}/a.csv", "ok"),
        (empty_file_key, "empty"),
    ]
    assert collect_sorted_rows(exports.compact_exports(spark, source)) == [
        ("2023-07-01", 1, 1, 0, 0, 1, 1.0)
    ]
    assert exports.read_snapshot_csv(spark, source, output=str(tmp_path)).count() == 1
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))
    assert collect_sorted_rows(rejected_df, "object_key", "reason") == [
        (empty_file_key, "empty_file")
    ]
