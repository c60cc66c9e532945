"""Tests that overwriting an output never loses the previous version."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from daybreak.errors import QualityError
from daybreak.storage.outputs import overwrite_table, replacing_partitions
from tests.support import collect_sorted_rows


def test_table_is_overwritten_only_on_success_and_previous_version_is_archived(
    spark, tmp_path
):
    path = str(tmp_path / "the table")
    overwrite_table(spark.range(2), path)
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="lost"):
        overwrite_table(
            spark.range(1).selectExpr("raise_error('lost')::long AS id"), path
        )
    assert collect_sorted_rows(spark.read.parquet(path)) == [(0,), (1,)]

    overwrite_table(spark.read.parquet(path).filter("id = 1"), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1,)]
    (archived_marker,) = tmp_path.glob("_versions/*/the table/_SUCCESS")
    assert collect_sorted_rows(spark.read.parquet(str(archived_marker.parent))) == [
        (0,),
        (1,),
    ]


def test_only_written_partitions_are_replaced_after_validation_passes(spark, tmp_path):
    table_path = str(tmp_path / "table")

    def write_partitions(path, num_days, value):
        df = spark.range(num_days).selectExpr(f"'{value}' AS value", "id AS day")
        df.write.parquet(path, partitionBy="day")

    with replacing_partitions(spark, table_path) as staging_path:
        write_partitions(staging_path, 2, "old")
    with pytest.raises(QualityError), replacing_partitions(
        spark, table_path
    ) as staging_path:
        write_partitions(staging_path, 2, "refused")
        raise QualityError("the new rows are wrong")
    with replacing_partitions(spark, table_path) as staging_path:
        write_partitions(staging_path, 1, "new")
    assert collect_sorted_rows(spark.read.parquet(table_path), "day", "value") == [
        (0, "new"),
        (1, "old"),
    ]
