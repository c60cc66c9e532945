"""Overwrite outputs while retaining their previous versions.

New files are written to a staging path and then renamed into place, so a failed write leaves the
previous output readable. Replaced files are kept under ``_versions/``, which readers ignore. The
first write goes directly to the target path and needs no rename, which suits object storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybreak import files


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Overwrite the entire Parquet table at ``path`` with ``df``."""
    spark = df.sparkSession
    if not files.exists(spark, path):
        df.write.parquet(path, partitionBy=partition_by)
        return
    folder, _, name = files.qualify_path(spark, path).rpartition("/")
    staging_path = files.join(new_version_path(folder), name)
    df.write.parquet(staging_path, partitionBy=partition_by)
    move_with_backup(spark, staging_path, folder)


@contextmanager
def replacing_partitions(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a path to write partitions to. On success, they replace the same ones in ``table``."""
    if not files.exists(spark, table):
        yield table
        return
    staging_path = new_version_path(table)
    yield staging_path
    for name in files.list_names(spark, staging_path):
        if not name.startswith(("_", ".")):
            move_with_backup(spark, files.join(staging_path, name), table)


def move_with_backup(spark: SparkSession, path: str, folder: str) -> None:
    """Move ``path`` into ``folder``, backing up any existing entry with the same name."""
    name = path.rpartition("/")[2]
    target = files.join(folder, name)
    if files.exists(spark, target):
        files.move(spark, target, files.join(new_version_path(folder), name))
    files.move(spark, path, target)


def new_version_path(folder: str) -> str:
    """Return a unique path under ``folder`` that is hidden from its readers."""
    return files.join(folder, "_versions", uuid.uuid4().hex)
