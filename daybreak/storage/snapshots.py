"""Snapshot stores partitioned by run date. New files are verified before readers can see them.

<root>/run_date=<date>/                  data files and receipt for a date
<root>/_versions/<id>/run_date=<date>/   staged, versioned or superseded files
<root>/_history/run_date=<date>/         journal of the current version (versioned stores only)
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, regexp_extract, when
from pyspark.sql.types import StructType

from daybreak import files
from daybreak.errors import QualityError
from daybreak.functions.rows import no_rows
from daybreak.operators.tasks import is_large, estimate_num_partitions
from daybreak.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, build_schema
from daybreak.storage.journal import Journal, read_json
from daybreak.storage.outputs import (
    new_version_path,
    move_with_backup,
    replacing_partitions,
)

log = logging.getLogger(__name__)

_FORMATS = ("parquet", "csv")
_FOLDER_PREFIX = "run_date="

# Stored inside the partition folder, so that the data and its receipt are replaced together.
_RECEIPT_NAME = "_receipt.json"

# Compacted exports are partitioned by their source folder's date and keep each row's original date.
_EXPORT_METADATA_SCHEMA = build_schema(
    exported_run_date="string", is_compacted="boolean"
)
_FILE_ORIGIN_SCHEMA = build_schema(folder="string", file_name="string")


@dataclass(frozen=True)
class ValidSnapshots:
    """Computed snapshots that passed every quality check, each with ``customers`` rows."""

    rows: DataFrame
    run_dates: Sequence[str]
    customers: int


@dataclass(frozen=True)
class Receipt:
    """Publication metadata for one run date. ``file_rows`` is populated during verification."""

    run_date: str
    rows: int
    location: str
    attempt: int = 1
    id_type: str = "bigint"
    file_rows: dict[str, int] = field(default_factory=dict, compare=False)


@dataclass(frozen=True)
class SnapshotStore:
    """Date-partitioned snapshots in ``parquet`` or ``csv``. Supports one writer per date at a time.

    Any tool can read a partition. Replacing one takes two renames, and it is missing between them.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in _FORMATS:
            raise ValueError(
                f"snapshots are stored as parquet or csv, not {self.file_format!r}"
            )

    @staticmethod
    def existing(
        spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> SnapshotStore:
        """Open the store at ``root``, detecting its type and format from any existing files."""
        is_versioned = files.exists(spark, files.join(root, "_history"))
        store = (VersionedStore if is_versioned else SnapshotStore)(spark, root)
        suffixes = (
            name.rpartition(".")[2]
            for day in store.dates()
            for name in store.sizes(day)
        )
        return replace(
            store, file_format=next((s for s in suffixes if s in _FORMATS), file_format)
        )

    def location(self, run_date: str) -> str:
        """Return the partition path for a date."""
        return _get_partition_path(self.root, run_date)

    def dates(self) -> list[str]:
        """List the dates that have a partition, including incomplete ones."""
        return _list_partition_dates(self.spark, self.root)

    def sizes(self, run_date: str) -> dict[str, int]:
        """Return the size in bytes of each data file for a date, including empty files."""
        return files.get_data_file_sizes(self.spark, self.location(run_date))

    def receipt(self, run_date: str) -> Receipt | None:
        """Return the receipt for a date, or None if the date is incomplete."""
        location = self.location(run_date)
        path = files.join(location, _RECEIPT_NAME)
        metadata = files.exists(self.spark, path) and read_json(self.spark, path)
        return Receipt(**metadata | {"location": location}) if metadata else None

    def receipts(self) -> dict[str, Receipt]:
        """Return the receipts of all completed dates."""
        return {day: receipt for day in self.dates() if (receipt := self.receipt(day))}

    def publish(self, snapshots: ValidSnapshots, attempt: int = 1) -> list[Receipt]:
        """Stage and verify the snapshots before replacing their partitions."""
        return self.release(self.stage(snapshots, attempt))

    def stage(self, snapshots: ValidSnapshots, attempt: int = 1) -> list[Receipt]:
        """Write the snapshots to a hidden staging path and return their unverified receipts."""
        if snapshots.customers == 0:
            raise QualityError("a snapshot without rows is not published")
        id_type = snapshots.rows.schema["customer_id"].dataType.simpleString()
        if (
            self._id_type(set(self.dates()) - set(snapshots.run_dates), id_type)
            != id_type
        ):
            raise QualityError(
                f"the other dates in {self.root} do not have {id_type} ids"
            )
        staging_store = SnapshotStore(
            self.spark, new_version_path(self.root), self.file_format
        )
        num_dates = len(snapshots.run_dates)
        staging_store.write(
            snapshots.rows,
            few_files=num_dates > 1,
            size=snapshots.customers * num_dates,
        )
        return [
            Receipt(
                run_date,
                snapshots.customers,
                staging_store.location(run_date),
                attempt,
                id_type,
            )
            for run_date in snapshots.run_dates
        ]

    def release(self, staged: Sequence[Receipt]) -> list[Receipt]:
        """Verify all staged dates, then make each one visible to readers."""
        receipts = [self._switch_to(receipt) for receipt in self.verify(staged)]
        for receipt in receipts:
            log.info("published %d rows to %s", receipt.rows, receipt.location)
        return receipts

    def verify(self, receipts: Sequence[Receipt]) -> list[Receipt]:
        """Raise if any receipt's partition is missing, empty or has an unexpected row count."""
        df = self._load([receipt.location for receipt in receipts], receipts[0].id_type)
        counts = defaultdict(dict)
        for run_date, file_name, count in (
            df.groupBy(*_FILE_ORIGIN_SCHEMA.names).count().collect()
        ):
            counts[run_date][file_name] = count
        for receipt in receipts:
            actual_count = sum(counts[receipt.run_date].values())
            if actual_count == 0:
                raise QualityError(f"the snapshot at {receipt.location} is empty")
            if actual_count != receipt.rows:
                raise QualityError(
                    f"{receipt.location} has {actual_count} rows, not {receipt.rows}"
                )
        return [
            replace(receipt, file_rows=counts[receipt.run_date]) for receipt in receipts
        ]

    def write(
        self, df: DataFrame, few_files: bool = False, size: int | None = None
    ) -> None:
        """Overwrite the partition of each date in ``df``, without verification or a receipt.

        A failed write leaves the old files in place. By default, every task writes a file per
        date. ``few_files`` adds a shuffle that coalesces small partitions and splits large ones.
        Pass the row count as ``size`` to keep the resulting tasks small.
        """
        if few_files and is_large(self.spark, size):
            df = df.repartitionByRange(
                estimate_num_partitions(self.spark, size), "run_date", "customer_id"
            )
        elif few_files:
            df = df.hint("rebalance", "run_date")
        if self.file_format == "csv":
            # Spark omits partition columns from data files, but each CSV must be self-contained.
            # Add a copy with a trailing space in its name, which the writer trims to "run_date".
            df = df.withColumnRenamed("run_date", "run_date ")
            df = df.withColumn("run_date", col("run_date "))
            df = df.withColumn("customer_id", _require_csv_safe_id(df))
        with replacing_partitions(self.spark, self.root) as folder:
            df.write.save(
                folder,
                format=self.file_format,
                partitionBy="run_date",
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=True,
            )

    def read(self, run_dates: Iterable[str] | None = None) -> DataFrame:
        """Read the given dates, or all by default. Raises FileNotFoundError for a missing date."""
        dates = self.dates() if run_dates is None else sorted(set(run_dates))
        df = self._load(list(map(self.location, dates)), self._id_type(dates))
        return df.select(*SNAPSHOT_COLUMNS)

    def archive(self, strict: bool = True) -> DataFrame:
        """Read all rows with ``folder_date``, the partition date, which may differ from ``run_date``.

        If ``strict`` is false, missing partitions are skipped, CSV headers are not validated, and
        malformed fields become null.
        """
        dates = self.dates()
        df = self._load(list(map(self.location, dates)), self._id_type(dates), strict)
        original_run_date = expr("if(is_compacted, exported_run_date, run_date)")
        folder_date = col("folder").try_cast("date")
        dated_df = df.withColumns(
            {"folder_date": folder_date, "run_date": original_run_date}
        )
        return dated_df.select("folder_date", *SNAPSHOT_COLUMNS)

    def _switch_to(self, verified: Receipt) -> Receipt:
        receipt = replace(verified, location=self.location(verified.run_date))
        path = files.join(verified.location, _RECEIPT_NAME)
        files.write_text(self.spark, path, json.dumps(asdict(receipt)))
        move_with_backup(self.spark, verified.location, self.root)
        return receipt

    def _id_type(self, run_dates: Iterable[str], default: str = "bigint") -> str:
        return next((r.id_type for r in map(self.receipt, run_dates) if r), default)

    def _load(
        self, folders: Sequence[str], id_type: str, strict: bool = True
    ) -> DataFrame:
        """Load the given partitions, including each row's own run date and source folder and file."""
        missing = [folder for folder in folders if not files.exists(self.spark, folder)]
        if missing and strict:
            raise FileNotFoundError(f"no snapshot at {', '.join(missing)}")
        folders = [folder for folder in folders if folder not in missing]
        columns = [*StructType.fromDDL(f"customer_id {id_type}"), *SNAPSHOT_SCHEMA[1:]]
        if not folders:
            return no_rows(
                self.spark,
                StructType([*columns, *_EXPORT_METADATA_SCHEMA, *_FILE_ORIGIN_SCHEMA]),
            )

        folder = regexp_extract(
            "_metadata.file_path", f".*/{_FOLDER_PREFIX}([^/]*)/", 1
        )
        origin_cols = {"folder": folder, "file_name": col("_metadata.file_name")}
        # Disable partition discovery: run_date from both the path and the file would shift columns.
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self.file_format == "parquet":
            df = reader.schema(
                StructType([*columns, *_EXPORT_METADATA_SCHEMA])
            ).parquet(*folders)
            return df.withColumns({**origin_cols, "run_date": folder})
        df = reader.csv(
            folders,
            StructType(columns),
            header=True,
            escape='"',
            enforceSchema=not strict,
            mode="FAILFAST" if strict else "PERMISSIVE",
        )
        return df.withColumns(
            origin_cols
            | {c.name: lit(None).cast(c.dataType) for c in _EXPORT_METADATA_SCHEMA}
        )


class VersionedStore(SnapshotStore):
    """A snapshot store for object storage that never moves or renames files.

    Each date has a journal whose latest entry lists its published versions, the current one last.
    A publish or rollback appends one entry, so readers always see exactly one complete version.
    """

    def location(self, run_date: str) -> str:
        receipt = self.receipt(run_date)
        return receipt.location if receipt else super().location(run_date)

    def dates(self) -> list[str]:
        journal_dates = _list_partition_dates(
            self.spark, files.join(self.root, "_history")
        )
        return sorted({*super().dates(), *filter(self.versions, journal_dates)})

    def receipt(self, run_date: str) -> Receipt | None:
        return next(reversed(self.versions(run_date)), None)

    def versions(self, run_date: str) -> list[Receipt]:
        """Return a date's version receipts, oldest first, starting with any unversioned snapshot."""
        entry = self._journal(run_date).latest()
        if entry is None:
            unversioned = SnapshotStore(self.spark, self.root).receipt(run_date)
            return [unversioned] if unversioned else []
        receipts = (Receipt(**metadata) for metadata in entry["versions"])
        return [
            replace(r, location=files.join(self.root, r.location)) for r in receipts
        ]

    def roll_back(self, run_date: str) -> Receipt:
        """Roll back to the previous version, provided it still passes verification."""
        previous_versions = self.versions(run_date)[:-1]
        if not previous_versions:
            raise FileNotFoundError(f"{self.root} has no earlier version of {run_date}")
        self.verify(previous_versions[-1:])
        self._record(previous_versions)
        return previous_versions[-1]

    def _switch_to(self, verified: Receipt) -> Receipt:
        self._record([*self.versions(verified.run_date), verified])
        return verified

    def _record(self, versions: Sequence[Receipt]) -> None:
        prefix = files.join(self.root, "")
        serialized = [
            asdict(replace(r, location=r.location.removeprefix(prefix)))
            for r in versions
        ]
        self._journal(versions[-1].run_date).append({"versions": serialized})

    def _journal(self, run_date: str) -> Journal:
        return Journal(
            self.spark, _get_partition_path(files.join(self.root, "_history"), run_date)
        )


def _get_partition_path(root: str, run_date: str) -> str:
    return files.join(root, f"{_FOLDER_PREFIX}{run_date}")


def _list_partition_dates(spark: SparkSession, root: str) -> list[str]:
    names = files.list_names(spark, root)
    return [
        name.removeprefix(_FOLDER_PREFIX)
        for name in names
        if name.startswith(_FOLDER_PREFIX)
    ]


def _require_csv_safe_id(df: DataFrame) -> Column:
    """Return a ``customer_id`` expression that fails on strings that cannot round-trip via CSV."""
    customer_id = col("customer_id")
    if dict(df.dtypes)["customer_id"] != "string":
        return customer_id
    error = raise_error("an id is empty, ends in a space or breaks a line; use Parquet")
    return when(customer_id.rlike(r"[\r\n]|(\A|[\x00-\x20])\z"), error).otherwise(
        customer_id
    )
