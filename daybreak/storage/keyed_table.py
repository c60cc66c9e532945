"""A Parquet table with one row per key, where merge cost scales with the rows affected.

Rewriting the full events table for each load or micro-batch would dominate the run time. Instead,
a merge reads only the partitions containing its keys and writes only the added and replaced rows
to a new folder. It commits by writing a manifest of the active folders, so an interrupted merge
leaves the table unchanged.

    <root>/manifests/<n>.json
    <root>/<folder>/part=1_<ranges>/     added rows, partitioned by id or day range
    <root>/<folder>/part=-1_<ranges>/    tombstones for replaced and deleted rows
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    first,
    lit,
    max_by,
    percentile_approx,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from daybreak import files
from daybreak.functions.rows import no_rows, explode_structs, make_struct, union_all
from daybreak.operators.joins import (
    flag_keys,
    filter_by_keys,
    near_keys,
    near_shared_keys,
)
from daybreak.operators.tasks import estimate_num_partitions
from daybreak.schema import build_schema
from daybreak.scratch import cached
from daybreak.storage.journal import Journal

log = logging.getLogger(__name__)

ADDED, REMOVED = 1, -1

ROWS_PER_RANGE = 1_000_000
_MIN_RANGE_BITS = 3

# Bucket numbers wrap around to cap the partition count when ids are sparse.
_NUM_RANGE_BUCKETS = 4_093
_MAX_RETAINED_LABELS = 100

# Up to this many composite keys are broadcast in full, rather than by their first column only.
_MAX_WHOLE_KEYS = 100_000

# A bitmap of this many keys has about 1 in 400 false positives. Larger sets are matched by id first.
_MAX_UNMATCHED_KEYS = 1_000_000

# Takes a key's stored values (null for a new key) and its incoming values as structs.
# Returns the struct to store, or null to store no row for the key.
Resolver = Callable[[Column, Column], Column]

# Aggregates a key's incoming values into one struct. It must ignore null structs, and a null
# result leaves the key unchanged.
Combiner = Callable[[Column], Column]


class _Folder(NamedTuple):
    """A manifest entry. Values in one range differ only in the lowest ``widths[column]`` bits."""

    name: str
    label: str
    widths: dict[str, int]
    parts: list[str]


class KeyedTable:
    """A persisted table with a unique, non-null ``key``. Concurrent writers are not supported.

    Args:
        ranged: integer columns used for range partitioning. They should increase together, such
            as ids and days. Range widths are computed per folder from the rows written to it.
        max_folders: the number of active folders above which a merge first runs compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        ranged: Sequence[str] = (),
        max_folders: int = 24,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = list(key)
        self.values = [name for name in schema.names if name not in key]
        self._ranged = list(ranged)
        self._max_folders = max_folders
        self._manifests = Journal(spark, files.join(root, "manifests"))
        # Every row carries the version that added it, and its tombstone keeps that same version.
        self._file_schema = StructType([*schema, *build_schema(_version="long")])

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._manifests.latest() is not None

    def read(self, **periods: range) -> DataFrame:
        """Return the current rows, optionally filtering the range columns by ``periods``."""
        return self._net(self._live(), periods=periods).drop("_version")

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, which must be distinct but may be any columns."""
        return self._net(self._live(), keys=keys).drop("_version")

    def near(self, keys: DataFrame) -> DataFrame:
        """Like ``find``, but cheaper. Accepts duplicate keys and may return false positives."""
        return self._net(self._live(), keys=keys, exact=False).drop("_version")

    def has(self, label: str) -> bool:
        """Return whether any of the last 100 labelled merges used this label."""
        return label in self._manifest()["labels"]

    def changes(self, label: str) -> DataFrame:
        """Return the latest merge's changelog: ``weight`` is 1 for added rows, -1 for removed."""
        folders = [folder for folder in self._live() if folder.label == label]
        if not folders:
            raise LookupError(f"{self.root} no longer holds the changes of {label!r}")
        return self._weighted(lambda weight: self._scan(folders, weight, {})).drop(
            "_version"
        )

    def merge(self, rows: DataFrame, resolve: Resolver, label: str = "") -> None:
        """Merge rows with unique keys. This is a no-op if the table already ``has`` the label."""
        with cached(rows):
            self.merge_all(
                rows, lambda new: first(new, ignorenulls=True), resolve, label
            )

    def merge_all(
        self, rows: DataFrame, combine: Combiner, resolve: Resolver, label: str = ""
    ) -> None:
        """Like ``merge``, for input that may have duplicate keys and is cheap to recompute.

        A single range shuffle on the key groups duplicates, co-locates them with the stored row
        and orders them for writing.
        """
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        if self.has(label):
            log.info("%s was merged into %s before and is skipped", label, self.root)
            return
        if len(self._live()) > self._max_folders:
            self._compact()

        # Struct fields are matched by position, so the value columns must be in schema order.
        value_cols = [name for name in self.values if name in rows.columns]
        incoming = struct(
            *value_cols,
            *(name for name in rows.columns if name not in self.schema.names),
        )
        active_folders = self._live()
        old = col("_stored._old")
        new = col("_new")
        change_structs = (
            make_struct(
                weight=lit(REMOVED), _version=col("_stored._version"), _row=old
            ),
            make_struct(weight=lit(ADDED), _version=self._next_version(), _row=new),
        )
        row_count, widths = self._measure(rows)
        history_df = self._history(active_folders, rows.select(*self.key), row_count)
        changes_df = (
            union_all([rows.select(*self.key, incoming.alias("_new")), history_df])
            .repartitionByRange(
                estimate_num_partitions(self.spark, row_count), *self.key
            )
            .groupBy(*self.key)
            .agg(
                combine(new).alias("_new"), max_by("_stored", "_step").alias("_stored")
            )
            .filter(new.isNotNull())
            .withColumn("_new", resolve(old, new))
            .filter(~new.eqNullSafe(old))
            .select(*self.key, explode_structs(change_structs))
            .filter("_row IS NOT NULL")
            .select(*self.key, "_row.*", "_version", "weight")
        )
        self._commit(active_folders, changes_df, widths, label, is_ranged=True)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, so that reading it is a plain scan."""
        added_df = rows.withColumns(
            {"_version": self._next_version(), "weight": lit(ADDED)}
        )
        # Without range columns there is a single partition, so no shuffle is needed.
        self._commit([], added_df, self._widths(rows), is_ranged=not self._ranged)

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the manifest, for a retention job to expire.

        They are not deleted here, because a running reader or merge may still be using them.
        """
        in_use = {"manifests", *(folder.name for folder in self._live())}
        names = files.list_names(self.spark, self.root)
        return [files.join(self.root, name) for name in names if name not in in_use]

    def _compact(self) -> None:
        """Compact the newest folders into one.

        An older folder is included only if it is no larger than all newer folders combined, so
        the bulk of the table is rewritten only when the table has doubled in size.
        """
        active_folders = self._live()
        sizes = [
            files.size(self.spark, files.join(self.root, folder.name))
            for folder in active_folders
        ]
        start = len(active_folders) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self._weighted(
            lambda weight: self._net(active_folders[start:], weight)
        )
        self._commit(
            active_folders[:start],
            compacted_df,
            self._widths(self._scan(active_folders[start:], ADDED, {})),
        )

    def _widths(self, rows: DataFrame) -> dict[str, int]:
        return self._measure(rows)[1] if self._ranged else {}

    def _measure(self, rows: DataFrame) -> tuple[int, dict[str, int]]:
        """Return the row count and bit widths targeting ``ROWS_PER_RANGE``, even for sparse values."""
        percentile_exprs = (
            percentile_approx(name, [0.1, 0.9], 100) for name in self._ranged
        )
        row_count, *spans = rows.agg(count("*"), *percentile_exprs).first()
        target_widths = (
            (span[1] - span[0]) * ROWS_PER_RANGE // row_count if span else 0
            for span in spans
        )
        bits = (
            min(max(width.bit_length(), _MIN_RANGE_BITS), 63) for width in target_widths
        )
        return row_count, dict(zip(self._ranged, bits))

    def _commit(
        self,
        kept: list[_Folder],
        rows: DataFrame,
        widths: dict[str, int],
        label: str = "",
        is_ranged: bool = False,
    ) -> None:
        """Write and commit a folder. ``is_ranged`` means the rows are already range-partitioned."""
        name = f"{len(self._manifests) + 1:010d}-{uuid.uuid4().hex}-{label}"
        path = files.join(self.root, name)
        partition_exprs = ["weight", *starmap(_range_bucket, widths.items())]
        output_schema = StructType([*self._file_schema, *build_schema(part="string")])
        rows = rows.withColumn("part", concat_ws("_", *partition_exprs)).to(
            output_schema
        )
        if not is_ranged:
            rows = rows.hint("rebalance", "part")
        sorted_df = rows.sortWithinPartitions("part", *self.key)
        sorted_df.write.parquet(path, partitionBy="part", compression="zstd")
        partitions = [
            n for n in files.list_names(self.spark, path) if n.startswith("part=")
        ]
        labels = [*self._manifest()["labels"], *filter(None, [label])][
            -_MAX_RETAINED_LABELS:
        ]
        folders = [*kept, _Folder(name, label, widths, partitions)]
        self._manifests.append({"folders": folders, "labels": labels})

    def _history(
        self, folders: Sequence[_Folder], keys: DataFrame, key_count: int
    ) -> DataFrame:
        """Return the change history of at least these keys. A key's highest ``_step`` is current.

        ``_stored`` holds the added row and its version, or null for a removal.
        """
        buckets = self._touched(folders, keys, {})
        df = self._weighted(lambda weight: self._scan(folders, weight, buckets))
        if len(self.key) > 1 and key_count <= _MAX_WHOLE_KEYS:
            df = df.join(broadcast(keys), self.key, "left_semi")
        elif key_count <= _MAX_UNMATCHED_KEYS:
            df = near_keys(df, keys)
        else:
            df = near_shared_keys(df, keys)
        version = col("_version")
        is_added = col("weight") == ADDED
        stored = when(
            is_added, make_struct(_version=version, _old=struct(*self.values))
        )
        change_order = 2 * version + (~is_added).cast("long")
        return df.select(
            *self.key, stored.alias("_stored"), change_order.alias("_step")
        )

    def _net(
        self,
        folders: Sequence[_Folder],
        weight: int = ADDED,
        keys: DataFrame | None = None,
        periods: Mapping[str, range] | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Return the matching rows of ``weight`` not cancelled by a row of the opposite weight."""
        periods = periods or {}
        buckets = self._touched(folders, keys, periods)
        if not folders or not all(buckets.values()):
            return no_rows(self.spark, self._file_schema)

        df, cancelled_df = (
            self._scan(folders, sign, buckets) for sign in (weight, -weight)
        )
        for name, period in periods.items():
            df = df.filter(col(name).between(period.start, period.stop - 1))
        if keys is not None and exact:
            salt_by = None if keys.columns == self.key else struct(*self.key)
            df = filter_by_keys(df, keys, salt_by)
        elif keys is not None:
            df = near_keys(df, keys)
        if cancelled_df.inputFiles():
            # Prefilter so that the anti join shuffles only the rows that may be cancelled.
            flagged_df = flag_keys(df, cancelled_df.select(*self.key), "_is_near")
            candidates_df = flagged_df.filter("_is_near")
            join_keys = [*self.key, "_version"]
            remaining_df = candidates_df.join(
                cancelled_df.hint("merge"), join_keys, "left_anti"
            )
            df = union_all([flagged_df.filter("NOT _is_near"), remaining_df])
        return df.select(*self._file_schema.names)

    def _touched(
        self,
        folders: Sequence[_Folder],
        keys: DataFrame | None,
        periods: Mapping[str, range],
    ) -> dict[tuple[str, int], set[int]]:
        """Map each (column, bit width) in use to the range buckets covering the keys or periods."""
        bucket_specs = {spec for folder in folders for spec in folder.widths.items()}
        buckets = {
            (name, bits): {
                (value >> bits) % _NUM_RANGE_BUCKETS for value in periods[name]
            }
            for name, bits in bucket_specs
            if name in periods
        }
        if keys is not None and (
            key_specs := [spec for spec in bucket_specs if spec[0] in keys.columns]
        ):
            bucket_ids = keys.agg(
                *(collect_set(_range_bucket(*spec)) for spec in key_specs)
            ).first()
            buckets |= dict(zip(key_specs, map(set, bucket_ids)))
        return buckets

    def _scan(
        self,
        folders: Sequence[_Folder],
        weight: int,
        buckets: Mapping[tuple[str, int], set[int]],
    ) -> DataFrame:
        """Read the partitions matching ``weight`` and ``buckets``. Fails if any of them is missing."""

        def matches_partition(folder: _Folder, partition: str) -> bool:
            sign, *bucket_ids = map(int, partition.removeprefix("part=").split("_"))
            ranges = zip(folder.widths.items(), bucket_ids)
            return sign == weight and all(
                n in buckets.get(spec, [n]) for spec, n in ranges
            )

        paths = [
            files.join(self.root, folder.name, partition)
            for folder in folders
            for partition in folder.parts
            if matches_partition(folder, partition)
        ]
        if not paths:
            return no_rows(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(*paths)

    def _weighted(self, read_rows: Callable[[int], DataFrame]) -> DataFrame:
        return union_all(
            read_rows(w).withColumn("weight", lit(w)) for w in (ADDED, REMOVED)
        )

    def _next_version(self) -> Column:
        return lit(len(self._manifests) + 1).cast("long")

    def _live(self) -> list[_Folder]:
        return [_Folder(*folder) for folder in self._manifest()["folders"]]

    def _manifest(self) -> dict:
        return self._manifests.latest() or {"folders": [], "labels": []}


def _range_bucket(name: str, bits: int) -> Column:
    return zeroifnull(
        pmod(shiftright(col(name).cast("long"), bits), lit(_NUM_RANGE_BUCKETS))
    )
