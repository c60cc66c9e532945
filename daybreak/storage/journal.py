"""Append-only log of numbered JSON files, where the latest complete entry is the current state.

Each append creates one small file, which works on any file system or object store without renames
or overwrites.
"""

from __future__ import annotations

import json
import logging
from functools import lru_cache

from pyspark.sql import SparkSession

from daybreak import files

log = logging.getLogger(__name__)


class Journal:
    """A log stored as ``<folder>/1.json``, ``2.json`` and so on. Entries must never be deleted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._known = 0
        self._entry = lru_cache(maxsize=4)(
            lambda entry_id: read_json(spark, self._path(entry_id))
        )

    def __len__(self) -> int:
        """Count entries by exponential search from the last known one, avoiding a directory listing."""
        count, step = self._known, 1
        while step:
            if files.exists(self._spark, self._path(count + step)):
                count, step = count + step, 2 * step
            else:
                step //= 2
        self._known = count
        return count

    def latest(self) -> dict | None:
        """Return the latest fully written entry, or ``None`` if there is none."""
        return next(filter(None, map(self._entry, range(len(self), 0, -1))), None)

    def append(self, entry: dict) -> None:
        """Append an entry to the journal."""
        files.write_text(self._spark, self._path(len(self) + 1), json.dumps(entry))

    def _path(self, entry_id: int) -> str:
        return files.join(self._folder, f"{entry_id}.json")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, returning ``None`` if an interrupted write left it truncated."""
    try:
        return json.loads(files.read_text(spark, path))
    except json.JSONDecodeError:
        log.warning("%s is cut short and does not count", path)
        return None
