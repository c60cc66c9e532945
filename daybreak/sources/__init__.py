"""Readers for input tables in Parquet directories, databases and published snapshots."""

from daybreak.sources.database import Database
from daybreak.sources.folder import Folder
from daybreak.sources.published import Published
from daybreak.sources.tables import (
    Source,
    conform,
    load_table,
    open_published,
    open_source,
    read_table,
    read_tables,
    renamed,
    require_integer_ids,
)

__all__ = [
    "Database",
    "Folder",
    "Published",
    "Source",
    "conform",
    "load_table",
    "open_published",
    "open_source",
    "read_table",
    "read_tables",
    "renamed",
    "require_integer_ids",
]
