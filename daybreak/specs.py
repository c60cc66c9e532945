"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is named after its job and stored in the adjacent ``sql/`` directory. The queries favour
readability over performance, and the tests compare each job against its query. A ``${name}``
placeholder includes another file as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("daybreak.plans", "daybreak.streaming")


def has_specification(name: str) -> bool:
    """Return whether the named query exists. Approximate jobs and fitted models have none."""
    return _find_specification_file(name) is not None


def load_specification(name: str) -> str:
    """Load and expand the named query, which reads from views named after the input tables."""
    path = _find_specification_file(name)
    if path is None:
        raise KeyError(f"no SQL is named {name!r}")
    return expand_query_references(path.read_text(encoding="utf-8"))


def expand_query_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named query in parentheses."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_specification(match[1])})", sql
    )


def _find_specification_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((path for path in candidates if path.is_file()), None)
