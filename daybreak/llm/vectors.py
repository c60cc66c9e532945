"""Vectors as columns and as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    forall,
    greatest,
    least,
    lit,
    transform,
    when,
)

from daybreak.llm.batches import from_lists

# One task compares two blocks of vectors with about so many components in all.
BLOCK_VALUES = 1 << 20

_MAX_CHUNK_CELLS = 1 << 19


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as a long; null unless the vector is finite."""
    limit = float(2**62)

    def step(x: Column) -> Column:
        return floor(greatest(lit(-limit), least(lit(limit), x.cast("double") * scale)))

    return when(is_finite(vector), transform(vector, step))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; a shorter one is padded with zeros."""
    values, lengths = from_lists(vectors)
    rows = np.zeros((len(lengths), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Each row times a power of two, which is exact, so that its square stays in range."""
    rows = rows.astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def l2_normalise(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1. A zero row stays zero."""
    rows = rescale_rows(rows)
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1.0)


def iter_row_chunks(rows: int, columns: int) -> Iterator[slice]:
    """Ranges of rows, each small enough to hold a number for every row and column."""
    height = max(_MAX_CHUNK_CELLS // max(columns, 1), 1)
    return (slice(start, start + height) for start in range(0, rows, height))
