"""Shingle sets and prefix filtering with token-combination signatures.

Shingles are ordered by ascending corpus frequency. Two sets with high Jaccard similarity must share
a shingle in their prefixes. Frequent shingles have low selectivity, so they are hashed into buckets
and matched only in pairs or triples. A prefix that includes frequent shingles is extended far
enough to guarantee no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from daybreak.llm import batches, vectors
from daybreak.llm.words import Words, hash_ngrams, splitmix64

SKETCH_BITS = 22
_SKETCH_CHUNKS = 64
_TASKS_PER_SUM = 256
_SHINGLES_PER_PRODUCT = 2_048

# Frequency thresholds above which shingles are matched in pairs and triples, respectively.
FREQUENT_FROM = (32, 4_096)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    ASCII case is ignored. A text with fewer than ``size`` words yields a single shingle, and a text
    with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    # Zero padding separates adjacent texts and completes the shingle of a short text.
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + (size - 1) * len(texts), np.uint64)
    padded[np.arange(len(words.starts)) + (size - 1) * words.owners] = words.hashes()
    ngram_hashes = hash_ngrams(padded, size)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(ngram_hashes[start : start + count])
        for start, count in zip(starts, counts)
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right shingle sets.

    Shingles that occur in exactly one set on each side are counted directly. More common shingles
    are counted by multiplying binary incidence matrices.
    """
    values, sizes = zip(*map(batches.from_lists, (left, right)))
    codes, uniques = pd.factorize(np.concatenate(values))
    codes = np.split(codes, [len(values[0])])
    set_indices = [np.repeat(np.arange(len(side)), side) for side in sizes]
    pair_counts = np.multiply(
        *(np.bincount(side, minlength=len(uniques)) for side in codes)
    )

    def get_postings(side: int, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one side's selected shingles, reindexed and sorted, with their set indices."""
        indices = np.flatnonzero(mask[codes[side]])
        indices = indices[np.argsort(codes[side][indices])]
        return (np.cumsum(mask) - 1)[codes[side][indices]], set_indices[side][indices]

    def iter_incidence_matrices(side: int) -> Iterator[np.ndarray]:
        (columns, rows), total = get_postings(side, pair_counts > 1), np.count_nonzero(
            pair_counts > 1
        )
        for start in range(0, total, _SHINGLES_PER_PRODUCT):
            end = min(start + _SHINGLES_PER_PRODUCT, total)
            chunk = slice(*np.searchsorted(columns, [start, end]))
            matrix = np.zeros((len(sizes[side]), end - start), np.float32)
            matrix[rows[chunk], columns[chunk] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    np.add.at(
        overlaps,
        (get_postings(0, pair_counts == 1)[1], get_postings(1, pair_counts == 1)[1]),
        1,
    )
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(0), iter_incidence_matrices(1)
    ):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def parity_bits(shingles: np.ndarray) -> bytes:
    """Encode a set as a bitmap of hash bucket count parities, at two to four bits per shingle."""
    num_bits = max(2 << len(shingles).bit_length(), 64)
    return np.packbits(
        np.bincount((shingles % num_bits).view(np.int64), minlength=num_bits) & 1
    ).tobytes()


def find_candidate_pairs(
    sizes: np.ndarray, parities: Sequence[bytes], threshold: Fraction
) -> np.ndarray:
    """Return the index pairs of all sets that pass the size and parity bitmap filters.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. The longer bitmap is XOR-folded to the width of the shorter one.
    """
    bitmaps = [np.frombuffer(bits, np.uint64) for bits in parities]
    widths, (numerator, denominator) = (
        np.array(list(map(len, bitmaps))),
        threshold.as_integer_ratio(),
    )
    results = []
    for width in set(widths):
        max_size = sizes[widths == width].max() * denominator // numerator
        eligible = np.flatnonzero((widths >= width) & (sizes <= max_size))
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[i].reshape(-1, width)) for i in eligible]
        )
        same_width = np.flatnonzero(widths[eligible] == width)
        for indices in (
            same_width[chunk]
            for chunk in vectors.iter_row_chunks(len(same_width), folded.size)
        ):
            distances = np.bitwise_count(folded[indices, None] ^ folded).sum(
                axis=2, dtype=np.int64
            )
            size_sums = np.add.outer(sizes[eligible[indices]], sizes[eligible])
            left, right = np.nonzero(
                distances * (denominator + numerator)
                <= size_sums * (denominator - numerator)
            )
            results.append([eligible[indices][left], eligible[right]])
    pairs = np.hstack(results)
    return pairs[:, pairs[0] != pairs[1]]


class Signatures(NamedTuple):
    """Prefix signatures. A similar set shares at least one, and ``required`` of the ``singles``."""

    singles: np.ndarray
    combined: np.ndarray
    required: int


@dataclass(frozen=True, eq=False)
class FrequencySketch:
    """Upper bounds on shingle document frequencies, stored in a fixed number of hashed counters.

    Attributes:
        limits: a shingle whose counter exceeds ``limits[k - 2]`` is matched in ``k``-combinations.
    """

    counters: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        size: int,
        frequency_thresholds: tuple[int, ...] = FREQUENT_FROM,
    ) -> FrequencySketch:
        """Build a sketch from the ``text`` column. Each task emits its counters once."""

        def count_shingles(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[batches.Columns]:
            counters = np.zeros(1 << SKETCH_BITS, np.int64)
            for batch in batch_iter:
                np.add.at(
                    counters,
                    _counter_indices(np.concatenate(shingle_sets(batch["text"], size))),
                    1,
                )
            chunks = enumerate(counters.reshape(_SKETCH_CHUNKS, -1))
            records = (
                (index, _compress_counts(chunk))
                for index, chunk in chunks
                if chunk.any()
            )
            yield batches.records_to_columns(records, "chunk", "counts")

        def sum_counts(group: pa.Table) -> batches.Columns:
            total = sum(map(_decompress_counts, group["counts"].to_pylist()))
            return {"chunk": group["chunk"][:1], "counts": [_compress_counts(total)]}

        schema = "chunk int, counts binary"
        task_counts = batches.map_partitions(
            documents.select("text"), count_shingles, schema
        )
        task_counts = task_counts.withColumn(
            "team", floor(spark_partition_id() / _TASKS_PER_SUM)
        )
        partial_sums = batches.map_groups(
            task_counts, ["chunk", "team"], sum_counts, schema
        )
        counters = np.zeros(1 << SKETCH_BITS, np.float32)
        for chunk, counts in batches.map_groups(
            partial_sums, ["chunk"], sum_counts, schema
        ).collect():
            counters.reshape(_SKETCH_CHUNKS, -1)[chunk] = _decompress_counts(counts)
        # Offset the thresholds so that hash collisions do not make a rare shingle look frequent.
        noise_floor = float(np.median(counters))
        return cls(
            counters,
            noise_floor + 4 * math.sqrt(noise_floor) + np.array(frequency_thresholds),
        )

    def signatures(self, shingles: np.ndarray, threshold: Fraction) -> Signatures:
        """Return prefix signatures: individual rare shingles and combinations of frequent ones."""
        counts = self.counters[_counter_indices(shingles)]
        order = np.argsort(counts, kind="stable")
        shingles = shingles[order]
        combination_sizes = 1 + np.searchsorted(self.limits, counts[order])

        # A similar set shares at least this many shingles, which is also a lower bound on its size.
        min_overlap = math.ceil(threshold * len(shingles))
        prefix_length = min(len(shingles) - min_overlap + 1, len(shingles))
        num_rare = min(
            np.searchsorted(combination_sizes, 2),
            prefix_length + _prefix_extension_length(len(shingles)),
        )
        combined = []
        if num_rare < prefix_length:
            # Two sets are matched at the log2 size level of the smaller set.
            for level in range(
                min_overlap.bit_length() - 1, len(shingles).bit_length()
            ):
                # Each bucket can miss k - 1 shared shingles; the total must stay below min_overlap.
                slack = sum(range(len(self.limits) + 1))
                num_buckets = (math.ceil(threshold * 2**level) - 1) // slack
                combined += _build_combination_signatures(
                    shingles[num_rare:],
                    combination_sizes[num_rare:],
                    num_buckets,
                    prefix_length - num_rare,
                )
        required = 1 + min(
            num_rare - prefix_length, _prefix_extension_length(min_overlap)
        )
        return Signatures(
            shingles[:num_rare],
            splitmix64(np.array([*{*combined}], np.uint64)),
            required,
        )


def _prefix_extension_length(size: int) -> int:
    """Return how many rare shingles to add to a prefix; each raises the required overlap by one.

    This prunes pairs of long documents that share only a phrase or two.
    """
    return 3 + size // 40


def _build_combination_signatures(
    shingles: np.ndarray,
    combination_sizes: np.ndarray,
    num_buckets: int,
    min_missing: int,
) -> list[int]:
    """Build enough signatures that a set matching none of them lacks ``min_missing`` shingles.

    Shingles with combination size ``k`` are hashed into ``num_buckets`` buckets. A set that matches
    no combination lacks at least ``n - k + 1`` of the ``n`` shingles in a bucket. With no buckets,
    each shingle is its own signature.
    """
    if not num_buckets:
        return shingles[:min_missing].tolist()
    buckets, signatures = defaultdict(list), []
    for shingle, k in zip(shingles.tolist(), combination_sizes.tolist()):
        bucket = buckets[k, shingle % num_buckets]
        if len(bucket) >= k - 1:
            subsets = combinations(bucket, k - 1)
            signatures += [
                (shingle + sum(subset) + num_buckets) % 2**64 for subset in subsets
            ]
            min_missing -= 1
            if not min_missing:
                break
        bucket.append(shingle)
    return signatures


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - SKETCH_BITS)).view(np.int64)


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.astype(np.float32).tobytes(), 1)


def _decompress_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.float32)
