"""Vectorized word splitting and hashing for text batches. Words are split on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from daybreak.llm.batches import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words:
    """The words in a batch of texts, stored as flat arrays. Null texts have no words.

    Attributes:
        starts, ends: byte offsets of each word in ``data``, the concatenated UTF-8 texts.
        offsets: the words of text ``n`` are in the range ``offsets[n]:offsets[n + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self._text_starts = utf8_bytes(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self._text_starts] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self._text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary encoding of the words: distinct values and each word's index into them."""
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        content = pa.py_buffer(self.data[self._inside])
        words = pa.LargeStringArray.from_buffers(len(self.starts), offsets, content)
        encoded = words.dictionary_encode()
        return encoded.dictionary, np.asarray(encoded.indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct, indices = self.dictionary
        word_bytes = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            indices
        ]

    def passage(self, text_index: int, start: int, end: int) -> str:
        """Return the original text from word ``start`` (inclusive) to word ``end`` (exclusive)."""
        first = self.offsets[text_index]
        return (
            self.data[self.starts[first + start] : self.ends[first + end - 1]]
            .tobytes()
            .decode()
        )

    def without(self, text_index: int, spans: Sequence[tuple[int, int]]) -> str:
        """Return a text with the given sorted word spans and their trailing whitespace removed."""
        begin, end = self._text_starts[text_index : text_index + 2]
        starts = np.append(
            self.starts[self.offsets[text_index] : self.offsets[text_index + 1]], end
        )
        bounds = [begin, *starts[np.ravel(spans)], end]
        return b"".join(
            self.data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        ).decode()

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word spans to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        byte_offsets = (
            self._text_starts[self.owners[first]],
            self.starts[first],
            self.ends[last],
        )
        text_start, start, end = (
            pos - np.searchsorted(continuation_offsets, pos) for pos in byte_offsets
        )
        return start - text_start, end - text_start


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two 64-bit values into an order-dependent hash."""
    return splitmix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def hash_ngrams(
    hashes: np.ndarray, ngram_size: int, current_size: int = 1
) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` words, given hashes of ``current_size``-word n-grams."""
    return reduce_sliding_windows(combine, hashes, ngram_size, current_size)


def reduce_sliding_windows(
    merge: Callable, values: np.ndarray, window_size: int, current_size: int = 1
) -> np.ndarray:
    """Merge sliding windows of ``current_size`` up to ``window_size`` in O(log size) passes."""
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
