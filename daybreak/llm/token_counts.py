"""Exact token counts for every prefix of a text, computed with dynamic programming.

Dropping the last token of a BPE encoding yields the encoding of the shorter text. Each prefix of a
pre-token is therefore determined by its last token: the only token ending at that position that is
compatible (would not merge) with the last token of the preceding prefix. Its token count is that
prefix's count plus one. A single left-to-right pass builds the prefix count table, which turns
truncation and token budget queries into lookups.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, get, least, size, transform, when

from daybreak.llm import batches
from daybreak.llm.vocabulary import CONTRACTIONS, PreTokenizedTexts, Vocabulary
from daybreak.llm.words import utf8_bytes

_LONG_CONTRACTIONS = {
    contraction.encode() for contraction in CONTRACTIONS if len(contraction) == 3
}


class PrefixCounter:
    """Computes prefix token count tables within a single process."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def tables(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return, for each text, the token count of every ``text[:n]`` encoded independently."""
        split_texts = [self.vocabulary.split_specials(text) for text in texts]
        # A special token is encoded as ordinary text until its last character is included.
        plain_texts = [
            ordinary + special[:-1]
            for parts in split_texts
            for ordinary, special in parts
        ]
        plain_tables = iter(self._plain_tables(plain_texts))
        tables = [np.zeros(len(text) + 1, np.int32) for text in texts]
        for table, parts in zip(tables, split_texts):
            start = 0
            for (ordinary, special), counts in zip(parts, plain_tables):
                table[start : start + len(counts)] = table[start] + counts
                start += len(ordinary) + len(special)
                if special:
                    table[start] = table[start - len(special)] + 1
        return tables

    def _plain_tables(self, texts: Sequence[str]) -> list[np.ndarray]:
        pieces = PreTokenizedTexts(self.vocabulary, texts)
        distinct = pieces.distinct.to_numpy(zero_copy_only=False)
        deltas = pa.array(
            list(map(self._steps.__getitem__, distinct)), pa.large_binary()
        )
        counts = np.zeros(len(pieces.text) + 1, np.int32)
        np.cumsum(
            utf8_bytes(deltas.take(pieces.places))[0].view(np.int16), out=counts[1:]
        )

        # A whitespace run split across two pre-tokens is a single pre-token in a prefix ending there.
        boundaries = pieces.starts[1:-1]
        whitespace_splits = 1 + np.flatnonzero(
            pieces.spaces[boundaries] & pieces.spaces[boundaries - 1]
        )
        for piece_index in np.setdiff1d(whitespace_splits, pieces.offsets):
            start = pieces.starts[piece_index - 1]
            end = pieces.starts[piece_index] + 1
            merged_deltas = array("h", self._steps[pieces.text[start:end].encode()])
            counts[end] = counts[start] + sum(merged_deltas)
        return [
            counts[a : b + 1] - counts[a]
            for a, b in pairwise(pieces.starts[pieces.offsets])
        ]

    def _piece_steps(self, piece: bytes) -> bytes:
        """Return the token count delta for each character of a pre-token, packed as int16."""
        is_compatible = self._verdicts
        last_tokens, counts = [None], [0]
        # Matches are ordered by end position, with the longest (most likely) candidate first.
        for end, (token, length) in self._matcher.iter(piece.decode("latin-1")):
            if end + 1 == len(last_tokens):
                start = end + 1 - length
                if start == 0 or is_compatible[last_tokens[start], token]:
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
        if piece in _LONG_CONTRACTIONS:
            # A partial contraction is two pre-tokens: an apostrophe and a letter.
            counts[2] = 2
        if not piece.isascii():
            counts = [n for n, byte in zip(counts, piece + b" ") if byte & 0xC0 != 0x80]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _stay_apart(self, pair: tuple[int, int], rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` applies across two adjacent tokens.

        Undoes their merges in reverse order, checking the two sub-tokens at the boundary each time.
        """
        (left, right), origins, merges = pair, self._origins, self.vocabulary.merges
        while True:
            if (rule := merges.get((left, right))) and rule[0] < rank_limit:
                return False
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                origins[left],
                origins[right],
            )
            if left_rank < 0 and right_rank < 0:
                return True
            # When ranks are tied, the leftmost pair merges first.
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            else:
                right, rank_limit = right_prefix, right_rank + 1

    @cached_property
    def _origins(self) -> dict[int, tuple[int, int, int]]:
        """Mapping from each reachable token to the ``(rank, left, right)`` of its final merge."""
        self._origins = origins = dict.fromkeys(self.vocabulary.byte_ids, (-1, -1, -1))
        for (left, right), (rank, token) in self.vocabulary.merges.items():
            if (
                left in origins
                and right in origins
                and self._stay_apart((left, right), rank)
            ):
                origins[token] = (rank, left, right)
        return origins

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for token in self._origins:
            token_bytes = self.vocabulary.tokens[token]
            matcher.add_word(token_bytes.decode("latin-1"), (token, len(token_bytes)))
        matcher.make_automaton()
        return matcher

    @cached_property
    def _steps(self) -> _BoundedCache:
        return _BoundedCache(self._piece_steps)

    @cached_property
    def _verdicts(self) -> _BoundedCache:
        return _BoundedCache(self._stay_apart)


class _BoundedCache(dict):
    """Memoization cache that skips long keys and is cleared when full."""

    MAX_ENTRIES = 400_000
    MAX_KEY_LENGTH = 48

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: bytes | tuple) -> object:
        value = self._function(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    budgets: Sequence[int] = (),
    text_col: str = "text",
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` for the full text and ``fitting_chars`` for the given token budgets.

    ``fitting_chars[i]`` is the length in code points of the longest prefix with at most
    ``budgets[i]`` tokens. Counts can decrease when a word is completed, so a shorter prefix may
    still exceed the budget. If ``keep_table`` is set, all prefix counts are added as
    ``prefix_tokens``, which can be stored and queried with ``prefix_token_count`` and ``truncate``.

    Each row is counted independently, including duplicates, so no shuffle is needed. Null text is
    treated as empty. Existing columns with the same names as the output columns are replaced.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("a token budget cannot be negative")
    counter = documents.sparkSession.sparkContext.broadcast(PrefixCounter(vocabulary))

    def count_batch(texts: pa.Array) -> batches.Columns:
        tables = counter.value.tables(texts.fill_null("").to_pylist())
        return {
            "n_tokens": [table[-1] for table in tables],
            "fitting_chars": [
                [np.flatnonzero(t <= n)[-1] for n in budgets] for t in tables
            ],
            "prefix_tokens": batches.to_list_array(tables) if keep_table else [],
        }

    schema = (
        "n_tokens long, fitting_chars array<long>"
        + ", prefix_tokens array<int>" * keep_table
    )
    return batches.with_derived_columns(documents, text_col, count_batch, schema)


def prefix_token_count(prefix_tokens: Column, num_chars: Column) -> Column:
    """Look up the token count of the first ``num_chars`` code points in a stored prefix table."""
    return get(prefix_tokens, least(num_chars, size(prefix_tokens) - 1).cast("int"))


def truncate(text: Column, prefix_tokens: Column, budget: Column) -> Column:
    """Return the longest prefix with at most ``budget`` tokens, using the stored prefix table."""
    valid_lengths = transform(
        prefix_tokens, lambda count, length: when(count <= budget, length)
    )
    return F.left(text, array_max(valid_lengths))
