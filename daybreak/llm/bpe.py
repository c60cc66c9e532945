"""Distributed byte-level BPE encoding and decoding.

A long text is recursively split at its midpoint into short chunks (leaves), which are encoded on
different executors. Adjacent chunks are then concatenated bottom-up: a window around each boundary
is re-encoded, doubling in size until its edges match the existing tokens on both sides.

The result is identical to encoding the whole text. Pre-token (piece) boundaries depend only on a
few nearby characters, and within a piece a token sequence is the correct encoding of its bytes if
every adjacent pair is. After splicing within the matching regions, every adjacent pair comes from a
single correct encoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from daybreak.llm import batches
from daybreak.llm.vocabulary import PreTokenizedTexts, Vocabulary
from daybreak.llm.words import utf8_bytes

LEAF_BYTES = 32_768

# A piece boundary depends on at most this many characters of context on either side.
_PIECE_CONTEXT_BYTES = 16

# Pieces up to this length use vectorized merging, one merge per pass; longer ones each use a heap.
_SHORT_PIECE_BYTES = 64


class Codec:
    """In-process BPE codec that encodes text, and concatenates and decodes token sequences."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        max_special_bytes = max(
            (len(name.encode()) for name in vocabulary.specials), default=0
        )
        self._margin = _PIECE_CONTEXT_BYTES + max_special_bytes

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Each distinct piece is encoded only once."""
        pieces = PreTokenizedTexts(self.vocabulary, texts)
        tokens = self._merge(pieces.distinct).take(pieces.places)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pieces.offsets), tokens.values
        )

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Combine the token ids of consecutive chunks into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        flat_ids = pc.list_flatten(ids)
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        data, token_starts = utf8_bytes(
            self._spellings.take(pc.if_else(in_vocab, flat_ids, None))
        )
        starts = token_starts[
            batches.lengths_to_offsets(pc.list_value_length(ids).fill_null(0))
        ]
        return [
            data[a:b].tobytes().decode(errors="replace") for a, b in pairwise(starts)
        ]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        tokens = self.vocabulary.tokens
        margin = self._margin
        left_width = right_width = 2 * margin
        while True:
            start = max(len(left) - left_width, 0)
            end = min(right_width, len(right))
            # Align the window to UTF-8 character boundaries, since a token can split a character.
            while start > 0 and _is_continuation_byte(tokens[left[start]][0]):
                start -= 1
            while end < len(right) and _is_continuation_byte(tokens[right[end]][0]):
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            window = b"".join(map(tokens.__getitem__, old_ids.tolist())).decode()
            new_ids = np.asarray(self.encode([window]).values)
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            left_width *= 1 if left_matches else 2
            right_width *= 1 if right_matches else 2

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply the merge rules to each piece, lowest rank first, breaking ties left to right."""
        specials = {
            name.encode(): [token] for name, token in self.vocabulary.specials.items()
        }
        is_special = pc.is_in(pieces, pa.array(specials.keys(), pieces.type))
        unbatched = np.asarray(is_special) | (
            np.asarray(pc.binary_length(pieces)) > _SHORT_PIECE_BYTES
        )
        parts = list(self._merge_side_by_side(pieces, np.flatnonzero(~unbatched)))
        for piece_idx in np.flatnonzero(unbatched):
            piece = pieces[piece_idx].as_py()
            ids = specials.get(piece) or self._merge_with_heap(piece)
            parts.append((np.full(len(ids), piece_idx), np.array(ids)))
        piece_indices, ids = np.concatenate(
            [np.empty((2, 0), np.int64), *parts], axis=1
        )
        offsets = batches.lengths_to_offsets(
            np.bincount(piece_indices, minlength=len(pieces))
        )
        ordered_ids = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ordered_ids)

    def _merge_side_by_side(
        self, pieces: pa.Array, piece_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized merge passes, yielding (piece indices, token ids) as pieces finish."""
        pairs, merged_ids = self._rules
        data, starts = utf8_bytes(pieces.take(piece_indices))
        ids = np.array(self.vocabulary.byte_ids)[data]
        lengths = np.diff(starts)
        while len(piece_indices):
            ends = np.cumsum(lengths)
            ranks = np.append(pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[ends - 1] = -1
            # Compare as unsigned so that pairs without a merge rule (rank -1) sort last.
            candidates = (ranks << 32 | np.arange(len(ids))).view(np.uint64)
            best = np.minimum.reduceat(candidates, ends - lengths).view(np.int64)
            done = best < 0
            drop_mask = np.repeat(done, lengths)
            yield np.repeat(piece_indices[done], lengths[done]), ids[drop_mask]

            positions = best[~done] & 0xFFFFFFFF
            ids[positions], drop_mask[positions + 1] = (
                merged_ids[ranks[positions]],
                True,
            )
            ids = ids[~drop_mask]
            piece_indices = piece_indices[~done]
            lengths = lengths[~done] - 1

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        get_rule = self.vocabulary.merges.get
        ids = [*map(self.vocabulary.byte_ids.__getitem__, piece), None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (rule, pos) for pos, rule in enumerate(map(get_rule, pairwise(ids))) if rule
        ]
        heapify(heap)
        while heap:
            rule, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rule((ids[pos], ids[right_pos])) is not rule:
                continue
            ids[pos], ids[right_pos] = rule[1], None
            predecessor = prev_pos[pos]
            successor = next_pos[right_pos]
            next_pos[pos], prev_pos[successor] = successor, pos
            if next_rule := get_rule((ids[predecessor], rule[1])):
                heappush(heap, (next_rule, predecessor))
            if next_rule := get_rule((rule[1], ids[successor])):
                heappush(heap, (next_rule, pos))
        return [token for token in ids if token is not None]

    @cached_property
    def _rules(self) -> tuple[pd.Index, np.ndarray]:
        """The bit-packed token pairs of all merge rules and their merged ids, in rank order."""
        merges = self.vocabulary.merges
        pairs = sorted(merges, key=merges.get)
        merged_ids = np.array([merges[pair][1] for pair in pairs], np.int64)
        return (
            pd.Index([left << 32 | right for left, right in pairs], np.int64),
            merged_ids,
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.vocabulary.tokens, pa.large_binary())


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    leaf_bytes: int = LEAF_BYTES,
    and_decode: bool = False,
) -> DataFrame:
    """Replace ``text_col`` with ``token_ids``, the BPE encoding of the full text.

    Every row, including duplicates, is encoded independently and keeps its other columns; an
    existing ``token_ids`` column is overwritten. Null or empty text produces no tokens. Special
    tokens in the text map to their ids, and none are inserted. Only texts longer than
    ``leaf_bytes`` are shuffled, and the result does not depend on that threshold. ``and_decode`` is
    equivalent to calling ``decode`` afterwards, but runs in the same Python worker and so needs
    half as many workers.
    """
    if leaf_bytes < 8:
        raise ValueError("leaf_bytes must be at least 8")
    codec = documents.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    added_cols = ["token_ids", "text"] if and_decode else ["token_ids"]
    other_cols = [
        batches.quoted(name) for name in documents.drop(text_col, *added_cols).columns
    ]
    packed_df = documents.select(
        coalesce(text_col, lit("")).alias("text"),
        struct(lit(0).alias("token_ids"), *other_cols).alias("rest"),
    )
    rest_ddl = packed_df.select("rest").schema.toNullable().toDDL()
    leaf_ddl = f"{rest_ddl}, tree binary, leaf int"

    def split_texts(batch: pa.RecordBatch) -> batches.Columns:
        leaf_records = [
            (row_idx, row_idx if leaf_idx == 0 else None, leaf_idx, chunk)
            for row_idx, text in enumerate(batch["text"].to_pylist())
            for leaf_idx, chunk in enumerate(split_utf8(text.encode(), leaf_bytes))
        ]
        leaf_columns = batches.records_to_columns(
            leaf_records, "row", "first", "leaf", "text"
        )
        passthrough = batch["rest"].take(pa.array(leaf_columns["first"], pa.int64()))
        return leaf_columns | {
            "rest": passthrough,
            "tree": batch["tree"].take(leaf_columns["row"]),
        }

    def encode_batch(batch: pa.RecordBatch) -> batches.Columns:
        ids = codec.value.encode(batch["text"].to_pylist())
        return batches.batch_to_columns(batch, token_ids=ids)

    def maybe_decode(encoded: batches.Columns) -> batches.Columns:
        return {
            **encoded,
            "text": codec.value.decode(encoded["token_ids"]) if and_decode else [],
        }

    def concat_leaves(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        # Leaves arrive in descending order. Duplicate rows sharing a tree id each have a leaf 0.
        current_tree_id, leaves = None, {}
        for batch in sorted_batches:
            for row_idx, (tree_id, leaf_idx) in enumerate(
                batches.rows(batch, "tree", "leaf")
            ):
                if tree_id != current_tree_id:
                    current_tree_id, leaves = tree_id, {}
                leaves[leaf_idx] = np.asarray(batch["token_ids"][row_idx].values)
                if leaf_idx == 0:
                    ids = codec.value.concatenate(
                        [leaves[n] for n in range(len(leaves))]
                    )
                    yield {
                        "rest": batch["rest"].take([row_idx]),
                        "token_ids": batches.to_list_array([ids]),
                    }

    is_long = octet_length("text") > leaf_bytes
    # Salt the tree id with the partition id so only duplicates read by the same task share a tree.
    key_cols = [spark_partition_id(), col("rest").cast("string"), sha2("text", 256)]
    long_df = packed_df.where(is_long).withColumn(
        "tree", unhex(sha2(concat_ws(" ", *key_cols), 256))
    )
    leaves_df = batches.map_batches(
        long_df, split_texts, f"{leaf_ddl}, text string"
    ).repartition("tree", "leaf")
    encoded_leaves_df = (
        batches.map_batches(
            leaves_df, encode_batch, f"{leaf_ddl}, token_ids array<int>"
        )
        .repartition("tree")
        .sortWithinPartitions("tree", desc("leaf"))
    )
    output_ddl = f"{rest_ddl}, token_ids array<int>" + ", text string" * and_decode
    short_ids_df = batches.map_batches(
        packed_df.where(~is_long), lambda b: maybe_decode(encode_batch(b)), output_ddl
    )
    long_ids_df = batches.map_partitions(
        encoded_leaves_df,
        lambda parts: map(maybe_decode, concat_leaves(parts)),
        output_ddl,
    )
    return short_ids_df.union(long_ids_df).select(
        *(f"rest.{name}" for name in other_cols), *added_cols
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``text`` by decoding the token ids in ``ids_col``, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    return batches.with_derived_columns(
        encoded_df,
        ids_col,
        lambda id_lists: {"text": codec.value.decode(id_lists)},
        "text string",
    )


def split_utf8(data: bytes, leaf_bytes: int) -> list[str]:
    """Recursively bisect UTF-8 at character boundaries into chunks of at most ``leaf_bytes``."""
    if len(data) <= leaf_bytes:
        return [data.decode()]
    middle = len(data) // 2
    while _is_continuation_byte(data[middle]):
        middle -= 1
    return split_utf8(data[:middle], leaf_bytes) + split_utf8(data[middle:], leaf_bytes)


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80
