"""Cross-document substring deduplication using suffix automata built from reference shards.

The reference is the corpus itself, and streaming all of it through every shard would be quadratic.
Both sides are therefore prefiltered by fingerprint: reference shards contain only the first
occurrences of potentially duplicated text, and each passage is routed to the shard that may contain
it. The automata then match on the actual words to determine which spans to remove. The most heavily
probed shards are broadcast, up to a byte budget. The other automata are built in the tasks that
their passages are shuffled to.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from daybreak.llm import batches
from daybreak.llm.suffix_automaton import SuffixAutomaton
from daybreak.llm.tiles import map_tiles
from daybreak.llm.words import Words, reduce_sliding_windows, hash_ngrams
from daybreak.operators.joins import MAX_BROADCAST_KEYS, filter_by_keys, salted_join
from daybreak.scratch import release_shuffles, stored

SHARD_WORDS = 16_384
BROADCAST_BYTES = 2 << 20

_BLOCK_BYTES = 4 << 20
_MAX_BROADCAST_SHARDS = 1_024
_MAX_SEGMENT_WINDOWS = 256

# A segment spans consecutive windows that share an anchor (their minimum fingerprint).
_SEGMENT_SCHEMA = "anchor long, content long, id long, start int, end int"
_SPAN_SCHEMA = "id long, version long, start int, end int"


def remove_duplicate_substrings(
    documents: DataFrame,
    window_words: int = 50,
    shard_words: int = SHARD_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` each ``window_words``-word span also found under a smaller ``doc_id``.

    Words are compared without normalisation, and always against the original input texts. The
    remaining text keeps its whitespace. Adds or replaces ``n_words`` (before removal),
    ``n_removed`` and ``removed``, the maximal spans as half-open word ranges. All rows and other
    columns are preserved. Null text stays null, rows with a null id are excluded from matching, and
    rows with the same id are not deduplicated against each other.

    ``broadcast_bytes`` limits the total text size of the broadcast shards. Neither it nor
    ``shard_words`` affects the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    key_cols = [
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("version"),
    ]
    texts = documents.select(*key_cols, "text").dropna()
    passages = stored(
        _build_passages(
            texts, stored(_find_candidate_spans(texts, window_words)), shard_words
        )
    )
    release_shuffles(documents.sparkSession)
    spans = stored(_match_passages(passages, window_words, broadcast_bytes))
    spans_by_doc = spans.groupBy("id", "version").agg(
        collect_set(struct("start", "end")).alias("cuts")
    )

    stats_schema = (
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    )
    retained_cols = documents.drop("n_words", "n_removed", "removed").columns
    passthrough_cols = [
        batches.quoted(name) for name in retained_cols if name != "text"
    ]
    keyed = documents.select(*key_cols, "text", struct(*passthrough_cols).alias("rest"))
    passthrough_schema = keyed.select("rest").schema.toNullable().toDDL()
    can_broadcast = spans.count() <= MAX_BROADCAST_KEYS
    joined = keyed.join(
        broadcast(spans_by_doc) if can_broadcast else spans_by_doc,
        ["id", "version"],
        "left",
    )
    cleaned = batches.map_batches(
        joined, _remove_spans, f"{passthrough_schema}, text string, {stats_schema}"
    )
    ordered_cols = (
        "text" if name == "text" else f"rest.{batches.quoted(name)}"
        for name in retained_cols
    )
    return cleaned.select(*ordered_cols, "n_words", "n_removed", "removed")


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Find word ranges that may duplicate document ``source`` at word offset ``source_start``.

    Identical windows have the same anchor, so only segments whose anchor occurs in multiple
    documents are considered. A segment that occurs in full in an earlier document is mapped to that
    document. The remaining segments are matched window by window.
    """
    segments = stored(
        batches.map_batches(
            texts, lambda batch: segment_windows(batch, window), _SEGMENT_SCHEMA
        )
    )
    anchor_flags = segments.groupBy("anchor").agg(
        (F.min("id") < F.max("id")).alias("shared")
    )
    shared_segments = segments.join(
        stored(anchor_flags.filter("shared").select("anchor")), "anchor", "left_semi"
    )
    segment_matches = stored(_with_first_occurrence(stored(shared_segments)))

    first_occurrences = segment_matches.filter("id = source")
    anchor_flags = first_occurrences.groupBy("anchor").agg(
        (F.min("id") < F.max("id")).alias("shared")
    )
    unresolved = salted_join(
        first_occurrences, anchor_flags.filter("shared"), ["anchor"], "id", "left_semi"
    )
    unresolved_texts = _with_text(
        unresolved.select("id", "anchor", "start", "end"), texts
    )
    windows = stored(
        batches.map_batches(
            unresolved_texts,
            lambda batch: _explode_windows(batch, window),
            _SEGMENT_SCHEMA,
        )
    )
    candidate_spans = segment_matches.unionByName(
        _with_first_occurrence(windows)
    ).filter("source < id")
    return candidate_spans.select("id", "start", "end", "source", "source_start")


def _with_first_occurrence(segments: DataFrame) -> DataFrame:
    """Add the document id and word offset of the first occurrence of each segment's content."""
    first = F.min(struct(col("id").alias("source"), col("start").alias("source_start")))
    sources = segments.groupBy("anchor", "content").agg(first.alias("first"))
    sources = sources.select("anchor", "content", "first.*")
    return salted_join(segments, sources, ["anchor", "content"], "id")


def _with_text(ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each text to its distinct ``ranges``. A text has at most a few ranges per word."""
    fields = struct(*ranges.drop("id").columns)
    ranges_by_doc = stored(
        ranges.groupBy("id").agg(collect_set(fields).alias("ranges"))
    )
    release_shuffles(texts.sparkSession)
    return filter_by_keys(texts, ranges_by_doc.select("id")).join(ranges_by_doc, "id")


def segment_windows(batch: pa.RecordBatch, window: int) -> batches.Columns:
    """Group the sliding windows of each ``text`` into segments, each with a ``content`` hash."""
    words = Words(batch["text"])
    ngram_size = math.ceil(0.4 * window)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    anchors = reduce_sliding_windows(np.minimum, ngram_hashes, window - ngram_size + 1)
    valid_starts = np.flatnonzero(
        words.owners[: len(anchors)] == words.owners[window - 1 :]
    )
    anchors = anchors[valid_starts]
    row_indices = words.owners[valid_starts]
    window_indices = np.arange(len(valid_starts))

    is_boundary = (anchors != np.roll(anchors, 1)) | (
        np.diff(row_indices, prepend=-1) != 0
    )
    run_positions = window_indices - np.maximum.accumulate(window_indices * is_boundary)
    segment_offsets = np.flatnonzero(run_positions % _MAX_SEGMENT_WINDOWS == 0)
    starts = valid_starts[segment_offsets] - words.offsets[row_indices[segment_offsets]]
    return {
        "anchor": anchors[segment_offsets].view(np.int64),
        "content": np.add.reduceat(
            hash_ngrams(ngram_hashes, window, ngram_size)[valid_starts], segment_offsets
        ).view(np.int64),
        "id": batch["id"].take(row_indices[segment_offsets]),
        "start": starts,
        "end": starts + np.diff(segment_offsets, append=len(valid_starts)) + window - 1,
    }


def _explode_windows(batch: pa.RecordBatch, window: int) -> batches.Columns:
    """Explode the segments in ``ranges`` into one segment per window."""
    words, (row_indices, ranges) = Words(batch["text"]), _flatten_struct_lists(
        batch["ranges"]
    )
    ends = np.minimum(ranges["end"], words.counts[row_indices])
    counts = np.maximum(ends - ranges["start"] - window + 1, 0)
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    starts = (ranges["start"] - batches.lengths_to_offsets(counts)[:-1])[
        segment_indices
    ] + np.arange(len(segment_indices))
    content_hashes = hash_ngrams(words.hashes(), window)[
        words.offsets[row_indices[segment_indices]] + starts
    ]
    return {
        "anchor": ranges["anchor"][segment_indices],
        "content": content_hashes.view(np.int64),
        "id": batch["id"].take(row_indices[segment_indices]),
        "start": starts,
        "end": starts + window,
    }


def _build_passages(
    texts: DataFrame, candidate_spans: DataFrame, shard_words: int
) -> DataFrame:
    """Build the reference (``left``) and probe (``right``) passages for each ``shard``."""
    sections = candidate_spans.withColumn(
        "section", floor(col("source_start") / shard_words)
    )
    source_end = col("source_start") + col("end") - col("start")
    section_sizes = sections.groupBy("source", "section").agg(
        (F.max(source_end) - F.min("source_start")).alias("words")
    )
    num_shards = math.ceil(
        (section_sizes.agg(F.sum("words")).first()[0] or 1) / shard_words
    )
    routed = sections.withColumn(
        "shard", pmod(xxhash64("source", "section"), lit(num_shards))
    )
    probe = routed.select("id", "shard", lit(False).alias("left"), "start", "end")
    reference = routed.select("source", "shard", lit(True), "source_start", source_end)

    def extract_passages(batch: pa.RecordBatch) -> batches.Columns:
        words, (row_indices, ranges) = Words(batch["text"]), _flatten_struct_lists(
            batch["ranges"]
        )
        # Clamp to the text length, since ranges may come from a longer text with the same id.
        ranges["end"] = np.minimum(ranges["end"], words.counts[row_indices])
        sorted_ranges = sorted(
            zip(row_indices.tolist(), *(column.tolist() for column in ranges.values()))
        )
        records = [
            (row, shard, left, not left, start, words.passage(row, start, end))
            for (row, shard, left), group in groupby(
                sorted_ranges, key=lambda entry: entry[:3]
            )
            for start, end in _merge_ranges(entry[3:] for entry in group)
        ]
        columns = batches.records_to_columns(
            records, "row", "shard", "left", "right", "start", "text"
        )
        rows = pa.array(columns["row"], pa.int64())
        return columns | {name: batch[name].take(rows) for name in ("id", "version")}

    location_schema = "id long, version long, start int"
    schema = f"shard long, left boolean, right boolean, {location_schema}, text string"
    passages = batches.map_batches(
        _with_text(probe.union(reference), texts), extract_passages, schema
    )
    return passages.withColumn("bytes", octet_length("text"))


def _match_passages(
    passages: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Find duplicate spans by matching each probe passage against its shard's automaton."""

    def build_automaton(reference: pa.Table) -> SuffixAutomaton:
        rows = batches.rows(reference, "id", "text")
        return SuffixAutomaton((doc_id, text.encode().split()) for doc_id, text in rows)

    def match_batch(
        batch: pa.Table, get_automaton: Callable[[int], SuffixAutomaton]
    ) -> batches.Columns:
        rows = batches.rows(batch, "shard", "id", "version", "start", "text")
        matches = (
            (doc_id, version, offset + start, offset + end)
            for shard, doc_id, version, offset, text in rows
            for start, end in get_automaton(shard).repeats(
                doc_id, text.encode().split(), window
            )
        )
        return batches.records_to_columns(matches, "id", "version", "start", "end")

    def build_and_pickle(reference: pa.Table) -> batches.Columns:
        return {
            "shard": reference["shard"][:1],
            "automaton": [pickle.dumps(build_automaton(reference))],
        }

    def build_and_match(reference: pa.Table, probe: pa.Table) -> batches.Columns:
        automaton = build_automaton(reference)
        return match_batch(probe, lambda _: automaton)

    is_broadcast = col("shard").isin(
        _select_broadcast_shards(passages, broadcast_bytes)
    )
    pickled_automata = batches.map_groups(
        passages.filter(is_broadcast & col("left")),
        ["shard"],
        build_and_pickle,
        "shard long, automaton binary",
    )
    automata = passages.sparkSession.sparkContext.broadcast(
        {
            shard: pickle.loads(automaton)
            for shard, automaton in pickled_automata.collect()
        }
    )
    broadcast_matches = batches.map_batches(
        passages.filter(is_broadcast & col("right")),
        lambda batch: match_batch(batch, automata.value.__getitem__),
        _SPAN_SCHEMA,
    )
    load = col("bytes") / _BLOCK_BYTES
    shuffle_passages = passages.filter(~is_broadcast)
    shuffle_matches = map_tiles(
        shuffle_passages,
        ["shard"],
        ["id", "start"],
        load,
        build_and_match,
        _SPAN_SCHEMA,
    )
    return broadcast_matches.union(shuffle_matches)


def _select_broadcast_shards(passages: DataFrame, budget: int) -> list[int]:
    """Greedily select shards by descending probe bytes, keeping reference text within budget."""
    reference_bytes, probe_bytes = (
        F.sum(when(col(side), col("bytes"))) for side in ("left", "right")
    )
    shards = passages.groupBy("shard").agg(
        reference_bytes.alias("size"), probe_bytes.alias("demand")
    )
    selected = []
    for row in (
        shards.orderBy(desc("demand"), "shard").limit(_MAX_BROADCAST_SHARDS).collect()
    ):
        if row.size <= budget:
            selected.append(row.shard)
            budget -= row.size
    return selected


def _remove_spans(batch: pa.RecordBatch) -> batches.Columns:
    words = Words(batch["text"])
    texts = batch["text"].to_pylist()
    removed = [
        list(
            _merge_ranges(sorted((span["start"], span["end"]) for span in spans or ()))
        )
        for spans in batch["cuts"].to_pylist()
    ]
    return {
        "rest": batch["rest"],
        "text": [
            words.without(i, spans) if spans else texts[i]
            for i, spans in enumerate(removed)
        ],
        "n_words": words.counts,
        "n_removed": [sum(end - start for start, end in spans) for spans in removed],
        "removed": removed,
    }


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge sorted ranges that are adjacent or overlapping, and drop empty ones."""
    start = end = 0
    for next_start, next_end in ranges:
        if next_start > end:
            if start < end:
                yield start, end
            start = next_start
        end = max(end, next_end)
    if start < end:
        yield start, end


def _flatten_struct_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and arrays keyed by field name."""
    structs = lists.flatten()
    fields = {
        field.name: np.asarray(structs.field(field.name)) for field in structs.type
    }
    return np.asarray(lists.value_parent_indices()), fields
