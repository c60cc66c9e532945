"""Detect and redact personally identifiable information (PII).

Regexes with validation detect email addresses, IP addresses, card numbers and international phone
numbers. A linear-chain conditional random field (CRF) tags PII with no fixed pattern. It uses only
word shapes ("Xxxx", "ddd-dddd") and a few nearby cue words, so it does not memorise personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from daybreak.llm import batches, crf
from daybreak.llm.words import Words, splitmix64, utf8_bytes

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

# These patterns avoid catastrophic backtracking and run in linear time on any input.
_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9+-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Words that precede or occur within PII. All words in a group map to the same cue feature.
CUE_WORDS = {
    "title": ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sr", "sra"),
    "name": ("name", "nom", "nombre"),
    "phone": (
        "phone",
        "tel",
        "call",
        "fax",
        "mobile",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        "password",
        "passwd",
        "secret",
        "token",
        "key",
        "api_key",
        "apikey",
        "bearer",
    ),
    "street": (
        "street",
        "avenue",
        "road",
        "lane",
        "drive",
        "boulevard",
        "ave",
        "rd",
        "blvd",
    ),
    "sign": ("at", "dot"),
}
_CUES = pa.array(
    [word for group in CUE_WORDS.values() for word in group], pa.large_string()
)
_CUE_GROUPS = np.repeat(
    np.arange(len(CUE_WORDS) + 1), [1, *map(len, CUE_WORDS.values())]
)

_OPENING, _CLOSING = "\"'<[{*", "\"'>]}).,;:!?*#$%&"
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_FEATURE_HASH_BITS = 16
_TRAINING_BATCH_ROWS = 20

# PII is far rarer in a corpus than in the training data, so bias predictions towards non-PII.
_PLAIN_TEXT_LOG_ODDS = 1.0


class Span(NamedTuple):
    """A span of PII in a text, as end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


@dataclass(frozen=True, eq=False)
class Tagger:
    """A fitted CRF with BIO labels: 0 is O; ``2n + 1`` is B and ``2n + 2`` is I of ``kinds[n]``."""

    kinds: list[str]
    chain: crf.LinearChainCRF

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Predict word-aligned PII spans for each text using Viterbi decoding."""
        words = Words(texts)
        feature_tables, context_shapes = _shape_features(words)
        scores = np.zeros((len(words.starts), len(self.chain.transitions)), np.float32)
        for feature_table, shape_ids in zip(feature_tables, context_shapes):
            scores += (
                self.chain.weights.T[feature_table].sum(axis=1).take(shape_ids, axis=0)
            )
        scores[:, 0] += _PLAIN_TEXT_LOG_ODDS
        is_doc_start = np.diff(words.owners, prepend=-1) != 0
        labels = self.chain.best_labels(scores, is_doc_start)

        kind_ids = (labels - 1) // 2
        is_continuation = (
            ~is_doc_start & (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        first_words = np.flatnonzero((labels > 0) & ~is_continuation)
        last_words = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        spans_by_doc = [[] for _ in range(len(texts))]
        for word, start, end in zip(
            first_words, *words.character_spans(first_words, last_words)
        ):
            spans_by_doc[words.owners[word]].append(
                Span(self.kinds[kind_ids[word]], int(start), int(end))
            )
        return spans_by_doc


def train(labelled_df: DataFrame, sample_rows: int = 2_000, seed: int = 0) -> Tagger:
    """Fit a tagger on a seeded sample of at most ``sample_rows`` short labelled texts.

    The input has ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs with
    code point offsets. Rows with null text and spans with a null field are skipped; null ``spans``
    is treated as empty. A tagger trained without any spans predicts none.
    """
    valid_df = labelled_df.select("text", "spans").dropna(subset="text")
    sample_df = valid_df.orderBy(xxhash64("text", lit(seed)), "spans").limit(
        sample_rows
    )
    samples = [
        (
            text,
            [
                Span(s.kind, s.start, s.end)
                for s in spans or ()
                if s and None not in tuple(s)
            ],
        )
        for text, spans in sample_df.collect()
    ]
    return fit(samples)


def fit(samples: list[tuple[str, list[Span]]]) -> Tagger:
    """Fit a tagger on ``(text, spans)`` pairs."""
    kinds = sorted({span.kind for _, spans in samples for span in spans})
    chunks = (
        samples[start : start + _TRAINING_BATCH_ROWS]
        for start in range(0, len(samples), _TRAINING_BATCH_ROWS)
    )
    training_batches = [
        batch
        for chunk in chunks
        if len((batch := _build_training_batch(chunk, kinds)).labels)
    ]
    return Tagger(
        kinds,
        crf.fit(
            training_batches,
            2 * len(kinds) + 1,
            1 << _FEATURE_HASH_BITS,
            epochs=4,
            rate=0.6,
        ),
    )


def find(documents: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``pii_spans``: the PII detected in each full text, sorted by start and then kind.

    Every valid regex match is included with ``by_pattern`` set. The tagger's spans are added unless
    matches already cover them. A null or empty text has no spans. No shuffle is needed, duplicate
    rows are preserved, and an existing ``pii_spans`` column is overwritten.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(texts: pa.Array) -> batches.Columns:
        return {
            "pii_spans": list(
                map(all_spans, texts.to_pylist(), broadcast_tagger.value.tag(texts))
            )
        }

    return batches.with_derived_columns(
        documents, text, detect_batch, f"pii_spans {SPANS_TYPE}"
    )


def redact(documents: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace only the spans that ``find`` detects with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the earliest span's placeholder. A null text stays null.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: pa.Array) -> batches.Columns:
        tagged_texts = zip(texts.to_pylist(), broadcast_tagger.value.tag(texts))
        return {
            text: [
                raw and _mask_spans(raw, all_spans(raw, tags))
                for raw, tags in tagged_texts
            ]
        }

    redacted_df = batches.with_derived_columns(
        documents, text, redact_batch, f"{batches.quoted(text)} string"
    )
    return redacted_df.select(*map(batches.quoted, documents.columns))


def all_spans(text: str | None, tagged: list[Span]) -> list[Span]:
    """Return the regex matches plus any tagged spans they do not cover, trimmed of punctuation."""
    spans = [*_find_email_spans(text or ""), *_find_number_spans(text or "")]
    if tagged:
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        for kind, start, end, _ in tagged:
            start = end - len(text[start:end].lstrip(_OPENING))
            end = start + len(text[start:end].rstrip(_CLOSING))
            if not covered[start:end].all():
                spans.append(Span(kind, start, end))
    ranks = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        spans, key=lambda s: (s.start, ranks.get(s.kind, len(ranks)), s.kind, s.end)
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        start = cursor + len(text[cursor:at_index].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.end() if start < at_index else at_index
        if start < at_index:
            yield Span("email", start, domain.end(), True)


def _find_number_spans(text: str) -> Iterator[Span]:
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in detectors:
            for match in pattern.finditer(text, *numeric_run.span()):
                if is_valid(match[0]):
                    yield Span(kind, *match.span(), True)


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _build_training_batch(
    samples: list[tuple[str, list[Span]]], kinds: list[str]
) -> crf.TrainingBatch:
    words = Words(pa.array([text for text, _ in samples]))
    word_indices = np.arange(len(words.starts))
    starts, ends = words.character_spans(word_indices, word_indices)
    labels = np.zeros(len(word_indices), int)
    for doc_index, (_, spans) in enumerate(samples):
        for span in spans:
            span_words = word_indices[
                (words.owners == doc_index) & (starts < span.end) & (ends > span.start)
            ]
            labels[span_words] = 2 * kinds.index(span.kind) + 2
            labels[span_words[:1]] -= 1
    feature_ids = np.hstack(
        [table[shape_ids] for table, shape_ids in zip(*_shape_features(words))]
    )
    features = crf.SparseFeatures(
        np.repeat(word_indices, feature_ids.shape[1]), feature_ids.ravel()
    )
    return crf.TrainingBatch(features, labels, np.diff(words.owners, prepend=-1) != 0)


def _shape_features(words: Words) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return, per context offset, the feature ids by shape and the neighbour's shape id by word.

    The last shape id is padding for positions outside the text.
    """
    vocab, vocab_ids = words.dictionary
    shape_hashes = _hash_word_shapes(vocab)
    _, unique_indices, shape_ids = np.unique(
        shape_hashes.sum(axis=1), return_index=True, return_inverse=True
    )
    shape_hashes, shape_ids = (
        np.pad(shape_hashes[unique_indices], [(0, 1), (0, 0)]),
        shape_ids[vocab_ids],
    )

    radius = max(_CONTEXT_OFFSETS)
    positions = np.arange(len(vocab_ids)) + radius * (words.owners + 1)
    padded = np.full(len(vocab_ids) + radius * len(words.offsets), len(unique_indices))
    padded[positions] = shape_ids
    feature_tables = [
        splitmix64(shape_hashes + np.uint64(radius + n)) >> (64 - _FEATURE_HASH_BITS)
        for n in _CONTEXT_OFFSETS
    ]
    return [table.astype(int) for table in feature_tables], [
        padded[positions + n] for n in _CONTEXT_OFFSETS
    ]


def _hash_word_shapes(vocab: pa.Array) -> np.ndarray:
    """Hash each word's shape features, both in full and with character class runs collapsed."""
    data, offsets = utf8_bytes(vocab)
    starts, lengths = offsets[:-1], np.diff(offsets)
    classes = _byte_classes()[data]

    def hash_shapes(class_codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        shape_starts = np.cumsum(sizes) - sizes
        positions = (
            np.arange(len(class_codes)) - np.repeat(shape_starts, sizes)
        ).astype(np.uint64)
        return np.add.reduceat(splitmix64(positions << 8 | class_codes), shape_starts)

    def count_class(symbol: str) -> np.ndarray:
        return np.add.reduceat(classes == ord(symbol), starts, dtype=np.int64)

    is_run_start = classes != np.roll(classes, 1)
    is_run_start[starts] = True
    run_counts = np.add.reduceat(is_run_start, starts, dtype=np.int64)
    digit_counts = count_class("d")
    class_flags = (
        (digit_counts > 0)
        + 2 * (count_class("x") > 0)
        + 4 * (count_class("X") > 0)
        + 8 * (count_class("@") > 0)
    )
    normalised = pc.ascii_lower(pc.ascii_trim(vocab, f"({_OPENING}{_CLOSING}="))
    cue_groups = _CUE_GROUPS[
        np.asarray(pc.index_in(normalised, _CUES).fill_null(-1)) + 1
    ]
    features = [
        hash_shapes(classes, lengths),
        hash_shapes(classes[is_run_start], run_counts),
        class_flags + 16 * np.minimum(lengths // 4, 8),
        class_flags + 16 * np.minimum(run_counts // 2, 6),
        class_flags + 16 * np.minimum(digit_counts, 20),
        classes[starts] + 256 * classes[offsets[1:] - 1].astype(int),
        cue_groups,
        cue_groups * 256 + classes[starts],
    ]
    salted = (
        splitmix64(feature.astype(np.uint64)) + np.uint64(n)
        for n, feature in enumerate(features)
    )
    return splitmix64(np.column_stack(list(salted)))


def _byte_classes() -> np.ndarray:
    """Map A-Z to X, a-z and non-ASCII bytes to x, digits to d, and other bytes to themselves."""
    classes = np.arange(256, dtype=np.uint8)
    for first, last, symbol in ("AZX", "azx", "09d", "\x80\xffx"):
        classes[ord(first) : ord(last) + 1] = ord(symbol)
    return classes
