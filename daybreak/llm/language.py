"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, its prefixes and suffixes, and its membership in each
language's lexicon of frequent words. Labels are per document, so transitions are learned by
concatenating runs of words from different documents to simulate code-switching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, pmod, xxhash64

from daybreak.llm import batches, crf
from daybreak.llm.sampling import excerpt
from daybreak.llm.words import Words, code_points, utf8_bytes

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

_FEATURE_HASH_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_WORDS = 100
_MEAN_RUN_WORDS = 25
_SEQUENCE_WORDS = 100
_STEP_WORDS = 2_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted CRF with its language labels and a lexicon of frequent words per language."""

    languages: list[str]
    lexicons: list[pa.Array]
    chain: crf.LinearChainCRF

    @property
    def is_trained(self) -> bool:
        """Whether the model was fitted on any labelled text."""
        return self.languages != [UNDETERMINED_LANGUAGE]

    def predict(self, texts: pa.Array) -> batches.Columns:
        """Compute the columns that ``identify`` adds for one batch of texts."""
        words = Words(texts)
        vocab, vocab_ids, word_indices = _normalise_words(words)
        doc_indices = words.owners[word_indices]
        is_doc_start = np.diff(doc_indices, prepend=-1) != 0
        scores = self.chain.scores(_extract_features(vocab, self.lexicons), len(vocab))
        probs = self.chain.marginals(scores[vocab_ids], is_doc_start)

        expected_counts = np.column_stack(
            [np.bincount(doc_indices, p, len(texts)) for p in probs.T]
        )
        word_counts = np.bincount(doc_indices, minlength=len(texts))
        languages = np.array(self.languages, object)
        predicted = np.where(
            word_counts > 0,
            languages[expected_counts.argmax(axis=1)],
            UNDETERMINED_LANGUAGE,
        )
        word_fraction = np.minimum(
            expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1.0
        )

        labels = probs.argmax(axis=1)
        is_span_start = is_doc_start | (np.diff(labels, prepend=-1) != 0)
        start, end = words.character_spans(
            word_indices[is_span_start], word_indices[np.roll(is_span_start, -1)]
        )
        spans = pa.StructArray.from_arrays(
            [start, end, pa.array(languages[labels[is_span_start]], pa.string())],
            ["start", "end", "lang"],
        )
        span_offsets = np.searchsorted(
            doc_indices[is_span_start], np.arange(len(texts) + 1)
        )
        return {
            "lang_pred": predicted,
            "score": np.where(predicted == UNDETERMINED_LANGUAGE, 0.0, word_fraction),
            "lang_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }


def train(
    labelled_df: DataFrame,
    sample_documents: int = 1_600,
    excerpt_chars: int = 500,
    text: str = "text",
    label: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a seeded, stratified sample of the rows with a non-null text and label.

    The limit of ``sample_documents`` distinct texts is split equally among the languages, and each
    text contributes one excerpt of ``excerpt_chars`` from a random offset. No other column is read.
    If there are no usable rows, the model always predicts ``und``. Raises ``ValueError`` for more
    than ``MAX_LANGUAGES`` distinct labels.
    """
    valid_df = labelled_df.select(
        col(label).alias("lang"), col(text).alias("text")
    ).dropna()
    num_languages = valid_df.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has {num_languages} values, more than {MAX_LANGUAGES} languages"
        )
    docs_per_language = max(sample_documents // max(num_languages, 1), 1)

    # Keep only the lowest-hash row in each of a fixed number of buckets to reduce shuffle size.
    sample_hash = xxhash64("text", lit(seed))
    excerpts_df = valid_df.withColumns(
        {"draw": sample_hash, "text": excerpt("text", excerpt_chars, sample_hash)}
    )
    sample_df = (
        excerpts_df.filter(col("text").rlike(r"\p{L}"))
        .groupBy("lang", pmod("draw", lit(docs_per_language)))
        .agg(min_by("text", "draw").alias("text"))
    )
    return fit(sorted(map(tuple, sample_df.select("lang", "text").collect())), seed)


def fit(samples: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit a model on ``(language, text)`` pairs."""
    languages = sorted({language for language, _ in samples}) or [UNDETERMINED_LANGUAGE]
    words = Words(pa.array([text for _, text in samples], pa.string()))
    vocab, vocab_ids, word_indices = _normalise_words(words)
    labels = np.array([languages.index(name) for name, _ in samples], int)[
        words.owners[word_indices]
    ]

    lexicons = []
    for language_id in range(len(languages)):
        counts = np.bincount(vocab_ids[labels == language_id], minlength=len(vocab))
        top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        lexicons.append(vocab.take(top_ids[counts[top_ids] > 1]))

    rng = np.random.default_rng(seed)
    run_ids = np.cumsum(rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
    shuffled_indices = np.argsort(rng.random(len(labels) + 1)[run_ids], kind="stable")
    training_batches = []
    for start in range(0, len(shuffled_indices), _STEP_WORDS):
        batch_indices = shuffled_indices[start : start + _STEP_WORDS]
        features = _extract_features(vocab.take(vocab_ids[batch_indices]), lexicons)
        is_sequence_start = np.arange(len(batch_indices)) % _SEQUENCE_WORDS == 0
        training_batches.append(
            crf.TrainingBatch(features, labels[batch_indices], is_sequence_start)
        )
    chain = crf.fit(
        training_batches,
        len(languages),
        (1 << _FEATURE_HASH_BITS) + len(languages),
        epochs=2,
        rate=0.2,
    )
    return LanguageModel(languages, lexicons, chain)


def identify(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of every word and add three columns, without a shuffle.

    ``lang_pred`` is the language with the highest expected word count, with ties broken by name,
    and ``score`` is its expected fraction of the words. ``lang_spans`` lists runs of words in the
    same language as end-exclusive code point offsets. A text that is null or has no letters gets
    ``und``, 0 and no spans. Duplicate rows are preserved, and existing columns with these three
    names are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    # Memory per word grows with the number of languages, so scale the batch size down to match.
    batch_bytes = 4 * batches.BATCH_BYTES // max(len(model.languages), 4)
    return batches.with_derived_columns(
        documents,
        text,
        lambda t: broadcast_model.value.predict(t),
        _PREDICTION_SCHEMA,
        batch_bytes,
    )


def _normalise_words(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase the words, strip non-letters and dictionary-encode the result.

    Returns the vocabulary, then the vocabulary ids and original indices of the words that contain
    at least one letter.
    """
    raw_vocab, vocab_ids = words.dictionary
    lowercased = pc.utf8_lower(raw_vocab)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_letters), r"\PL+", ""
    )
    encoded = pc.replace_with_mask(
        lowercased, has_non_letters, stripped
    ).dictionary_encode()
    vocab_ids = np.asarray(encoded.indices)[vocab_ids]
    word_indices = np.flatnonzero(
        np.asarray(pc.binary_length(encoded.dictionary))[vocab_ids]
    )
    return encoded.dictionary, vocab_ids[word_indices], word_indices


def _extract_features(words: pa.Array, lexicons: list[pa.Array]) -> crf.SparseFeatures:
    char_codes = code_points(utf8_bytes(words)[0].tobytes().decode())
    lengths = np.asarray(pc.utf8_length(words))
    offsets = batches.lengths_to_offsets(lengths)
    char_to_word = np.repeat(np.arange(len(lengths)), lengths)

    def to_feature_ids(hashes: np.ndarray, feature_type: int) -> np.ndarray:
        return (
            (hashes ^ (hashes >> 15)) + np.uint32(feature_type)
        ) * _HASH_MULTIPLIER >> (32 - _FEATURE_HASH_BITS)

    features = []
    ngram_hashes = np.zeros(len(char_codes) + 1, np.uint32)
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = (ngram_hashes[:-1] + char_codes[n - 1 :]) * _HASH_MULTIPLIER
        if n <= _LONGEST_NGRAM:
            ngram_starts = np.flatnonzero(
                char_to_word[n - 1 :] == char_to_word[: len(ngram_hashes)]
            )
            features.append(
                (
                    char_to_word[ngram_starts],
                    to_feature_ids(ngram_hashes[ngram_starts], 0),
                )
            )
        eligible_words = np.flatnonzero(lengths >= n)
        features.append(
            (eligible_words, to_feature_ids(ngram_hashes[offsets[eligible_words]], 1))
        )
        features.append(
            (
                eligible_words,
                to_feature_ids(ngram_hashes[offsets[eligible_words + 1] - n], 2),
            )
        )
    for language_id, lexicon in enumerate(lexicons):
        matched_words = np.flatnonzero(pc.is_in(words, lexicon))
        features.append(
            (
                matched_words,
                np.full(len(matched_words), (1 << _FEATURE_HASH_BITS) + language_id),
            )
        )
    return crf.SparseFeatures(*map(np.concatenate, zip(*features)))
