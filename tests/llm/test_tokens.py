"""Test encoding, decoding and prefix token counts against the tokenizers library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from daybreak.llm import bpe
from daybreak.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    prefix_token_count,
    truncate,
)
from daybreak.llm.vocabulary import Vocabulary

# Synthetic fragments that exercise every pre-tokenization and merge rule when concatenated.
FRAGMENTS = (
    *(
        "a",
        "aaaa",
        "the",
        "ing",
        "re",
        "ll",
        "s",
        "'",
        "'re",
        "'ll",
        "'s",
        "0",
        "2024",
        "!",
        "==",
    ),
    *(" ", " ", "   ", "\n", "\n\n", "\t", "\r\n", "\x00", "\x1c", "\x85", "\xa0", " "),
    *("é", "ß", "語", "😀", "½", "́", "<|endoftext|>", "<|", "|>"),
)
LONG_REPETITIVE_TEXTS = (
    "a" * 3001,
    "ab" * 900,
    " " * 999 + "x",
    "\n" * 777,
    "語😀" * 300,
    "=" * 2049,
    "0" * 999,
)


def generate_texts(count, max_fragments):
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def encode_texts(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def test_batch_encoding_matches_reference(vocabulary, tokenizer):
    texts = [*generate_texts(2000, 12), *LONG_REPETITIVE_TEXTS, ""]
    assert bpe.Codec(vocabulary).encode(texts).to_pylist() == encode_texts(
        tokenizer, texts
    )


def test_unicode_character_classes_match_reference(vocabulary, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x33500, 7), 0xE0100, 0x10FFFF]
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points[::3]
    ]
    assert bpe.Codec(vocabulary).encode(texts).to_pylist() == encode_texts(
        tokenizer, texts
    )


@pytest.mark.parametrize("leaf_bytes", [61, 400])
def test_chunked_encoding_matches_whole_text_encoding(
    vocabulary, tokenizer, leaf_bytes
):
    codec = bpe.Codec(vocabulary)
    texts = [*generate_texts(12, 900), *LONG_REPETITIVE_TEXTS]
    for text, expected in zip(texts, encode_texts(tokenizer, texts)):
        chunks = codec.encode(bpe.split_utf8(text.encode(), leaf_bytes))
        assert (
            codec.concatenate([np.asarray(chunk.values) for chunk in chunks]).tolist()
            == expected
        )


def test_decoding_arbitrary_ids_matches_reference(vocabulary, tokenizer):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(300), 50256, 60000], k=n % 9) for n in range(500)]
    decoded = bpe.Codec(vocabulary).decode(pa.array([*id_lists, None, [None, -1, 64]]))
    assert decoded == [
        *tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_round_trip_preserves_all_rows_and_other_columns(spark, vocabulary, tokenizer):
    long_text = "".join(generate_texts(60, 300))
    texts = [None, "", "short", long_text, long_text, "x" * 40_001]
    rows = [
        (n % 3 or None, text, "mine", "stale", 7) for n, text in enumerate(texts)
    ] * 2
    schema = "id int, text string, rest string, token_ids string, `a.b` int"
    df = spark.createDataFrame(rows, schema)
    result = bpe.decode(bpe.encode(df, vocabulary, leaf_bytes=3000), vocabulary)
    assert result.columns == ["id", "rest", "a.b", "token_ids", "text"]
    expected = [
        (n, "mine", 7, *encode_texts(tokenizer, [t or ""]), t or "")
        for n, t, *_ in rows
    ]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_prefix_counts_match_encoding_each_prefix(vocabulary, tokenizer):
    texts = [
        *generate_texts(1500, 10),
        *(text[:150] for text in LONG_REPETITIVE_TEXTS),
        "",
    ]
    for text, prefix_counts in zip(texts, PrefixCounter(vocabulary).tables(texts)):
        prefixes = (text[:length] for length in range(len(text) + 1))
        assert prefix_counts.tolist() == [
            len(ids) for ids in encode_texts(tokenizer, prefixes)
        ], text


def test_token_budgets_and_truncation_use_prefix_counts(spark, vocabulary, tokenizer):
    texts = [
        None,
        "",
        "An international affair",
        "An international affair",
        "word " * 20_000,
    ]
    df = spark.createDataFrame(
        [(t, "stale") for t in texts], "text string, n_tokens string"
    )
    prefix_counts = col("prefix_tokens")
    rows = (
        count_tokens(df, vocabulary, budgets=[0, 2], keep_table=True)
        .withColumn("cut", truncate(col("text"), prefix_counts, lit(2)))
        .select(
            "n_tokens",
            "fitting_chars",
            "cut",
            prefix_token_count(prefix_counts, lit(13)),
        )
        .collect()
    )
    # Counts are not monotonic: the partial word exceeds the budget, but the complete word fits.
    partial_token_count = len(encode_texts(tokenizer, ["An internatio"])[0])
    assert partial_token_count > 2
    assert list(map(tuple, rows)) == [
        (0, [0, 0], None, 0),
        (0, [0, 0], "", 0),
        *[(3, [0, 16], "An international", partial_token_count)] * 2,
        (20_001, [0, 9], "word word", 3),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = spark.createDataFrame([], "text string")
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    assert count_tokens(empty_df, vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
