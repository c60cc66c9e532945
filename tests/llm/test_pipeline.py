"""Per-stage and end-to-end tests for the corpus pipeline. All documents are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from daybreak.session import run_in_parallel

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "ing", "wh", "ly", "ough"],
    "de": ["sch", "ung", "ö", "keit", "pf"],
}


def generate_rows():
    rng = random.Random(1)

    def make_text(lang, num_words):
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
        )

    rows = [
        (n, make_text(lang, 80), lang, "abc"[n % 3])
        for n, lang in enumerate(["en", "de"] * 30)
    ]
    rows += [
        (100, None, "en", "a"),
        (101, "", "en", "a"),
        (102, "12 34 !!", None, None),
        (103, rows[0][1], "en", "b"),
        (104, rows[1][1] + " schö", "de", "b"),
        (
            105,
            f"{make_text('de', 40)} kim@example.org {make_text('de', 40)}",
            None,
            None,
        ),
        (106, make_text("en", 9_000), "en", "c"),
        (None, make_text("en", 80), "en", "a"),
        rows[3],
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


ROWS = generate_rows()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Collect each stage's output for ``ROWS`` and the full pipeline's output for empty input."""
    conflicting_cols = dict.fromkeys(["score", "digest", "token_ids"], lit("mine"))
    docs_df = spark.createDataFrame(ROWS, SCHEMA).withColumns(conflicting_cols)
    folder = tmp_path_factory.mktemp("corpus")

    def run_stages():
        df, results = docs_df, {}
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, df, str(folder)).write.parquet(str(folder / name))
            df = spark.read.parquet(str(folder / name))
            results[name] = df.collect()
        return results

    def run_on_empty():
        docs_df.limit(0).write.parquet(str(folder / "documents.parquet"))
        return corpus_pipeline.run(spark, str(folder)).collect()

    results, empty_result = run_in_parallel(
        spark, lambda run: run(), [run_stages, run_on_empty]
    )
    return results | {"nothing": empty_result}


def ids(rows):
    return Counter(row[0] for row in rows)


def test_language_id_drops_unidentified_texts_and_fills_missing_labels(runs):
    assert ids(ROWS) - ids(runs["language_id"]) == Counter([100, 101, 102])
    assert [row.lang for row in runs["language_id"] if row.doc_id == 105] == ["de"]


def test_language_id_keeps_valid_texts_when_corpus_is_unlabelled(spark):
    unlabelled_df = spark.createDataFrame(ROWS, SCHEMA).withColumn(
        "lang", lit(None).cast("string")
    )
    result = corpus_pipeline.keep_identified(spark, unlabelled_df, "").collect()
    assert ids(ROWS) - ids(result) == Counter([100, 101, 102])
    assert {row.lang for row in result} == {"und"}


def test_downstream_stages_handle_null_and_empty_text(spark):
    rows = [(1, None, None, None, None), (2, "", None, "a", 0), *[(None,) * 5] * 2]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumn("digest", lit("mine"))
    stages = [stage for _, stage in corpus_pipeline.STAGES[1:]]
    deduplicated, redacted, mixed, encoded = run_in_parallel(
        spark, lambda stage: stage(spark, docs_df, "").collect(), stages
    )
    assert Counter(deduplicated) == Counter(redacted) == Counter(rows) and mixed == []
    assert [(row.token_ids, row.round_trip) for row in encoded] == [([], True)] * 4


def test_removes_repeated_rows_and_exact_and_near_duplicates(runs):
    assert ids(runs["language_id"]) - ids(runs["near_duplicates"]) == Counter(
        [3, 103, 104]
    )


def test_redaction_changes_only_documents_with_pii(runs):
    (changed,) = Counter(runs["personal_data"]) - Counter(runs["near_duplicates"])
    assert changed.text == ROWS[65][1].replace("kim@example.org", "[EMAIL]")
    assert changed.n_chars == len(changed.text)


def test_source_mix_upsamples_word_count_by_50_percent(runs):
    before, after = (
        sum(len(row.text.split()) for row in runs[name])
        for name in ("personal_data", "source_mix")
    )
    assert after == pytest.approx(1.5 * before, rel=0.1)
    assert set(runs["source_mix"]) <= set(runs["personal_data"])
    assert tuple(runs["source_mix"][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_every_mixed_row_is_encoded(runs, tokenizer):
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in runs["bpe"]
    )
    assert decoded == Counter((row.doc_id, row.text) for row in runs["source_mix"])
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in runs["bpe"]
    )


def test_empty_input_returns_no_rows(runs):
    assert runs["nothing"] == []
