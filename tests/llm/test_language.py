"""Tests for language identification on held-out documents and code-switched text."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybreak.llm import language, reports


@pytest.fixture(scope="module")
def model(spark, sample):
    return language.train(
        reports.read(spark, sample, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def held_out(sample):
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    return [row for row in rows if row["doc_id"] % 2]


def test_predicts_language_of_held_out_documents(model, held_out):
    predicted = model.predict(pa.array([row["text"] for row in held_out]))["lang_pred"]
    assert (predicted == [row["lang"] for row in held_out]).mean() > 0.98


def test_detects_language_spans_in_code_switched_text(model, held_out):
    long_docs = [row for row in held_out if len(row["text"].split()) > 100]
    sampled_docs = random.Random(1).sample(long_docs, 200)
    parts = [
        (" ".join(row["text"].split()[60:72]) + " ", row["lang"])
        for row in sampled_docs
    ]
    text = "".join(part for part, _ in parts)
    labels = [lang for part, lang in parts for _ in part]
    (spans,) = model.predict(pa.array([text]))["lang_spans"].to_pylist()
    assert all(text[span["end"]] == " " != text[span["start"]] for span in spans)
    num_correct = sum(
        labels[span["start"] : span["end"] + 1].count(span["lang"]) for span in spans
    )
    assert num_correct / len(text) > 0.92


def test_learned_transitions_favour_same_language(model):
    assert model.chain.transitions.argmax(axis=1).tolist() == list(
        range(len(model.languages))
    )


def test_identify_handles_edge_cases(spark, model):
    # Includes synthetic German text, both short and very long.
    texts = [
        None,
        "",
        "12 !? ½ 😀",
        "der und für",
        "der und für",
        "sich nicht " * 100_000,
        "語",
    ]
    df = spark.createDataFrame(
        [(text, "stale") for text in texts], "text string, score string"
    )
    result = language.identify(df, model).drop("text").collect()
    assert list(map(tuple, result[:3])) == [("und", 0.0, [])] * 3
    assert [row.lang_pred for row in result[3:6]] == ["de"] * 3
    assert result[6].lang_pred in model.languages and all(
        0 < row.score <= 1 for row in result[3:]
    )
    assert language.identify(df.limit(0), model).collect() == []


def test_predicts_undetermined_without_labelled_text(spark):
    invalid_rows = [("words", None), (None, "en"), ("1", "en")]
    df = spark.createDataFrame(invalid_rows, "text string, lang string")
    result = language.identify(df, language.train(df)).collect()
    assert {(row.lang_pred, row.score) for row in result} == {("und", 0.0)}
