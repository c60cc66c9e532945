"""Test the whole-table reports on the sample corpus against SQL and the tokenizers library."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from daybreak.llm import pii, reports
from tests.llm.corpora import split_words
from tests.llm.test_pii import find_reference_matches
from tests.support import assert_same_table, run_sql

EXACT_REPORTS = (
    "repeated_passages",
    "document_classes",
    "embedding_duplicates",
    "nearest_neighbours",
)
OTHER_REPORTS = (
    "predicted_languages",
    "token_round_trips",
    "token_budgets",
    "personal_data",
    "source_mix",
)


@pytest.fixture(scope="module")
def runs(spark, sample):
    def run_report(name):
        return getattr(reports, name)(spark, sample).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_report, name)
            for name in (*EXACT_REPORTS, *OTHER_REPORTS)
        }


@pytest.fixture(scope="module")
def beside_documents(runs, sample):
    documents = (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    )

    def zip_with_report(name):
        return zip(
            documents, runs[name].result().sort_by("doc_id").to_pylist(), strict=True
        )

    return zip_with_report


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_reference_sql(runs, sample, name):
    assert_same_table(
        runs[name].result(), run_sql(reports.get_reference_sql(name), sample)
    )


def test_language_prediction_accuracy_on_held_out_documents(beside_documents):
    pairs = list(beside_documents("predicted_languages"))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1) for _, row in pairs
    )
    correct = [
        row["lang_pred"] == document["lang"]
        for document, row in pairs
        if row["held_out"]
    ]
    assert sum(correct) > 0.98 * len(correct)


def test_token_digests_and_counts_match_reference_tokenizer(
    beside_documents, tokenizer
):
    budget_rows = (row for _, row in beside_documents("token_budgets"))
    for (document, row), budget_row in zip(
        beside_documents("token_round_trips"), budget_rows
    ):
        text = document["text"]
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(row.values())[1:] == [
            len(ids),
            digest(",".join(map(str, ids))),
            digest(text),
        ]
        assert list(budget_row.values())[1:4] == [
            len(text.encode()),
            len(ids),
            len(ids) > 512,
        ]


def test_pii_pattern_matches_are_counted_and_included_in_spans(beside_documents):
    for document, row in beside_documents("personal_data"):
        matches = [
            "{}:{}:{}".format(*match)
            for match in find_reference_matches(document["text"])
        ]
        assert row["base_sha256"] == digest(",".join(matches))
        assert set(matches) <= set(row["spans"].split(","))
        assert sum(row[f"n_{kind}"] for kind in pii.PATTERN_KINDS) == len(matches)


def test_source_mix_is_within_tolerance_of_targets(runs, beside_documents):
    for document, row in beside_documents("source_mix"):
        assert row["size"] == len(split_words(document["text"])) >= row["taken"] / 2
    mix = runs["source_mix"].result().to_pandas()
    by_source = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    assert by_source.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        by_source.taken - by_source.target
    ).abs().max() < 0.001 * by_source.target.min()
