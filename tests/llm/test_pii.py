"""Tests for PII detection with regex patterns and the trained tagger. All PII is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybreak.llm import pii, reports
from daybreak.llm.pii_examples import generate_labelled_table, generate_labelled_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_matches(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            int(c) for n, digit in enumerate(digits) for c in str(digit * (1 + n % 2))
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
            "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span(), True) for k, m in matches if is_valid(k, m[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def tagger(spark, sample):
    docs_df = reports.read(spark, sample, "documents")
    return pii.train(generate_labelled_table(docs_df.filter("doc_id % 2 = 0")))


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(9)
    fragments = [
        *"@@..  -+_()é\n",
        "a",
        "b.c",
        "1",
        "0007",
        "256",
        "1.2.3",
        "+1 555",
        "4111 1111",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        expected = find_reference_matches(text)
        assert pii.all_spans(text, []) == expected, text
        seen_kinds.update(span[0] for span in expected)
    assert seen_kinds == set(PATTERNS)


def test_tags_pii_in_held_out_examples(tagger):
    examples = generate_labelled_texts([], 700, seed=1)
    tagged = tagger.tag(pa.array([text for text, _ in examples]))
    detected = [
        {s[:3] for s in pii.all_spans(row[0], tags)}
        for row, tags in zip(examples, tagged)
    ]
    num_correct = sum(
        expected[:3] in spans for (_, (expected,)), spans in zip(examples, detected)
    )
    assert num_correct > 0.9 * len(examples) and num_correct > 0.9 * sum(
        map(len, tagged)
    )


def test_no_false_positives_on_held_out_text(tagger, sample):
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    clean_texts = [
        row["text"]
        for row in rows
        if row["doc_id"] % 2 and not re.search(r"\d", row["text"])
    ]
    assert len(clean_texts) > 300 and not any(tagger.tag(pa.array(clean_texts)))


def test_redacts_pii_and_handles_edge_cases(spark, tagger):
    long_text = "a" * 300_000 + " " + "9" * 300_000
    cases = [
        ("😀 ask Dr. Mira Okonkwo on (555) 010-4477.", "😀 ask Dr. [NAME] on [PHONE]."),
        ("to jürgen.b@example.org from 192.0.2.7 now", "to [EMAIL] from [IP] now"),
        *[("pay 4111 1111 1111 1111 by 2031-04-05", "pay [CARD] by 2031-04-05")] * 2,
        *(
            (text, text)
            for text in (None, "", "not 4111111111111112 or 192.0.2.777 at all")
        ),
    ]
    schema = "text string, pii_spans string"
    df = spark.createDataFrame([(text, "mine") for text, _ in cases], schema)
    assert pii.redact(df, tagger).collect() == [
        (redacted, "mine") for _, redacted in cases
    ]
    assert pii.redact(df.limit(0), tagger).collect() == []

    result = pii.find(
        df.union(spark.createDataFrame([(long_text, "")], schema)), tagger
    ).collect()
    assert result[0].pii_spans == [("name", 10, 22, False), ("phone", 26, 40, False)]
    assert result[1].pii_spans[:2] == [("email", 3, 23, False), ("email", 5, 23, True)]
    assert result[1].pii_spans[2:] == [("ip", 29, 38, True)]
    assert result[4].pii_spans == [] and not any(
        span.by_pattern for span in result[-1].pii_spans
    )


def test_tagger_trained_without_valid_examples_finds_no_spans(spark):
    invalid_rows = [(None, None), ("", None), ("text", [None, (None, 0, 4, False)])]
    tagger = pii.train(
        spark.createDataFrame(invalid_rows, f"text string, spans {pii.SPANS_TYPE}")
    )
    assert tagger.tag(pa.array(["call (555) 010-4477", None])) == [[], []]
