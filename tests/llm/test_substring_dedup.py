"""Test substring deduplication against a brute-force sliding-window lookup."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from daybreak.llm.substring_dedup import remove_duplicate_substrings, segment_windows
from daybreak.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    collect_in_parallel,
    apply_random_edits,
    to_sorted_tuples,
    generate_words,
    split_words,
)

PASSAGE = " ".join(f"p{n}" for n in range(50))


def generate_documents():
    rng = random.Random(6)
    page = generate_words(rng, 400)
    notice = generate_words(rng, 70)
    book = generate_words(rng, 30_000)
    texts = [apply_random_edits(rng, page, rng.randrange(9)) for _ in range(40)]
    texts += [
        generate_words(rng, n) + notice[n % 30 :] + generate_words(rng, 60 - n)
        for n in range(60)
    ]
    texts += [["x"] * 700, ["x"] * 49, ["x"] * 51]
    texts += [["x", "y"] * 90, ["y", "x"] * 30, generate_words(rng, 60) * 3]
    texts += [
        book,
        apply_random_edits(rng, book, 200),
        book[9_000:9_050],
        book[100:149],
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in texts] + [
        None,
        "",
        " ",
    ]
    rows = list(zip(rng.sample(range(10**12), len(texts)), texts))
    whitespace_rows = [
        (-2, f"{PASSAGE} end"),
        (-1, f" Keep\tthis:\n{PASSAGE}\n\nand  this.\n"),
    ]
    edge_case_rows = [(None, PASSAGE), (rows[5][0], texts[70]), (7, PASSAGE.upper())]
    return [*rows, *rows[:3], *whitespace_rows, *edge_case_rows]


def find_duplicate_positions(doc_id, words, first_doc_ids, window_size):
    windows = (
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    )
    starts = (
        i
        for i, window in enumerate(windows)
        if first_doc_ids.get(window, doc_id) < doc_id
    )
    return {pos for start in starts for pos in range(start, start + window_size)}


def index_first_occurrences(passages, window_size):
    return {
        tuple(words[i : i + window_size]): doc_id
        for doc_id, words in sorted(passages, reverse=True)
        for i in range(len(words) - window_size + 1)
    }


ROWS = generate_documents()


@pytest.fixture(scope="module")
def runs(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns(
        dict.fromkeys(["id", "rest", "n_words"], lit("mine"))
    )
    variants = {
        "broadcast": lambda: remove_duplicate_substrings(documents),
        "mostly sent": lambda: remove_duplicate_substrings(
            documents, shard_words=500, broadcast_bytes=20_000
        ),
        "empty": lambda: remove_duplicate_substrings(documents.limit(0)),
    }
    return collect_in_parallel(spark, variants)


@pytest.mark.parametrize("variant", ["broadcast", "mostly sent"])
def test_removes_only_windows_seen_in_earlier_documents(runs, variant):
    first_doc_ids = index_first_occurrences(
        [(doc_id, split_words(text)) for doc_id, text in ROWS if doc_id is not None], 50
    )
    expected = []
    for doc_id, text in ROWS:
        words = split_words(text)
        duplicate_positions = (
            set()
            if doc_id is None
            else find_duplicate_positions(doc_id, words, first_doc_ids, 50)
        )
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(duplicate_positions),
                remaining_words,
                text is None,
            )
        )
    assert to_sorted_tuples(expected) == to_sorted_tuples(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text), r.text is None)
        for r in runs[variant]
    )


def test_preserves_whitespace_and_other_columns(runs):
    row = next(row for row in runs["broadcast"] if row.doc_id == -1)
    assert tuple(row) == (
        -1,
        " Keep\tthis:\nand  this.\n",
        "mine",
        "mine",
        54,
        50,
        [(2, 52)],
    )


def test_empty_input_returns_no_rows(runs):
    assert runs["empty"] == []


def test_fingerprints_are_sparse_and_cover_all_windows():
    text = " ".join(generate_words(random.Random(1), 20_000))
    segments = segment_windows(pa.record_batch({"id": [1], "text": [text]}), 50)
    assert len(segments["start"]) < 20_000 / 12
    assert (segments["end"] - segments["start"] - 49).sum() == 20_000 - 49


def test_suffix_automaton_matches_brute_force_lookup():
    rng = random.Random(3)
    for _ in range(1_500):
        lengths = rng.choices(range(30), k=5)
        texts = [
            rng.choices([b"a", b"b", b"c"], [6, 3, 1], k=length) for length in lengths
        ]
        passages = [(rng.randrange(4), words) for words in texts[1:]]
        window_size = rng.randint(1, 7)
        spans = SuffixAutomaton(passages).repeats(2, texts[0], window_size)
        actual = [pos for start, end in spans for pos in range(start, end)]
        assert actual == sorted(
            find_duplicate_positions(
                2, texts[0], index_first_occurrences(passages, window_size), window_size
            )
        )
