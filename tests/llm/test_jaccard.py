"""Test the Jaccard similarity join and its clusters against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from daybreak.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from daybreak.llm.shingles import (
    SKETCH_BITS,
    FrequencySketch,
    parity_bits,
    find_candidate_pairs,
)
from tests.llm.corpora import (
    collect_in_parallel,
    apply_random_edits,
    to_sorted_tuples,
    generate_words,
    reference_connected_components,
    split_words,
)


def generate_documents():
    rng = random.Random(8)
    page = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    book = generate_words(rng, 30_000)
    texts = [apply_random_edits(rng, page, rng.randrange(7)) for _ in range(150)]
    texts += [boilerplate + generate_words(rng, rng.randrange(25)) for _ in range(60)]
    texts += [
        generate_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(80)
    ]
    # Each slice is similar only to its neighbours, so these form one long transitive chain.
    texts += [book[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        book,
        apply_random_edits(rng, book, 300),
        apply_random_edits(rng, book, 2_000),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        "a b c d e f g",
        "A\tb c d e f g\nh",
        "a b c d e f",
        "É x",
        "é x",
        "é\xa0x",
    ]
    texts += [None, None, "", " \n", "same words", "Same  WORDS "]
    ids = rng.sample(range(-500, 10**12), len(texts))
    rows = list(zip(ids, texts))
    duplicate_rows = [(-501, "a row like no other")] * 3 + [(-501, None)] * 2
    return [
        *rows,
        *rows[:3],
        *duplicate_rows,
        (None, texts[0]),
        (ids[-1], "a b c d e f"),
    ]


def shingles(text):
    words = split_words(text and text.encode().lower().decode())
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(rows):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingled_docs
        if ngrams and doc_id is not None
    ]
    edges = (
        (m, n)
        for (m, a), (n, b) in combinations(valid_docs, 2)
        if 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    clusters = reference_connected_components((doc_id for doc_id, _ in rows), edges)
    return [(doc_id, len(ngrams), clusters[doc_id]) for doc_id, ngrams in shingled_docs]


ROWS = generate_documents()


@pytest.fixture(scope="module")
def runs(spark):
    docs_df = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns(
        dict.fromkeys(["id", "component_id", "n_shingles"], lit("mine"))
    )
    variants = {
        "usual": lambda: cluster_near_duplicates(docs_df),
        "crowded": lambda: cluster_near_duplicates(
            docs_df, frequent_from=(1, 20), block_documents=40
        ),
        "empty": lambda: cluster_near_duplicates(docs_df.limit(0)),
        "pairs": lambda: find_similar_pairs(docs_df),
        "kept": lambda: drop_near_duplicates(docs_df),
    }
    return collect_in_parallel(spark, variants)


@pytest.mark.parametrize("variant", ["usual", "crowded"])
def test_clusters_match_brute_force(runs, variant):
    assert to_sorted_tuples(runs[variant]) == to_sorted_tuples(
        brute_force_clusters(ROWS)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(runs):
    shingled_docs = [
        (n, shingles(text)) for n, text in ROWS if n is not None and split_words(text)
    ]
    min_ids = {
        ngrams: doc_id
        for doc_id, ngrams in sorted(shingled_docs, key=lambda pair: -pair[0])
    }
    expected = {
        (doc_id, min_ids[ngrams], 1.0)
        for doc_id, ngrams in shingled_docs
        if doc_id != min_ids[ngrams]
    }
    for a, b in combinations(min_ids, 2):
        if (similarity := len(a & b) / (len(a) + len(b) - len(a & b))) >= 0.75:
            expected.add(
                (max(min_ids[a], min_ids[b]), min(min_ids[a], min_ids[b]), similarity)
            )
    # The last id has two texts. Both are compared, even if one is an exact duplicate.
    ambiguous = {pair for pair in map(tuple, runs["pairs"]) if ROWS[-1][0] in pair}
    assert to_sorted_tuples(runs["pairs"]) == to_sorted_tuples(expected | ambiguous)


def test_keeps_one_row_per_cluster_and_preserves_columns(runs):
    expected = [
        row
        for row, (doc_id, _, cluster_id) in zip(ROWS, brute_force_clusters(ROWS))
        if doc_id == cluster_id
    ]
    assert len(set(expected)) < len(expected)
    assert to_sorted_tuples(runs["kept"]) == to_sorted_tuples(
        (*row, *["mine"] * 3) for row in set(expected)
    )


def test_empty_input_returns_no_clusters(runs):
    assert runs["empty"] == []


@pytest.mark.parametrize("rare_share", [0.02, 0.3, 1])
@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_pairs_at_threshold_pass_all_candidate_filters(threshold, rare_share):
    rng = np.random.default_rng(1)
    probs = [rare_share, 0.2 * (1 - rare_share), 0.8 * (1 - rare_share)]
    counters = rng.choice([1, 50, 9_000], 1 << SKETCH_BITS, p=probs)
    sketch = FrequencySketch(counters, np.array([10, 100]))
    for _ in range(1_500):
        union = np.sort(rng.integers(2**64, size=rng.integers(1, 130), dtype=np.uint64))
        # Worst case: the shingles that the two sets do not share sort first.
        union = union[np.argsort(counters[union >> (64 - SKETCH_BITS)], kind="stable")]
        diff_size = int(len(union) * (1 - threshold))
        split = rng.integers(diff_size + 1)
        sets = [
            np.sort([*unshared, *union[diff_size:]])
            for unshared in (union[:split], union[split:diff_size])
        ]
        sizes = np.array(list(map(len, sets)))
        parities = list(map(parity_bits, sets))
        assert find_candidate_pairs(sizes, parities, threshold).size
        left, right = (sketch.signatures(shingles, threshold) for shingles in sets)
        assert {*left.singles, *left.combined} & {*right.singles, *right.combined}
        assert len({*left.singles} & {*right.singles}) >= max(
            left.required, right.required
        )
