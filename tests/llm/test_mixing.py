"""Test that source mixing meets per-source targets and fits budgets optimally."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from daybreak.llm.mixing import fit_budget, mix, plan_mix
from tests.llm.corpora import collect_in_parallel, to_sorted_tuples
from tests.support import get_physical_plan

# Words per source: B 1,000, a 30,000, b 0, é 6,000 and null 3,000.
LENGTHS = {
    "B": [10] * 100,
    "a": [20_000, *[7] * 700, *range(1, 101), 50],
    "b": [0, 0],
    "é": [*range(1, 100), 1_050],
    None: [2, 3, 25] * 100,
}
ROWS = [
    (index % 400 or None, source, "word " * length or None)
    for source, lengths in LENGTHS.items()
    for index, length in enumerate(lengths)
]


@pytest.fixture(scope="module")
def runs(spark):
    docs_df = spark.createDataFrame(
        ROWS, "doc_id long, source string, text string"
    ).withColumns(dict.fromkeys(["size", "pool", "key"], lit(4)))
    settings = {"weights": (3, 1, 2), "share": 0.75, "max_epochs": 2}
    variants = {
        "plan": lambda: plan_mix(docs_df, **settings),
        "dealt anew": lambda: plan_mix(docs_df.repartition(3), **settings),
        "mixed": lambda: mix(docs_df, **settings),
        "joined": lambda: mix(docs_df, **settings, broadcast_limit=0),
        "named": lambda: plan_mix(
            docs_df, {"a": 1, None: 3}, 0.25, size=col("size"), seed=1
        ),
        "empty": lambda: mix(docs_df.limit(0), **settings),
    }
    return collect_in_parallel(spark, variants)


def test_source_shortfall_is_redistributed_by_weight(runs):
    # With 30,000 words at weights 3, 1, 2, 3 and 1, B and b are exhausted first, then é, then null.
    targets = {row.source: row.target for row in runs["plan"]}
    assert targets == {"B": 2_000, "a": 10_000, "b": 0, "é": 12_000, None: 6_000}
    for source, target in targets.items():
        assert (
            sum(row.size * row.copies for row in runs["plan"] if row.source == source)
            == target
        )
    assert (
        len(runs["plan"]) == len(ROWS) and max(row.copies for row in runs["plan"]) == 2
    )


def test_named_weights_and_custom_size_subsample_equal_sized_rows(runs):
    copies_by_source = Counter()
    for row in runs["named"]:
        copies_by_source[row.source] += row.copies
    # A quarter of 1,304 rows of size 4: the targets 326 and 978 round to 81 and 244 rows.
    assert +copies_by_source == {"a": 81, None: 244}


def test_plan_is_independent_of_partitioning(runs):
    assert to_sorted_tuples(runs["dealt anew"]) == to_sorted_tuples(runs["plan"])


def test_mix_matches_planned_copy_counts(runs):
    expected = (
        (row.doc_id, row.source, "word " * row.size or None, 4, 4, 4)
        for row in runs["plan"]
        for _ in range(row.copies)
    )
    assert to_sorted_tuples(runs["mixed"]) == to_sorted_tuples(expected)
    assert to_sorted_tuples(runs["joined"]) == to_sorted_tuples(runs["mixed"])
    assert runs["empty"] == []


def test_sampling_identical_rows_meets_quota_across_partitions(spark):
    identical_df = spark.range(60_000).selectExpr(
        "NULL::long AS doc_id", "'a' AS source", "'x' AS text"
    )
    mixed_df = mix(identical_df, {"a": 1}, share=0.5)
    partition_sizes = [
        count for _, count in mixed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and len(partition_sizes) > 1


def test_mix_does_not_shuffle_document_text(spark, sample):
    mixed_df = mix(spark.read.parquet(f"{sample}/documents.parquet"), {"src0": 1})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in get_physical_plan(mixed_df).replace(
            "BroadcastExchange", ""
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fit_budget_matches_brute_force_optimum():
    rng = random.Random(10)
    for _ in range(300):
        lengths = np.array(rng.sample(range(1, 60), 4))
        counts = np.array(rng.choices(range(1, 5), k=4))
        budget = rng.randrange(lengths @ counts)
        totals = (
            lengths @ choice for choice in product(*(range(n + 1) for n in counts))
        )
        selected = fit_budget(lengths, counts, budget)
        assert ((0 <= selected) & (selected <= counts)).all()
        assert lengths @ selected == min(
            totals, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 20_000, 2)
    counts = 10**11 // lengths
    budget = int(lengths @ counts) * 3 // 10
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget
    np.testing.assert_allclose(selected / counts, 0.3, atol=1e-4)
