"""Synthetic data generators and brute-force reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from daybreak.session import run_in_parallel


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy in which each edit replaces a word with zero, one or two random words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.randrange(3))
    return words


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_in_parallel(
    spark: SparkSession, variants: Mapping[str, Callable[[], DataFrame]]
) -> dict:
    """Collect several variants concurrently, since each alone leaves most cores idle."""
    return dict(
        zip(
            variants,
            run_in_parallel(spark, lambda build: build().collect(), variants.values()),
        )
    )


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
