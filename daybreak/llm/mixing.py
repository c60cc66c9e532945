"""Mix sources to target weights using subset-sum budget fitting.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, its
documents are stratified by exact length. Most of that budget is allocated proportionally, a bounded
knapsack fits the rest as closely as possible, and each stratum's quota is sampled by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from daybreak.llm import batches
from daybreak.llm.words import WORD_PATTERN
from daybreak.operators.joins import MAX_BROADCAST_KEYS, find_hot_keys, salted_join
from daybreak.operators.running import with_running_totals
from daybreak.scratch import stored

Weights = Mapping[str | None, float] | Sequence[float]

# Amounts of budget reserved for the knapsack solver, tried in order until one gives an exact fit.
_KNAPSACK_RESERVES = (1 << 12, 1 << 15, 1 << 18)

# Maximum number of copies of a row that one task generates at a time.
_COPIES_PER_BLOCK = 4_096

_STRATUM_COLUMNS = ["pool", "size"]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, source, text)`` row to include in the mix.

    Args:
        weights: a mapping of source to weight, where unlisted sources get 0, or a sequence that is
            cycled over the sources in code point order. Null counts as a source and sorts last.
        share: the size of the mix as a multiple of the total size of all documents.
        max_epochs: the maximum number of copies of a document. A source's shortfall is
            redistributed among the other sources by weight.
        size: a document's length, such as a column of token counts. Defaults to its word count.
            Null and negative lengths count as 0.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` and ``draw``, a seeded hash of the whole row.
    The same rows and seed give the same plan under any partitioning. No text is shuffled.
    """
    plan_df = _build_sampling_plan(documents, weights, share, max_epochs, size, seed)
    copies = (col("epochs") + col("is_drawn").cast("long")).alias("copies")
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", copies, "draw"
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the documents, with all their columns, replicated according to ``plan_mix``.

    The plan is reduced to one sampling cutoff per source and length. Up to ``broadcast_limit``
    cutoffs are broadcast to avoid shuffling the texts; above that, a salted join is used.
    """
    plan_df = _build_sampling_plan(documents, weights, share, max_epochs, size, seed)
    cutoffs_df = stored(_compute_cutoffs(plan_df))
    num_strata, num_tied_strata = cutoffs_df.agg(
        F.count("*"), count_if(col("tied") > 0)
    ).first()
    row_struct = struct(*map(batches.quoted, documents.columns)).alias("row")
    keyed_df = documents.select(
        "doc_id", *_sampling_columns(documents, size, seed), row_struct
    )
    if num_strata <= broadcast_limit:
        joined_df = keyed_df.join(broadcast(cutoffs_df), _STRATUM_COLUMNS)
    else:
        hot_keys_df = stored(find_hot_keys(plan_df, _STRATUM_COLUMNS))
        joined_df = salted_join(
            keyed_df,
            cutoffs_df,
            _STRATUM_COLUMNS,
            spark_partition_id(),
            hot=hot_keys_df,
        )

    is_sampled = col("cutoff").isNull() | (_sampling_key() < col("cutoff"))
    copies = col("epochs").cast("int") + is_sampled.cast("int")
    mixed_df = joined_df.select("row", explode(array_repeat(lit(0), copies))).select(
        "row"
    )
    return (
        mixed_df.union(_replicate_cutoff_ties(joined_df))
        if num_tied_strata
        else mixed_df
    ).select("row.*")


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Choose a document count per positive length so the total length is closest to the budget.

    Allocation is proportional except for a bounded reserve. Ties go to the lower total.
    """
    total_size = int(lengths @ counts)
    for reserve in _KNAPSACK_RESERVES:
        quotas = _allocate_proportionally(
            lengths, counts, max(budget - reserve, 0), total_size
        )
        quotas += _solve_knapsack(
            lengths, counts - quotas, budget - int(lengths @ quotas)
        )
        if lengths @ quotas == budget or reserve >= budget:
            break
    return quotas


def _build_sampling_plan(
    documents: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    """Return each row's sampling columns, full ``epochs`` and extra-copy flag ``is_drawn``."""
    if share < 0 or max_epochs < 1:
        raise ValueError("share cannot be negative, and max_epochs must be at least 1")
    # Duplicate rows are interchangeable. A unique id lets a large group be split across tasks.
    row_id = monotonically_increasing_id().alias("serial")
    keyed_df = stored(
        documents.select(
            "doc_id", "source", *_sampling_columns(documents, size, seed), row_id
        )
    )
    histogram_df = stored(keyed_df.groupBy(*_STRATUM_COLUMNS).count())
    totals_df = histogram_df.groupBy("pool").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    quotas_df = batches.map_groups(
        histogram_df.join(_with_targets(totals_df, weights, share, max_epochs), "pool"),
        ["pool"],
        _compute_quotas,
        "pool string, size long, source_size long, target double, epochs long, extra long",
    )
    ranked_df = with_running_totals(
        keyed_df.withColumn("one", lit(1)),
        _STRATUM_COLUMNS,
        ["draw", "doc_id", "serial"],
        ["one"],
    )
    is_sampled = col("running_one") <= col("extra")
    return ranked_df.join(stored(quotas_df), _STRATUM_COLUMNS).withColumn(
        "is_drawn", is_sampled
    )


def _sampling_columns(
    documents: DataFrame, size: Column | None, seed: int
) -> list[Column]:
    length = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    return [
        # A non-null join key that preserves the source sort order, with nulls last.
        coalesce(concat(lit("0"), "source"), lit("1")).alias("pool"),
        greatest(length, lit(0)).cast("long").alias("size"),
        _seeded_row_hash(documents, seed).alias("draw"),
    ]


def _sampling_key() -> Column:
    """Return the sort key for sampling. Only duplicate rows share a key."""
    return struct("draw", "doc_id")


def _compute_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Return ``epochs`` and ``cutoff``, the lowest key not fully sampled, per source and length.

    A quota may split a group of duplicate rows, in which case ``tied`` of them are sampled.
    """
    key_counts_df = plan_df.groupBy(
        *_STRATUM_COLUMNS, "epochs", _sampling_key().alias("lot")
    ).agg(count_if("is_drawn").alias("drawn"), bool_and("is_drawn").alias("is_whole"))
    candidate = struct(col("lot").alias("cutoff"), col("drawn").alias("tied"))
    cutoff = F.min(when(~col("is_whole"), candidate)).alias("first")
    group_cols = [*_STRATUM_COLUMNS, "epochs"]
    return key_counts_df.groupBy(*group_cols).agg(cutoff).select(*group_cols, "first.*")


def _replicate_cutoff_ties(joined_df: DataFrame) -> DataFrame:
    """Return ``tied`` copies of the ``row`` at each stratum's cutoff."""
    ties_df = joined_df.filter((col("tied") > 0) & (_sampling_key() == col("cutoff")))
    block_starts = explode(sequence(lit(1), "tied", lit(_COPIES_PER_BLOCK))).alias(
        "start"
    )
    blocks_df = ties_df.dropDuplicates(_STRATUM_COLUMNS).select(
        "row", "draw", "tied", block_starts
    )
    copy_ids = sequence("start", least(col("start") + _COPIES_PER_BLOCK - 1, "tied"))
    # The blocks are small until exploded, so AQE would otherwise coalesce them into one partition.
    num_partitions = joined_df.sparkSession.sparkContext.defaultParallelism
    return (
        blocks_df.repartition(num_partitions, "draw", "start")
        .select("row", explode(copy_ids))
        .select("row")
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, total_size: int
) -> np.ndarray:
    """Allocate the budget proportionally, longest first, carrying rounding remainders forward."""
    quotas, carry = np.zeros_like(counts), 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        carry += length * count * budget
        quotas[index] = quota = min(carry // (length * total_size), count)
        carry -= quota * length * total_size
    return quotas


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Solve bounded subset sum by binary splitting of each count into items of 1, 2, 4, etc."""
    max_sum = budget + min(budget, int(lengths.max(initial=0)))
    items = []
    for index in np.argsort(-lengths):
        remaining = min(int(counts[index]), max_sum // int(lengths[index]))
        num_docs = 1
        while remaining:
            items.append((index, min(num_docs, remaining)))
            remaining = remaining - min(num_docs, remaining)
            num_docs = 2 * num_docs

    reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    for item_id, (index, num_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = num_docs * lengths[index]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_id

    sums = np.flatnonzero(reachable)
    quotas = np.zeros_like(counts)
    remaining_sum = sums[np.abs(sums - budget).argmin()]
    while remaining_sum:
        index, num_docs = items[backpointers[remaining_sum]]
        quotas[index] += num_docs
        remaining_sum -= num_docs * lengths[index]
    return quotas


def _compute_quotas(histogram: pa.Table) -> batches.Columns:
    """Compute the full epochs and the number of extra documents per length for one source.

    The histogram is small: a source has at most ``sqrt(2 * size)`` distinct positive lengths.
    """
    size = histogram["source_size"][0].as_py()
    target = histogram["target"][0].as_py()
    epochs, budget = divmod(round(target), size) if size else (0, 0)
    lengths = np.asarray(histogram["size"])
    counts = np.asarray(histogram["count"])
    extra = np.zeros_like(counts)
    extra[lengths > 0] = fit_budget(lengths[lengths > 0], counts[lengths > 0], budget)
    return batches.batch_to_columns(
        histogram, epochs=np.full(len(extra), epochs), extra=extra
    )


def _with_targets(
    totals_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: each source's weight times a common scale factor, capped at its capacity.

    Sources are sorted by the order in which they reach capacity. Each yields the scale factor that
    would use up the budget if only the preceding sources were capped. The maximum is the solution.
    """
    capacity = col("source_size") * max_epochs
    sources_df = stored(_weighted(totals_df, weights).withColumn("limit", capacity))
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    order_by = [col("limit") / col("weight"), "pool"]
    cumulative_df = with_running_totals(
        sources_df.filter("weight > 0"), [], order_by, ["limit", "weight"]
    )
    remaining_budget = share * lit(total_size) - (col("running_limit") - col("limit"))
    remaining_weight = lit(total_weight) - (col("running_weight") - col("weight"))
    scale = (
        cumulative_df.agg(
            F.max(try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(col("limit").cast("double"), col("weight") * scale)
    return sources_df.select("pool", "source_size", target.alias("target"))


def _weighted(sources_df: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if is_mapping:
        source_keys = ["1" if source is None else f"0{source}" for source in weights]
        source_weight = try_element_at(
            map_from_arrays(lit(source_keys), lit(values)), "pool"
        )
        return sources_df.withColumn("weight", coalesce(source_weight, lit(0.0)))
    ranked_df = with_running_totals(
        sources_df.withColumn("one", lit(1)), [], ["pool"], ["one"]
    )
    weight_index = ((col("running_one") - 1) % len(values)).cast("int")
    return ranked_df.withColumn("weight", lit(values)[weight_index])


def _seeded_row_hash(documents: DataFrame, seed: int) -> Column:
    """Hash each row, casting values to strings so that every data type is supported.

    Null flags are hashed too, to distinguish a null from an absent value.
    """
    values = [
        col(batches.quoted(name)).cast("string") for name in sorted(documents.columns)
    ]
    return xxhash64(lit(seed), *values, *map(isnull, values))
