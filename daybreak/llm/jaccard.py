"""Near-duplicate detection for documents, using an exact Jaccard similarity join on word shingles.

Documents that share a prefix signature (see ``shingles``) are candidates. They are never expanded
into pairs, since a third of a corpus may be near-duplicates of one page. Instead, each signature is
assigned a leader, and a leader's candidate group contains every document with one of the signatures
it leads. Every candidate pair therefore falls in some group. Small groups are pruned using parity
bits. Each document is then verified against one leader, which resolves most groups. In the rest,
documents not yet connected to the leader are verified against all group members.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from daybreak.llm import batches
from daybreak.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_forest,
    with_components,
)
from daybreak.llm.shingles import (
    FREQUENT_FROM,
    FrequencySketch,
    intersection_sizes,
    parity_bits,
    find_candidate_pairs,
    shingle_sets,
)
from daybreak.llm.tiles import map_tiles
from daybreak.operators.joins import (
    MAX_BROADCAST_KEYS,
    filter_by_keys,
    find_hot_keys,
    salted_join,
)
from daybreak.scratch import release_shuffles, stored

# Approximate documents per block. Each task compares two blocks; a long document counts as several.
BLOCK_DOCUMENTS = 1_024
_SHINGLES_PER_DOCUMENT = 1_024


class _Candidates(NamedTuple):
    """The output of candidate generation.

    Holds every document's shingle count, edges from exact duplicates to their canonical (smallest)
    id, the candidate groups of the canonical documents, and the group members' shingle sets.
    """

    sizes: DataFrame
    copies: DataFrame
    members: DataFrame
    sets: DataFrame
    threshold: Fraction


def cluster_near_duplicates(
    documents_df: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    frequent_from: tuple[int, ...] = FREQUENT_FROM,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Reads only ``doc_id`` and ``text``, and returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id`` (the smallest reachable id). A row with a null id or no
    words has no matches. Rows with the same id belong to the same component. Shingles are compared
    by 64-bit hashes. ``frequent_from`` and ``block_documents`` affect performance only.
    """
    candidates = _generate_candidates(
        documents_df, threshold, shingle_size, frequent_from, block_documents
    )
    verify = partial(
        _verify_candidates,
        candidates,
        report=_as_forest,
        schema=EDGE_SCHEMA,
        block=block_documents,
    )
    leader_edges_df = find_connected_components(
        verify(stored(_pair_with_closest_leader(candidates.members)))
    )
    member_edges_df = verify(
        stored(_get_unresolved_groups(candidates.members, leader_edges_df))
    )
    edges_df = candidates.copies.unionByName(leader_edges_df).unionByName(
        member_edges_df
    )
    return with_components(candidates.sizes, "id", edges_df).withColumnRenamed(
        "id", "doc_id"
    )


def find_similar_pairs(
    documents_df: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Return near-duplicate pairs as ``doc_id``, a smaller ``other_id`` and ``similarity``.

    Documents with identical shingle sets are represented by their smallest id, and each of the
    others is paired with it once at similarity 1. Every matching pair of representatives is listed,
    so a large group of near-duplicates produces a very large output. ``cluster_near_duplicates``
    clusters the same graph without enumerating these pairs.
    """
    candidates = _generate_candidates(
        documents_df, threshold, shingle_size, FREQUENT_FROM, BLOCK_DOCUMENTS
    )
    memberships_df = candidates.members.withColumns(
        {"left": lit(True), "right": lit(True)}
    )
    pairs_df = _verify_candidates(
        candidates,
        memberships_df,
        _as_pairs,
        f"{EDGE_SCHEMA}, similarity double",
        BLOCK_DOCUMENTS,
    )
    exact_duplicates_df = candidates.copies.filter("id != parent").withColumn(
        "similarity", lit(1.0)
    )
    return (
        pairs_df.unionByName(exact_duplicates_df)
        .distinct()
        .toDF("doc_id", "other_id", "similarity")
    )


def drop_near_duplicates(
    documents_df: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its cluster, preserving all columns.

    Rows with the same id and text are deduplicated deterministically, regardless of partitioning.
    """
    clusters_df = cluster_near_duplicates(documents_df, threshold, shingle_size).dropna(
        subset="doc_id"
    )
    id_counts_df = clusters_df.groupBy("doc_id", "component_id").count()
    duplicates_df = stored(
        id_counts_df.filter("doc_id != component_id OR count > 1").drop("count")
    )
    repeated_ids_df = duplicates_df.filter("doc_id = component_id").select("doc_id")
    n_excluded_ids, n_repeated_ids = duplicates_df.agg(
        count("*"), expr("count_if(doc_id = component_id)")
    ).first()

    excluded_ids_df = duplicates_df.select("doc_id")
    excluded_ids_df = (
        broadcast(excluded_ids_df)
        if n_excluded_ids <= MAX_BROADCAST_KEYS
        else excluded_ids_df
    )
    deduplicated_df = documents_df.join(excluded_ids_df, "doc_id", "left_anti")
    deduplicated_df = deduplicated_df.select(*map(batches.quoted, documents_df.columns))
    return (
        deduplicated_df.union(
            _deduplicate_by_id_and_text(documents_df, repeated_ids_df)
        )
        if n_repeated_ids
        else deduplicated_df
    )


def _deduplicate_by_id_and_text(
    documents_df: DataFrame, ids_df: DataFrame
) -> DataFrame:
    """Return one row per distinct ``doc_id`` and ``text`` for the ids in ``ids_df``."""
    row_struct = struct(*map(batches.quoted, documents_df.columns)).alias("row")
    packed_df = documents_df.select("doc_id", row_struct)
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    filtered_df = filter_by_keys(packed_df, ids_df, spark_partition_id())
    return (
        filtered_df.groupBy("doc_id", sha2("row.text", 256))
        .agg(canonical_row)
        .select("row.*")
    )


def _generate_candidates(
    documents_df: DataFrame,
    threshold: float,
    shingle_size: int,
    frequent_from: tuple[int, ...],
    block: int,
) -> _Candidates:
    if not 0 < threshold <= 1 or shingle_size < 1 or not frequent_from:
        raise ValueError(
            "need a threshold in (0, 1], a word per shingle and a frequent class"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = documents_df.select(col("doc_id").cast("long").alias("id"), "text")
    profiles_df = stored(
        _build_profiles(
            texts_df,
            FrequencySketch.of(texts_df, shingle_size, frequent_from),
            min_similarity,
            shingle_size,
        )
    )

    valid_df = profiles_df.filter("n_shingles > 0 AND id IS NOT NULL")
    canonical_df = stored(valid_df.groupBy("digest").agg(F.min("id").alias("parent")))
    duplicate_edges_df = salted_join(
        valid_df.select("digest", "id"), canonical_df, ["digest"], "id"
    ).drop("digest")
    members_df = stored(
        _build_candidate_groups(
            valid_df, canonical_df.select(col("parent").alias("id"))
        )
    )
    release_shuffles(documents_df.sparkSession)
    members_df = stored(
        _split_groups_by_parity(members_df, valid_df, min_similarity, block)
    )
    shingle_sets_df = stored(
        _build_shingle_sets(
            filter_by_keys(texts_df, members_df.select("id").distinct()), shingle_size
        )
    )
    return _Candidates(
        profiles_df.select("id", "n_shingles"),
        duplicate_edges_df,
        members_df,
        shingle_sets_df,
        min_similarity,
    )


def _build_profiles(
    texts_df: DataFrame, sketch: FrequencySketch, threshold: Fraction, shingle_size: int
) -> DataFrame:
    """Compute the size, digest, parity bits and signatures of each document's shingle set."""
    broadcast_sketch = texts_df.sparkSession.sparkContext.broadcast(sketch)

    def profile_batch(batch: pa.RecordBatch) -> batches.Columns:
        batch = batch.sort_by("id")
        sets = shingle_sets(batch["text"], shingle_size)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        seen_digests, prefixes = set(), []
        for digest, shingles in zip(digests, sets):
            # Among identical sets only the smallest id is compared, so the rest need no signatures.
            signature_input = shingles[:0] if digest in seen_digests else shingles
            prefixes.append(
                broadcast_sketch.value.signatures(signature_input, threshold)
            )
            seen_digests.add(digest)
        return {
            "id": batch["id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": digests,
            "parity": list(map(parity_bits, sets)),
            "n_singles": [len(prefix.singles) for prefix in prefixes],
            "required": [prefix.required for prefix in prefixes],
            "singles": batches.to_list_array(
                [prefix.singles.view(np.int64) for prefix in prefixes]
            ),
            "combined": batches.to_list_array(
                [prefix.combined.view(np.int64) for prefix in prefixes]
            ),
        }

    prefix_schema = (
        "n_singles long, required long, singles array<long>, combined array<long>"
    )
    set_schema = "n_shingles long, digest binary, parity binary"
    return batches.map_batches(
        texts_df, profile_batch, f"id long, {set_schema}, {prefix_schema}"
    )


def _build_candidate_groups(
    profiles_df: DataFrame, canonical_ids_df: DataFrame
) -> DataFrame:
    """Return group memberships as ``leader``, ``id`` and their ``shared`` signature count.

    Excludes exact duplicates and documents with too little total overlap with all other documents.
    """
    # The sketch's counters bound a rare shingle's document frequency, so these windows are small.
    signature_window = Window.partitionBy("signature")
    single_matches_df = (
        profiles_df.select("id", explode("singles").alias("signature"))
        .withColumns(
            {
                "leader": F.min("id").over(signature_window),
                "n": count("*").over(signature_window),
            }
        )
        .filter("n > 1")
        .select("leader", "id", lit(True).alias("is_single"))
    )

    # Prefer a leader with few rare shingles: it is closest to a large group's common content.
    combined_df = profiles_df.select(
        "id", "n_singles", explode("combined").alias("signature")
    )
    leader_id = F.min(struct("n_singles", "id"))["id"]
    leaders_df = combined_df.groupBy("signature").agg(
        leader_id.alias("leader"), count("*").alias("n")
    )
    combined_matches_df = salted_join(
        combined_df.drop("n_singles"), leaders_df.filter("n > 1"), ["signature"], "id"
    )

    memberships_df = stored(
        single_matches_df.union(combined_matches_df.select("leader", "id", lit(False)))
        .groupBy("leader", "id")
        .agg(count("*").alias("shared"), count_if("is_single").alias("singles"))
    )
    min_overlap_df = profiles_df.groupBy("id").agg(F.min("required").alias("required"))
    # The window is bounded: a document has at most one group membership per signature.
    return (
        memberships_df.withColumn(
            "singles", F.sum("singles").over(Window.partitionBy("id"))
        )
        .join(min_overlap_df.join(canonical_ids_df, "id", "left_semi"), "id")
        .filter("singles >= required")
        .select("leader", "id", "shared")
    )


def _split_groups_by_parity(
    members_df: DataFrame, profiles_df: DataFrame, threshold: Fraction, block: int
) -> DataFrame:
    """Split each group that fits in a block into the components connected under the parity filter.

    Parity bits are about 20 times smaller than shingle sets. Larger groups pass through unchanged.
    """

    def split_group(group: pa.Table) -> batches.Columns:
        ids = np.asarray(group["id"])
        leader = group["leader"][0].as_py()
        sizes = np.asarray(group["n_shingles"])
        parities = group["parity"].to_pylist()
        non_roots, roots = build_spanning_forest(
            *ids[find_candidate_pairs(sizes, parities, threshold)]
        )
        root_by_id = dict(zip([*non_roots, *roots], [*roots, *roots]))
        records = (
            (
                (
                    leader
                    if root_by_id[doc_id] == root_by_id.get(leader)
                    else root_by_id[doc_id]
                ),
                doc_id,
                n_shared,
            )
            for doc_id, n_shared in batches.rows(group, "id", "shared")
            if doc_id in root_by_id
        )
        return batches.records_to_columns(records, *column_names)

    column_names = members_df.columns
    group_sizes_df = stored(members_df.groupBy("leader").count().filter("count > 1"))
    with_sizes_df = members_df.join(group_sizes_df, "leader")
    fits_in_block = col("count") <= block
    small_groups_df = with_sizes_df.filter(fits_in_block).join(
        profiles_df.select("id", "n_shingles", "parity"), "id"
    )
    subgroups_df = batches.map_groups(
        small_groups_df, ["leader"], split_group, "leader long, id long, shared long"
    )
    memberships_df = subgroups_df.unionByName(
        with_sizes_df.filter(~fits_in_block).drop("count")
    )
    return memberships_df.groupBy("leader", "id").agg(F.sum("shared").alias("shared"))


def _pair_with_closest_leader(members_df: DataFrame) -> DataFrame:
    """Pair each document (``right``) with the leader (``left``) sharing the most signatures."""
    closest_leader = max_by("leader", struct("shared", bitwise_not("leader"))).alias(
        "leader"
    )
    assignments_df = members_df.filter("id != leader").groupBy("id").agg(closest_leader)
    memberships_df = assignments_df.select(
        "leader", explode(array("leader", "id")).alias("id")
    ).distinct()
    return memberships_df.withColumns(
        {"left": expr("id = leader"), "right": expr("id != leader")}
    )


def _get_unresolved_groups(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the memberships of groups that still span multiple components of ``components_df``.

    ``left`` marks members outside the leader's component, or outside the component with the
    smallest id if the leader is not in the group.
    """
    labelled_df = members_df.join(components_df, "id", "left").withColumn(
        "class", coalesce("parent", "id")
    )
    groups_df = labelled_df.groupBy("leader").agg(
        min_by("class", struct(expr("id != leader"), "class")).alias("main_class"),
        (F.min("class") < F.max("class")).alias("is_mixed"),
    )
    hot_keys = find_hot_keys(members_df, ["leader"])
    memberships_df = salted_join(
        labelled_df, groups_df.filter("is_mixed"), ["leader"], "id", hot=hot_keys
    )
    return memberships_df.selectExpr(
        "leader", "id", "class != main_class AS `left`", "true AS `right`"
    )


def _build_shingle_sets(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> batches.Columns:
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(batch["text"], shingle_size)
        ]
        return {
            "id": batch["id"],
            "size": list(map(len, sets)),
            "shingles": batches.to_list_array(sets),
        }

    return batches.map_batches(
        texts_df, shingle_batch, "id long, size long, shingles array<long>"
    )


def _verify_candidates(
    found: _Candidates, seats: DataFrame, report: Callable, schema: str, block: int
) -> DataFrame:
    """Compare each group's left and right members in ``seats``, and pass matches to ``report``."""
    numerator, denominator = found.threshold.as_integer_ratio()

    def verify_tile(left: pa.Table, right: pa.Table) -> batches.Columns:
        intersection = intersection_sizes(left["shingles"], right["shingles"])
        union = (
            np.add.outer(np.asarray(left["size"]), np.asarray(right["size"]))
            - intersection
        )
        pairs = np.nonzero(intersection * denominator >= union * numerator)
        left_ids, right_ids = (
            np.asarray(side["id"])[idx] for side, idx in zip((left, right), pairs)
        )
        return report(left_ids, right_ids, intersection[pairs] / union[pairs])

    row_weight = greatest(col("size") / _SHINGLES_PER_DOCUMENT, lit(1)) / block
    with_shingles_df = seats.join(found.sets, "id")
    return map_tiles(
        with_shingles_df,
        ["leader"],
        ["id"],
        row_weight,
        verify_tile,
        schema,
        least_fill=1 / 16,
    )


def _as_forest(first: np.ndarray, second: np.ndarray, _: np.ndarray) -> batches.Columns:
    return dict(zip(("id", "parent"), build_spanning_forest(first, second)))


def _as_pairs(
    first: np.ndarray, second: np.ndarray, similarity: np.ndarray
) -> batches.Columns:
    is_ordered = first > second
    return {
        "id": first[is_ordered],
        "parent": second[is_ordered],
        "similarity": similarity[is_ordered],
    }
