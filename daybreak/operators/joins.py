"""Skew-resistant joins for tables where one key accounts for a large share of the rows.

A kiosk session or a guest account can make up a third of a table. Adaptive query execution (AQE)
does not split such a key here, because its skew join optimisation requires both sides to come
directly from a shuffle, and one side of these joins is the output of a deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from daybreak.functions.rows import all_of, union_all
from daybreak.operators.tasks import repartition_if_large

ROWS_PER_SALT_BUCKET = 5_000
MAX_SALT_BUCKETS = 100_000

# Caps the size of the hot key broadcast. A key beyond this rank has less than 1/10,000 of the rows
# and is joined without salting.
MAX_HOT_KEYS = 10_000

# Maximum number of keys that filter_by_keys broadcasts (tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000

# Size of the key filter bitmap: 50 MB if every page is populated. Prime, so that evenly spaced ids
# do not collide.
KEY_FILTER_BITS = 399_999_959

# Ids that differ only in this many low-order bits form a block, roughly the size of the bitmap.
_BLOCK_BITS = KEY_FILTER_BITS.bit_length()


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the keys that ``salted_join`` should salt, with the number of salt buckets for each.

    The result is deterministic: counts are exact and ties are broken by key.
    """
    num_buckets = least(ceil(col("count") / rows_per_bucket), lit(MAX_SALT_BUCKETS))
    return (
        rows.groupBy(*on)
        .count()
        .filter(col("count") > rows_per_bucket)
        .orderBy(desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *(col(name).alias(f"_hot_{name}") for name in on),
            num_buckets.alias("_splits"),
        )
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    hot: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Perform ``facts.join(dimension, on, how)``, salting only the hot keys.

    Args:
        salt_by: the value hashed to derive the salt. It should vary among fact rows with the same
            join key, such as their primary key.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: the result of ``find_hot_keys``. Computed from ``facts`` by default; if ``facts`` is
            expensive to evaluate, compute it from the raw input. It never affects the result.
        size: approximate row count of both sides, if known, used to choose the partition count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat dimension rows"
        )
    hot = broadcast(find_hot_keys(facts, on) if hot is None else hot)
    # Use null-safe equality, since a left join must also salt fact rows with a null key.
    is_hot = all_of(col(name).eqNullSafe(col(f"_hot_{name}")) for name in on)
    num_buckets = coalesce("_splits", lit(1))

    fact_salt = pmod(xxhash64(salt_by), num_buckets).alias("_salt")
    dim_salts = explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    salted_facts = facts.join(hot, is_hot, "left").select(*facts.columns, fact_salt)
    salted_dim = dimension.join(hot, is_hot, "left").select(
        *dimension.columns, dim_salts
    )
    salted_facts, salted_dim = (
        repartition_if_large(df, size, *on, "_salt")
        for df in (salted_facts, salted_dim)
    )
    return salted_facts.join(salted_dim, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    salt_by: Column | str | None = None,
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi-join a large table to a comparatively small key set without shuffling the whole table.

    The count and range of the keys are computed eagerly. The range predicate is pushed down to the
    scan, so Parquet can skip files and pages outside it. Up to ``broadcast_limit`` keys are then
    broadcast; above that, only the rows that pass the ``near_keys`` prefilter are shuffled.

    Args:
        keys: distinct keys with an id or a day number in the first column; must be cheap to reread.
        salt_by: see ``salted_join``; needed only if the keys may be skewed.
    """
    on = keys.columns
    min_max_exprs = (array(F.min(name), F.max(name)) for name in on)
    key_count, *key_ranges = keys.agg(count("*"), *min_max_exprs).first()
    candidates = rows.filter(
        all_of(col(name).between(*bounds) for name, bounds in zip(on, key_ranges))
    )
    if key_count <= broadcast_limit:
        return candidates.join(broadcast(keys), on, "left_semi").select(*rows.columns)
    # Force a sort-merge join: ids can compress to a byte each, so Spark might broadcast millions.
    candidates = near_keys(candidates, keys)
    keys = keys.hint("merge")
    if salt_by is None:
        return candidates.join(keys, on, "left_semi").select(*rows.columns)
    return salted_join(candidates, keys, on, salt_by, "left_semi").select(*rows.columns)


def flag_keys(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for every row matching a key. False positives are possible.

    ``rows`` is never shuffled, regardless of the key count: the first key column is broadcast as a
    bitmap of bounded size. Ids within a block stay adjacent in it, so they occupy few pages. Each
    block starts at a hashed offset; otherwise id ranges a round distance apart would collide.
    """
    long_key = _key_as_long(rows, keys.columns[0])
    num_bits = lit(KEY_FILTER_BITS)
    block_offset = pmod(xxhash64(shiftright(long_key, _BLOCK_BITS)), num_bits)
    word_index, mask = _word_index_and_mask(
        (block_offset + pmod(long_key, num_bits)) % num_bits
    )
    # Pack 64 words per page, since one row per word would take several times the space of its bits.
    word_map = map_from_entries(collect_list(struct(col("_word") % 64, "_bits")))
    bitmap = (
        keys.filter(word_index.isNotNull())
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
        .groupBy(shiftright("_word", 6).alias("_page"))
        .agg(word_map.alias("_words"))
        .selectExpr("_page", "transform(sequence(0L, 63L), n -> _words[n]) AS _words")
    )
    word = get("_words", (word_index % 64).cast("int"))
    is_set = zeroifnull(word.bitwiseAND(mask)) != 0
    joined = rows.join(
        broadcast(bitmap), shiftright(word_index, 6) == col("_page"), "left"
    )
    return joined.select(*rows.columns, is_set.alias(flag_col))


def near_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter rows with the ``flag_keys`` bitmap, keeping all matches and any false positives."""
    return flag_keys(rows, keys, "_is_near").filter("_is_near").drop("_is_near")


def near_shared_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter like ``near_keys``, for a very large key set that may barely overlap ``rows``.

    Each key in a bitmap raises the false positive rate, so this one holds only the keys present on
    both sides. Computing that intersection shuffles only ids, with up to 64 adjacent ids per word.
    """
    long_key = _key_as_long(rows, keys.columns[0]).alias("_id")
    rows = rows.select("*", long_key)
    target_ids = keys.select(long_key)
    word_index, mask = _word_index_and_mask(col("_id"))
    sides = {"_held": near_keys(rows, target_ids), "_wanted": target_ids}
    shared_ids = (
        union_all(
            ids.select(word_index.alias("_word"), mask.alias(side))
            for side, ids in sides.items()
        )
        .groupBy("_word")
        .agg(bit_or("_held").bitwiseAND(bit_or("_wanted")).alias("_bits"))
        .filter("_bits != 0")
        .selectExpr(
            "_word",
            "explode(filter(sequence(0, 63), n -> getbit(_bits, n) = 1)) AS _bit",
        )
        .selectExpr("shiftleft(_word, 6) + _bit AS _id")
    )
    return near_keys(rows, shared_ids).drop("_id")


def _key_as_long(rows: DataFrame, name: str) -> Column:
    """Convert a key column to a 64-bit integer, casting integral types and hashing all others."""
    is_integer = isinstance(rows.schema[name].dataType, IntegralType)
    return col(name).cast("long") if is_integer else xxhash64(name)


def _word_index_and_mask(bit_index: Column) -> tuple[Column, Column]:
    """Return the index of the 64-bit word containing a bit, and the bit's mask within that word."""
    mask = call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
    return shiftright(bit_index, 6), mask
