"""Exact profiles of the raw tables, before any cleaning or cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from daybreak.functions.numbers import nan_to_null
from daybreak.functions.rows import (
    explode_structs,
    make_struct,
    aggregate_to_rows,
    union_all,
)
from daybreak.functions.times import (
    epoch_day_to_timestamp,
    elapsed_seconds,
    to_epoch_day,
)
from daybreak.operators.cleaning import row_timestamp
from daybreak.operators.running import with_running_totals
from daybreak.schema import FUNNEL_STAGES, ShopTable

_DIGEST_LENGTH = 64


def column_overview(raw: DataFrame, table: ShopTable) -> DataFrame:
    """Report position, type, null count and text size of all columns, including undeclared ones."""

    def summarise_column(position: int, name: str, dtype: str) -> Column:
        byte_length = (
            octet_length(name).cast("long") if dtype == "string" else _null_long()
        )
        return make_struct(
            table_name=lit(table.name),
            position=lit(position),
            column_name=lit(name),
            data_type=lit(dtype),
            is_required=lit(name in table.required),
            row_count=count("*"),
            null_count=_null_count(raw, name),
            text_bytes=F.sum(byte_length),
            longest_text_bytes=F.max(byte_length),
        )

    return aggregate_to_rows(
        raw,
        (summarise_column(i, *column) for i, column in enumerate(raw.dtypes, start=1)),
    )


def column_profile(raw: DataFrame, table: ShopTable) -> DataFrame:
    """Report type and null count per required column, and distinct and duplicate counts for ids."""

    def profile_column(name: str) -> Column:
        null_count = _null_count(raw, name)
        distinct_count = count_distinct(name)
        # Rows with a null id count as duplicates of one another.
        duplicate_count = count("*") - distinct_count - least(null_count, lit(1))
        return make_struct(
            table_name=lit(table.name),
            column_name=lit(name),
            data_type=lit(raw.schema[name].dataType.simpleString()),
            row_count=count("*"),
            column_count=lit(len(raw.columns)),
            null_count=null_count,
            distinct_count=distinct_count if name in table.ids else _null_long(),
            duplicate_rows=duplicate_count if name == table.key else _null_long(),
        )

    return aggregate_to_rows(raw, map(profile_column, table.required))


def table_fingerprint(raw: DataFrame, table: ShopTable) -> DataFrame:
    """Return one row of totals to detect a lossy copy: rows, nulls, text bytes, last load time."""
    nulls_per_row = sum(col(name).isNull().cast("int") for name in raw.columns)
    string_cols = (name for name, dtype in raw.dtypes if dtype == "string")
    text_bytes = sum(
        (zeroifnull(F.sum(octet_length(name))) for name in string_cols), lit(0)
    )
    loaded_at = (
        col("loaded_at") if "loaded_at" in raw.columns else lit(None).cast("timestamp")
    )
    return raw.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(raw.columns)).alias("column_count"),
        zeroifnull(F.sum(nulls_per_row)).alias("null_cells"),
        text_bytes.cast("long").alias("text_bytes"),
        F.max(loaded_at).alias("last_loaded_at"),
    )


def time_range(raw: DataFrame, table: ShopTable) -> DataFrame:
    """Return a table's earliest and latest valid timestamps and the number of rows without one."""
    return raw.select(row_timestamp(raw, table).alias("time")).agg(
        lit(table.name).alias("table_name"),
        lit(table.time).alias("column_name"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
        count_if(col("time").isNull()).alias("invalid_rows"),
    )


def completeness_by_delay(
    raw: DataFrame, table: ShopTable, wait_hours: Sequence[int]
) -> DataFrame:
    """For each wait, count the late-arriving rows missed by a run that long after their day ends."""
    day_end = epoch_day_to_timestamp(to_epoch_day(row_timestamp(raw, table)) + 1)
    delays = raw.select(elapsed_seconds(day_end, "loaded_at").alias("delay"))

    def summarise_late_rows(hours: int) -> Column:
        missed_count = count_if(col("delay") >= hours * 3_600)
        return make_struct(
            table_name=lit(table.name),
            wait_hours=lit(hours),
            dated_rows=count("delay"),
            missed_rows=missed_count,
            missed_share=try_divide(missed_count, count("delay")),
        )

    return aggregate_to_rows(delays, map(summarise_late_rows, wait_hours))


def repeated_ids(raw: DataFrame, table: ShopTable) -> DataFrame:
    """List duplicate ids with their ``copies``, distinct ``versions`` and retained row's ``seq``."""
    content_cols = [
        _hash_if_long(name) if dtype == "string" else col(name)
        for name, dtype in raw.dtypes
        if name not in ("seq", "loaded_at")
    ]
    usable_seq = when(row_timestamp(raw, table).isNotNull(), col("seq")).alias(
        "usable_seq"
    )
    records = raw.select(*content_cols, usable_seq)
    return (
        records.groupBy(*records.columns[:-1])
        .agg(count("*").alias("copies"), F.min("usable_seq").alias("usable_seq"))
        .groupBy(col(table.key).alias("row_id"))
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("usable_seq").alias("kept_seq"),
        )
        .filter(col("copies") > 1)
        .select(lit(table.name).alias("table_name"), "*")
    )


def count_orphans(
    children: DataFrame, parents: DataFrame, table: ShopTable
) -> DataFrame:
    """Count the rows of ``table`` whose foreign key is null or has no matching parent.

    Both sides are counted per key in a single aggregation, so a hot parent key cannot cause skew.
    """
    foreign_key = table.parent.key
    combined = union_all(
        [
            children.select(foreign_key, lit(True).alias("is_child")),
            parents.select(foreign_key),
        ]
    )
    per_key = combined.groupBy(foreign_key).agg(
        count("is_child").alias("rows"),
        count_if(col("is_child").isNull()).alias("parents"),
    )

    def count_children_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("rows"))))

    is_null_key = col(foreign_key).isNull()
    return per_key.agg(
        lit(table.name).alias("child_table"),
        lit(table.parent.name).alias("parent_table"),
        count_children_where(lit(True)).alias("child_rows"),
        count_children_where(is_null_key | (col("parents") == 0)).alias("orphan_rows"),
        count_children_where(is_null_key).alias("null_key_rows"),
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count events and sessions per funnel stage, with the conversion rate from the previous stage.

    A stage without events has nulls, not zeros, so that a broken tracker stands out.
    """
    totals = (
        events.filter(col("event_type").isin(*FUNNEL_STAGES))
        .groupBy("event_type")
        .agg(
            make_struct(events=count("*"), sessions=count_distinct("session_id")).alias(
                "totals"
            )
        )
        .agg(
            map_from_entries(collect_list(struct("event_type", "totals"))).alias(
                "stages"
            )
        )
    )

    def summarise_stage(stage_no: int, stage: str, prev_stage: str | None) -> Column:
        stage_totals = col("stages")[stage]
        prev_event_count = (
            col("stages")[prev_stage]["events"] if prev_stage else _null_long()
        )
        return make_struct(
            stage_no=lit(stage_no),
            stage=lit(stage),
            event_count=stage_totals["events"],
            unique_sessions=stage_totals["sessions"],
            conv_vs_prev=stage_totals["events"] / prev_event_count,
        )

    stage_pairs = enumerate(zip(FUNNEL_STAGES, (None, *FUNNEL_STAGES)), start=1)
    return totals.select(
        explode_structs(
            summarise_stage(stage_no, *pair) for stage_no, pair in stage_pairs
        )
    )


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rank the values of a column, including null, by descending frequency and then by value.

    A broken tracker can make every value unique, so the ranking is also distributed across tasks.
    """
    counts = df.groupBy(lit(column).alias("column_name"), column).agg(
        count("*").alias("row_count"), lit(1).alias("place")
    )
    order = [desc("row_count"), asc_nulls_last(column)]
    ranked = with_running_totals(counts, ["column_name"], order, ["place"])
    return ranked.select(col("running_place").alias("rank_no"), column, "row_count")


def first_rows(raw: DataFrame, table: ShopTable, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``seq``, numbered and fully serialised as JSON."""
    json_options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    row_struct = make_struct(
        seq=col("seq"),
        row_id=col(table.key),
        row_text=to_json(struct("*"), json_options),
    )
    # Finding the seq cutoff first lets the scan of the wide columns skip nearly every file.
    max_seq = raw.select("seq").orderBy("seq").limit(limit).agg(F.max("seq")).scalar()
    return (
        raw.filter(col("seq") <= max_seq)
        .orderBy("seq")
        .limit(limit)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
        .select(posexplode("rows"))
        .select(
            lit(table.name).alias("table_name"),
            (col("pos") + 1).alias("row_no"),
            "col.*",
        )
    )


def _null_count(df: DataFrame, name: str) -> Column:
    return count_if(nan_to_null(col(name), df.schema[name].dataType).isNull())


def _null_long() -> Column:
    return lit(None).cast("long")


def _hash_if_long(name: str) -> Column:
    # Shuffle long strings as SHA-256 digests. Unhashed strings are too short to collide with one.
    is_long = octet_length(name) >= _DIGEST_LENGTH
    return when(is_long, sha2(name, 256)).otherwise(col(name)).alias(name)
