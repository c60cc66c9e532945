"""Validate and parse CSV exports, given as a DataFrame of ``object_key`` and ``body``.

Spark's CSV reader maps fields by position and tolerates malformed input. These files come from
earlier uploads that may have failed, so parsing is stricter: there is no quote handling, trimming
or inference, and every rejected file or line is retained with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from daybreak.errors import QualityError
from daybreak.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from daybreak.functions.rows import union_all
from daybreak.functions.times import DATE_PATTERN, RunDate, as_run_date
from daybreak.operators.joins import salted_join
from daybreak.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

_FOLDER_PREFIX = "run_date="
_EXPORT_KEY_PATTERN = rf"\A{_FOLDER_PREFIX}{DATE_PATTERN}/[^/]+\.csv\z"
_HEADER = ",".join(SNAPSHOT_COLUMNS)
_FIELD_PATTERNS = {
    LongType(): INTEGER_PATTERN,
    DoubleType(): DECIMAL_PATTERN,
    StringType(): "[^,]+",
}
_LINE_PATTERN = ",".join(
    f"(?:{_FIELD_PATTERNS[field.dataType]})?" for field in SNAPSHOT_SCHEMA
)

# Outcomes that parse_exports assigns to a line. HEADER and ROW mean that it was accepted.
HEADER, ROW = "header", "row"
FILE_REJECTION_REASONS = ("empty_file", "wrong_header")
LINE_REJECTION_REASONS = ("wrong_field_count", "bad_value")


def inventory(objects: DataFrame) -> DataFrame:
    """Count files, bytes and empty files per ``run_date=`` partition, regardless of name or content.

    ``objects`` may provide ``size_bytes`` instead of ``body``.
    """
    size_bytes = (
        col("size_bytes") if "size_bytes" in objects.columns else octet_length("body")
    )
    return (
        objects.filter(col("object_key").startswith(_FOLDER_PREFIX))
        .groupBy(_folder().alias("run_date"))
        .agg(
            count("*").alias("file_count"),
            F.sum(size_bytes).alias("total_bytes"),
            count_if(size_bytes == 0).alias("empty_files"),
        )
    )


def filter_exports(objects: DataFrame, run_date: RunDate | None = None) -> DataFrame:
    """Filter to object keys matching ``run_date=YYYY-MM-DD/NAME.csv``, optionally for one date."""
    prefix = (
        _FOLDER_PREFIX
        if run_date is None
        else f"{_FOLDER_PREFIX}{as_run_date(run_date)}/"
    )
    key = col("object_key")
    return objects.filter(key.startswith(prefix) & key.rlike(_EXPORT_KEY_PATTERN))


def list_partition_dates(objects: DataFrame) -> list[str]:
    """Return the distinct partition dates in the object keys."""
    return [
        partition_date
        for (partition_date,) in objects.select(_folder()).distinct().collect()
    ]


def check_headers(exports: DataFrame) -> DataFrame:
    """Classify each export's header as ``ok``, ``reordered``, ``different`` or ``empty``."""
    expected_fields = lit(list(SNAPSHOT_COLUMNS))
    fields = col("fields")
    first_line = regexp_extract("body", r"(?s)\A(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1)
    header = coalesce(split(nullif(first_line, lit("")), ","), array())
    header_stats = exports.select("object_key", header.alias("fields")).withColumns(
        {
            "field_count": size(fields),
            "missing_names": size(array_except(expected_fields, fields)),
            "unexpected_fields": size(
                F.filter(fields, lambda f: ~f.isin(*SNAPSHOT_COLUMNS))
            ),
        }
    )
    has_expected_names = (col("field_count") == len(SNAPSHOT_COLUMNS)) & (
        col("missing_names") == 0
    )
    status = (
        when(col("field_count") == 0, "empty")
        .when(fields == expected_fields, "ok")
        .when(has_expected_names, "reordered")
        .otherwise("different")
    )
    return header_stats.select(
        "object_key", status.alias("status"), *header_stats.columns[2:]
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse exports into one row per non-empty line of an accepted file and one per rejected file.

    The snapshot columns are populated only for accepted data lines. The result also contains
    ``object_key``, its partition date as ``folder``, ``line_no``, the raw ``line`` for all other
    lines, and ``outcome``: ``HEADER``, ``ROW``, or a value from ``FILE_REJECTION_REASONS`` or
    ``LINE_REJECTION_REASONS``.
    """
    first_line = get("lines", 0)
    lines_to_parse = when(first_line == _HEADER, col("lines")).otherwise(
        array(first_line)
    )
    outcome = (
        when(col("line").isNull(), "empty_file")
        .when((col("line_no") == 1) & (col("line") == _HEADER), HEADER)
        .when(col("line_no") == 1, "wrong_header")
        .when(size("fields") != len(SNAPSHOT_COLUMNS), "wrong_field_count")
        .when(col("cells").isNotNull() & _fields_in_range(), ROW)
        .otherwise("bad_value")
    )
    return (
        exports.select(
            "object_key", _folder().alias("folder"), _split_lines().alias("lines")
        )
        .select(
            "object_key", "folder", posexplode(lines_to_parse).alias("place", "line")
        )
        # File sizes are heavily skewed, and parsing a line costs far more than shuffling it.
        .repartition("object_key", "place")
        .withColumns({"line_no": col("place") + 1, "fields": split("line", ",")})
        .withColumn("cells", _parse_fields())
        # The generator blocks predicate pushdown, which would otherwise repeat the parsing.
        .withColumn("outcome", explode(array(outcome)))
        .withColumn("cells", when(col("outcome") == ROW, col("cells")))
        .withColumn("line", when(col("outcome") != ROW, col("line")))
        .select("object_key", "folder", "line_no", "line", "outcome", "cells.*")
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines accepted by ``parse_exports``, with their ``object_key``."""
    return parsed_df.filter(col("outcome") == ROW).select(
        "object_key", *SNAPSHOT_COLUMNS
    )


def get_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return the files and lines rejected by ``parse_exports``, with the ``reason``."""
    rejected_df = parsed_df.filter(
        col("outcome").isin(*FILE_REJECTION_REASONS, *LINE_REJECTION_REASONS)
    )
    return rejected_df.select(
        "object_key", "line_no", col("outcome").alias("reason"), "line"
    )


def count_distinct_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Group lines by partition date, outcome and values, counting each group as ``copies``."""
    return parsed_df.groupBy("folder", "outcome", *SNAPSHOT_COLUMNS).agg(
        count("*").alias("copies")
    )


def get_distinct_rows_by_partition(outcomes: DataFrame) -> DataFrame:
    """Return distinct accepted rows dated by partition; ``exported_run_date`` is the original date."""
    accepted_df = outcomes.filter(col("outcome") == ROW)
    dated_df = accepted_df.withColumns(
        {"exported_run_date": col("run_date"), "run_date": col("folder")}
    )
    return dated_df.select(
        *SNAPSHOT_COLUMNS, "exported_run_date", lit(True).alias("is_compacted")
    )


def compaction_report(outcomes: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Summarize file and line outcomes per date, alongside totals from the compacted store."""

    def count_lines(*outcome_names: str) -> Column:
        return zeroifnull(
            F.sum(when(col("outcome").isin(*outcome_names), col("copies")))
        )

    combined_df = union_all(
        [
            outcomes.select(col("folder").alias("run_date"), "outcome", "copies"),
            compacted_df.select("run_date", "orders_sum_usd_30d"),
        ]
    )
    distinct_row_count = count_if(col("outcome") == ROW)
    return combined_df.groupBy("run_date").agg(
        count_lines(HEADER).alias("files_accepted"),
        count_lines(*FILE_REJECTION_REASONS).alias("files_refused"),
        count_lines(*LINE_REJECTION_REASONS).alias("lines_refused"),
        (count_lines(ROW) - distinct_row_count).alias("repeats_dropped"),
        count_if(col("outcome").isNull()).alias("rows_written"),
        zeroifnull(F.sum("orders_sum_usd_30d")).alias("spend_usd"),
        distinct_row_count.alias("rows_expected"),
    )


def check_receipts(receipts: DataFrame, objects: DataFrame) -> DataFrame:
    """Validate each upload receipt against its object's size and data line count."""
    object_stats = objects.select(
        "object_key",
        octet_length("body").cast("long").alias("size_bytes"),
        greatest(size(_split_lines()) - 1, lit(0)).cast("long").alias("rows_found"),
    )
    status = (
        when(col("claimed_rows") <= 0, "no_rows")
        .when(col("size_bytes").isNull(), "not_found")
        .when(col("size_bytes") == 0, "empty_object")
        .when(col("rows_found") != col("claimed_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return salted_join(
        receipts, object_stats, ["object_key"], "receipt_id", "left"
    ).select(
        "receipt_id", "object_key", "size_bytes", "rows_found", status.alias("status")
    )


def require_valid_receipts(checked_receipts: DataFrame) -> None:
    """Raise unless every receipt is ``ok``.

    Raises ``FileNotFoundError`` if any object is missing and ``QualityError`` otherwise.
    In both cases the message includes a count and an example for each failure status.
    """
    failures = (
        checked_receipts.filter(col("status") != "ok")
        .groupBy("status")
        .agg(count("*"), F.min("object_key"))
        .collect()
    )
    if failures:
        has_missing_objects = any(failure.status == "not_found" for failure in failures)
        details = ", ".join(
            f"{status} ({n}, such as {key})" for status, n, key in sorted(failures)
        )
        raise (FileNotFoundError if has_missing_objects else QualityError)(
            f"uploads failed: {details}"
        )


def _folder() -> Column:
    return regexp_extract("object_key", rf"\A{_FOLDER_PREFIX}([^/]*)", 1)


def _split_lines() -> Column:
    normalized_body = replace("body", lit("\r\n"), lit("\n"))
    return array_remove(split(normalized_body, "\n"), "")


def _parse_fields() -> Column:
    """Parse the fields into a struct of snapshot columns, or null if any field is malformed."""
    cast_exprs = (
        f"try_cast(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(SNAPSHOT_SCHEMA)
    )
    is_well_formed = col("line").rlike(rf"\A{_LINE_PATTERN}\z")
    return when(is_well_formed, expr(f"struct({', '.join(cast_exprs)})"))


def _fields_in_range() -> Column:
    """Check that no integer overflowed to null and no double overflowed to infinity."""
    checks = [
        f"(fields[{index}] = '' OR abs(double(cells.{field.name})) < double('Infinity'))"
        for index, field in enumerate(SNAPSHOT_SCHEMA)
        if field.dataType != StringType()
    ]
    return expr(" AND ".join(checks))
