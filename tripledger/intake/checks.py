"""Validation of uploaded files before posting. All checks run on the output of `parse_files`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD, FEEDS_BY_NAME, Feed, case_by_feed
from tripledger.functions.aggregates import row_count
from tripledger.functions.text import sql_string_array
from tripledger.headers import ENGLISH_NAMES
from tripledger.operators.rows import lookup_join
from tripledger.sources.records import OK, header_positions

# SQL for an error message with the id, name and status of a file from `parse_files`.
FILE_ERROR_SQL = "concat_ws(' ', 'file', file_id, '(' || file_name || '):', status)"


def header_mask(feed: Feed) -> str:
    """Build SQL for a bitmask with one bit set for each feed column present in a file.

    Aggregate masks with ``bit_or`` to get the columns present in any file of a batch.
    """
    to_bit = "(place, bit) -> IF(place IS NULL, 0L, shiftleft(1L, bit))"
    return f"aggregate(transform({header_positions(feed)}, {to_bit}), 0L, (mask, one) -> mask | one)"


def missing_names_sql(names: Iterable[str], mask: str) -> str:
    """Build SQL for the ``names`` (one per feed column) whose bit is not set in ``mask``."""
    return f"filter({sql_string_array(names)}, (name, bit) -> getbit({mask}, bit) = 0)"


def missing_headers(feed: Feed, mask: str) -> str:
    """Build SQL for a sorted array of the required headers missing from a `header_mask`."""
    required = sql_string_array(
        sorted(feed.headers[column] for column in feed.required)
    )
    return (
        f"array_intersect({required}, {missing_names_sql(feed.headers.values(), mask)})"
    )


def english_headers_sql(german_headers: Iterable[str]) -> str:
    """Build SQL that translates the given German names in ``headers`` to English."""
    cases = " ".join(
        f"WHEN '{header}' THEN '{ENGLISH_NAMES[header]}'" for header in german_headers
    )
    return f"transform(headers, header -> CASE header {cases} ELSE header END)"


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the invalid files, which yield no records, with the failure ``reason`` for each."""
    invalid_files = parsed.filter(f"status <> '{OK}'")
    return invalid_files.drop("headers", "records").withColumnRenamed(
        "status", "reason"
    )


def require_readable(parsed: DataFrame) -> None:
    """Raise a `ValueError` identifying an unreadable file, if there is one."""
    (file_error,) = (
        parsed.filter(f"status <> '{OK}'").selectExpr(f"min({FILE_ERROR_SQL})").first()
    )
    if file_error:
        raise ValueError(f"Cannot read {file_error}")


def describe_files(parsed: DataFrame) -> DataFrame:
    """Summarize each file: status, header and record counts, missing headers and content hash."""
    missing = case_by_feed(
        lambda feed: missing_headers(feed, "present"), otherwise="array()"
    )
    return parsed.withColumn("present", case_by_feed(header_mask)).select(
        "file_id",
        "feed",
        "status",
        F.expr("array_size(headers) AS headers"),
        F.expr("CAST(array_size(records) AS bigint) AS records"),
        F.when(F.isnotnull("headers"), missing).alias("missing_headers"),
        F.expr("unhex(sha2(file_bytes, 256)) AS digest"),
    )


def flag_duplicate_files(file_summaries: DataFrame) -> DataFrame:
    """Add ``copy_of`` to the output of `describe_files`.

    For duplicates, this is the id of the feed's earliest file with the same content; otherwise null.
    """
    duplicate_groups = (
        file_summaries.groupBy("feed", "digest")
        .agg(F.expr("min(file_id) AS original"), row_count("copies"))
        .filter("copies > 1")
    )
    return lookup_join(
        file_summaries, duplicate_groups, ["feed", "digest"], "left"
    ).selectExpr(
        *file_summaries.drop("digest").columns, "nullif(original, file_id) AS copy_of"
    )


def loader_names(feed: Feed) -> str:
    """Build SQL that maps ``headers`` to the column names used by the feed's loader."""
    if feed is not CARD:
        return english_headers_sql(feed.headers.values())
    name_expr = "header"
    for old, new in feed.synonyms.items():
        name_expr = f"replace({name_expr}, '{old}', '{new}')"
    return f"transform(headers, header -> {name_expr})"


def compare_file_layouts(parsed: DataFrame) -> DataFrame:
    """Report schema drift by comparing each distinct header row with its feed's most common one.

    ``column_names`` holds the names that the loader assigns to the headers.
    """
    layouts = (
        parsed.filter(F.col("feed").isin(*FEEDS_BY_NAME))
        .groupBy("feed", "headers")
        .agg(F.expr("min(file_id) AS first_file_id"), F.expr("count(headers) AS files"))
        .filter("files > 0")
    )
    baseline_layouts = layouts.groupBy("feed").agg(
        F.expr("min_by(headers, struct(-files, first_file_id)) AS usual")
    )
    # Safe to broadcast: there is only one baseline layout per feed.
    return layouts.join(F.broadcast(baseline_layouts), "feed").select(
        "feed",
        "first_file_id",
        "files",
        "headers",
        case_by_feed(loader_names).alias("column_names"),
        F.expr("array_sort(array_except(headers, usual)) AS added"),
        F.expr("array_sort(array_except(usual, headers)) AS dropped"),
    )
