"""Audits for load volumes, duplicate files and duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import Feed, FeedLines, filter_by_feed
from tripledger.functions.aggregates import row_count, total
from tripledger.operators.ordering import by_id, with_row_number
from tripledger.operators.rows import lookup_join
from tripledger.operators.sieves import candidates
from tripledger.runtime import checkpoint_reliably, staged
from tripledger.sources.tables import (
    cell_columns,
    union_per_feed,
    deduplicate_uploads,
    typed_lines,
)

_FILE_KEY = ["feed", "file_id"]


def count_monthly_loads(tables: FeedLines, uploads_df: DataFrame) -> DataFrame:
    """Count files and lines per feed and month received.

    Lines without an upload record have a null month.
    """
    line_counts_df = (
        typed_lines(tables, *_FILE_KEY).groupBy(*_FILE_KEY).agg(row_count("size"))
    )
    return (
        deduplicate_uploads(uploads_df)
        .join(line_counts_df, _FILE_KEY, "full")
        .groupBy("feed", F.expr("trunc(date(received_at), 'month') AS month"))
        .agg(
            row_count("files"),
            F.expr("count_if(size IS NULL) AS empty_files"),
            F.expr("coalesce(sum(size), 0) AS lines"),
            F.expr("coalesce(max(size), 0) AS largest_file"),
        )
    )


def _pack_cells(feed: Feed, lines: DataFrame) -> DataFrame:
    """Select each line's IDs and amounts, and pack its cells into an array for comparison."""
    return lines.select(
        "file_id",
        "line_id",
        F.expr(f"array({', '.join(cell_columns(lines))}) AS cells"),
        feed.amount("net").alias("net"),
        feed.amount("vat").alias("vat"),
    )


def _find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return files that share a feed, line count and ``fingerprint`` with another file.

    ``original_file_id`` is the lowest file ID in each group.
    """
    content_key = ["feed", "lines", "fingerprint"]
    originals_df = (
        files_df.groupBy(*content_key)
        .agg(F.expr("min(file_id) AS original_file_id"), row_count("copies"))
        .filter("copies > 1")
    )
    return lookup_join(files_df, originals_df, content_key)


def repeated_uploads(tables: FeedLines) -> DataFrame:
    """Return files that duplicate an earlier file line for line, with the double-posted amounts.

    No file has to be collected into a single partition. A cheap, order-independent fingerprint
    selects candidate files without shuffling lines. Only their lines are then numbered and hashed
    with SHA-256, row number included. Sums over 180 bits of each digest form the final fingerprint.
    """
    coarse_fingerprints_df = (
        union_per_feed(tables, _pack_cells)
        .groupBy(*_FILE_KEY)
        .agg(row_count("lines"), F.expr("sum(decimal(hash(cells))) AS fingerprint"))
    )
    candidate_files_df = staged(
        _find_duplicate_files(coarse_fingerprints_df).select(*_FILE_KEY)
    )
    candidate_tables = {
        feed: lookup_join(
            lines, filter_by_feed(candidate_files_df, feed), ["file_id"], "left_semi"
        )
        for feed, lines in tables.items()
    }
    hashed_df = checkpoint_reliably(
        union_per_feed(candidate_tables, _pack_cells).withColumn(
            "cells", F.sha2(F.to_json("cells"), 256)
        )
    )
    digest_sums = [
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28)))"
        for start in (1, 16, 31)
    ]
    fingerprints_df = (
        with_row_number(hashed_df, by_id("line_id", _FILE_KEY), "place")
        .selectExpr("*", "sha2(concat(cells, place), 256) AS digest")
        .groupBy(*_FILE_KEY)
        .agg(
            row_count("lines"),
            F.expr(f"array({', '.join(digest_sums)}) AS fingerprint"),
            total("net").alias("net"),
            total("vat").alias("vat"),
        )
    )
    return (
        _find_duplicate_files(checkpoint_reliably(fingerprints_df))
        .filter("file_id <> original_file_id")
        .select(*_FILE_KEY, "original_file_id", "lines", "net", "vat")
    )


def repeated_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier line in every cell and so double-post its amounts.

    The first pass shuffles only hashes. The few lines that share a hash are then compared in full.
    """
    hashed_df = lines.withColumn("hash", F.xxhash64(*cell_columns(lines)))
    duplicate_hashes_df = staged(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    matched_df = lookup_join(
        candidates(hashed_df, duplicate_hashes_df, ["hash"]),
        duplicate_hashes_df,
        ["hash"],
        "left_semi",
    )
    candidate_lines_df = checkpoint_reliably(_pack_cells(feed, matched_df.drop("hash")))
    originals_df = candidate_lines_df.groupBy("cells").agg(
        F.expr("min(line_id) AS original_line_id"),
        F.expr("min_by(file_id, line_id) AS original_file_id"),
    )
    return (
        lookup_join(candidate_lines_df, originals_df, ["cells"])
        .filter("line_id <> original_line_id")
        .select(
            "line_id", "file_id", "original_line_id", "original_file_id", "net", "vat"
        )
    )
