"""Detect and compare versions of resent statements.

Uploads with the same feed and file name are versions of one statement, ordered by file id. Only the
latest should stay posted; an empty latest version withdraws the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import Feed, FeedLines, case_by_feed, filter_by_feed
from tripledger.functions.aggregates import amount_or_zero, total
from tripledger.functions.text import sql_string_array
from tripledger.journals.combined import build_feed_journal
from tripledger.operators.ordering import (
    LAST,
    by_id,
    with_preceding_aggregates,
    with_row_number,
)
from tripledger.operators.rows import lookup_join
from tripledger.runtime import checkpoint_reliably, staged
from tripledger.sources.tables import cell_columns, union_per_feed

_STATEMENT_KEY = ["feed", "file_name"]
_CORRECTION_KEY = [
    "feed",
    "invoice_key",
    "account_code",
    "cost_centre",
    "project_no",
    "tax_code",
]


def find_resent_files(uploads: DataFrame) -> DataFrame:
    """Return ``feed, file_id, earliest, latest`` for each upload of a multi-version statement."""
    version_ranges = (
        uploads.groupBy(*_STATEMENT_KEY)
        .agg(F.expr("min(file_id) AS first_id"), F.expr("max(file_id) AS last_id"))
        .filter("first_id < last_id")
    )
    return staged(
        lookup_join(uploads, version_ranges, _STATEMENT_KEY)
        .selectExpr(
            "feed",
            "file_id",
            "file_id = first_id AS earliest",
            "file_id = last_id AS latest",
        )
        .distinct()
    )


def build_correction_postings(tables: FeedLines, uploads: DataFrame) -> DataFrame:
    """Return ledger differences between the first and latest versions, per invoice and coding.

    Only invoices with lines in a resent statement can differ, so all others are skipped. Both
    ledgers are built in one query plan, where each line appears once per ledger it belongs to.
    """
    resent_files = find_resent_files(uploads)

    def build_versioned_postings(feed: Feed, lines: DataFrame) -> DataFrame:
        # Wrap the join key in an array so that null invoice numbers match.
        flagged_lines = lookup_join(
            lines, filter_by_feed(resent_files, feed), ["file_id"], "left"
        ).withColumn("invoice", F.array("invoice_no"))
        affected_invoices = staged(
            flagged_lines.filter("earliest OR latest").select("invoice").distinct()
        )
        versioned_lines = (
            lookup_join(flagged_lines, affected_invoices, ["invoice"], "left_semi")
            .selectExpr("*", "explode(array(false, true)) AS is_new")
            .filter("IF(is_new, latest, earliest) IS NOT FALSE")
        )
        return build_feed_journal(feed, versioned_lines, by_id("line_id", ["is_new"]))

    return (
        union_per_feed(tables, build_versioned_postings)
        .groupBy(*_CORRECTION_KEY)
        .agg(
            total("amount", "NOT is_new").alias("old_amount"),
            total("amount", "is_new").alias("new_amount"),
        )
        .filter("old_amount <> new_amount")
        .withColumn("correction", amount_or_zero(F.expr("new_amount - old_amount")))
    )


def pair_consecutive_versions(uploads: DataFrame) -> DataFrame:
    """Pair each statement version with the previous one as ``feed, old_file_id, new_file_id``."""
    versions = (
        uploads.select(*_STATEMENT_KEY, "file_id")
        .distinct()
        .selectExpr("*", "file_id AS old")
    )
    return (
        with_preceding_aggregates(versions, by_id("file_id", _STATEMENT_KEY), old=LAST)
        .filter("old_before IS NOT NULL")
        .selectExpr("feed", "old_before AS old_file_id", "file_id AS new_file_id")
    )


def find_changed_lines(tables: FeedLines, uploads: DataFrame) -> DataFrame:
    """Return the lines added, removed or changed between consecutive versions of a statement.

    Lines are matched on invoice and item number; duplicate keys are paired in order of occurrence.
    """
    columns_by_feed = {
        feed.name: sorted(cell_columns(lines)) for feed, lines in tables.items()
    }

    def select_cells(feed: Feed, lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            "file_id",
            "line_id",
            f"struct(invoice_no, {feed.item_column} AS item_no) AS item",
            f"array({', '.join(columns_by_feed[feed.name])}) AS cells",
        )

    version_pairs = staged(pair_consecutive_versions(uploads))
    resent_files = version_pairs.selectExpr(
        "feed", "explode(array(old_file_id, new_file_id)) AS file_id"
    )
    lines = checkpoint_reliably(
        lookup_join(
            union_per_feed(tables, select_cells),
            resent_files,
            ["feed", "file_id"],
            "left_semi",
        )
    )
    numbered_lines = with_row_number(
        lines, by_id("line_id", ["feed", "file_id", "item"]), "occurrence"
    )
    unpivoted_pairs = version_pairs.selectExpr(
        "*", "stack(2, old_file_id, false, new_file_id, true) AS (file_id, is_new)"
    )
    line_pairs = (
        lookup_join(numbered_lines, unpivoted_pairs, ["feed", "file_id"])
        .groupBy(*version_pairs.columns, "item", "occurrence")
        .agg(
            F.expr("max(IF(is_new, NULL, struct(line_id, cells))) AS old"),
            F.expr("max(IF(is_new, struct(line_id, cells), NULL)) AS new"),
        )
    )
    column_names = case_by_feed(
        lambda feed: sql_string_array(columns_by_feed.get(feed.name, []))
    )
    return (
        line_pairs.filter("old.cells IS DISTINCT FROM new.cells")
        .withColumn("names", column_names)
        .selectExpr(
            *version_pairs.columns,
            "old.line_id AS old_line_id",
            "new.line_id AS new_line_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
            " AS change",
            """filter(names, (name, place) -> old IS NOT NULL AND new IS NOT NULL
                   AND old.cells[place] IS DISTINCT FROM new.cells[place]) AS changed_columns""",
        )
    )
