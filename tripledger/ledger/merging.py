"""Merge files into a stored ledger and remove superseded files from it.

The store tracks which files are posted. A merge recomputes only what the added and removed files
can affect: their own details, their invoices' totals, and the card details that now inherit a
different activity. Only postings that actually changed are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.feeds import CARD, Feed, FeedLines, filter_by_feed
from tripledger.journals.activity import with_card_activity
from tripledger.journals.card import post_card_lines
from tripledger.journals.combined import (
    build_feed_details,
    build_feed_totals,
    ledger,
    with_posting_date,
)
from tripledger.journals.postings import DETAIL, union_legs
from tripledger.operators.rows import lookup_join, union_by_name
from tripledger.operators.sieves import candidates
from tripledger.runtime import staged, run_concurrently
from tripledger.sinks.store import Store, compute_changes
from tripledger.sources.tables import union_per_feed, typed_lines

_POSTING_KEY = ["line_id", "leg"]


def merge_ledger_files(
    tables: FeedLines, excluded_files: DataFrame, store: Store
) -> DataFrame:
    """Sync the stored ``ledger`` with all lines not in ``excluded_files`` and return it.

    The merge is idempotent and commits atomically, so a failure leaves the previous ledger intact.

    Args:
        tables: all lines, including those from files being removed from the ledger.
        excluded_files: the ``feed`` and ``file_id`` of the files that must not be posted.
        store: the target store; the ledger is created if it does not exist.
    """
    current_tables = {
        feed: lookup_join(
            lines, filter_by_feed(excluded_files, feed), ["file_id"], "left_anti"
        )
        for feed, lines in tables.items()
    }
    previous_files = store.read("files") if "files" in store else None
    current_files = store.replace(
        "files", typed_lines(current_tables, "feed", "file_id").distinct()
    )
    if previous_files is None:
        changes = ledger(current_tables)
    else:
        file_counts = (
            union_by_name([previous_files, current_files])
            .groupBy("feed", "file_id")
            .count()
        )
        changed_files = staged(file_counts.filter("count = 1"))
        stored = store.read("ledger")

        def compute_feed_changes(feed: Feed, lines: DataFrame) -> DataFrame:
            changed_lines = lookup_join(
                lines, filter_by_feed(changed_files, feed), ["file_id"], "left_semi"
            )
            return _compute_upserts(
                feed,
                filter_by_feed(stored, feed).drop("feed"),
                current_tables[feed],
                changed_lines,
            )

        changes = union_per_feed(tables, compute_feed_changes)
    store.upsert("ledger", changes, [*_POSTING_KEY, "feed"])
    store.commit()
    return store.read("ledger")


def _compute_upserts(
    feed: Feed, stored: DataFrame, current_lines: DataFrame, changed_lines: DataFrame
) -> DataFrame:
    """Compute upserts to a feed's ``stored`` postings for added or removed ``changed_lines``."""
    details = stored.filter(f"leg = '{DETAIL}'")
    totals = stored.filter(f"leg <> '{DETAIL}'")
    is_card = feed.name == CARD.name
    affected_lines, affected_invoices = run_concurrently(
        stored.sparkSession,
        lambda: staged(
            _find_activity_changes(details, current_lines)
            if is_card
            else changed_lines.select("line_id")
        ),
        lambda: staged(changed_lines.select("invoice_no").distinct()),
    )
    lines_to_post = candidates(current_lines, affected_lines, ["line_id"]).join(
        affected_lines, "line_id"
    )
    new_details = (
        post_card_lines(lines_to_post, feed)
        if is_card
        else build_feed_details(feed, lines_to_post)
    )
    new_totals = build_feed_totals(
        feed, _filter_by_keys(current_lines, affected_invoices, "invoice_no")
    )

    old_postings = union_legs(
        _filter_by_keys(totals, affected_invoices.toDF("invoice_key"), "invoice_key"),
        _filter_by_keys(details, affected_lines, "line_id"),
    )
    new_postings = with_posting_date(feed, union_legs(new_totals, new_details))
    return compute_changes(old_postings, new_postings, _POSTING_KEY)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on ``join_key``, prefiltering to reduce the shuffle."""
    return lookup_join(
        candidates(df, keys_df, [join_key]), keys_df, [join_key], "left_semi"
    )


def _find_activity_changes(details: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Return card lines that were added, removed or changed activity, with their new activity."""
    old_activities = details.selectExpr("line_id", "struct(activity_code) AS before")
    new_activities = with_card_activity(current_lines).selectExpr(
        "line_id", "struct(activity_code) AS now"
    )
    return (
        old_activities.join(new_activities, "line_id", "full")
        .filter("before IS DISTINCT FROM now")
        .select("line_id", "now.activity_code")
    )
