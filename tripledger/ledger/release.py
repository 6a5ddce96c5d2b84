"""Ledger close: post deduplicated lines and release only complete, balanced invoices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.audits.cells import FATAL_KINDS, lines_with_unreadable_cells
from tripledger.audits.uploads import repeated_lines
from tripledger.feeds import Feed, FeedLines, filter_by_feed
from tripledger.functions.aggregates import total
from tripledger.journals.combined import ledger
from tripledger.journals.postings import DETAIL, LEGS
from tripledger.ledger.versions import find_resent_files
from tripledger.operators.rows import lookup_join, union_by_name
from tripledger.operators.sieves import (
    candidates,
    split_by_bloom_filter,
    with_unambiguous_label,
)
from tripledger.runtime import staged, run_concurrently
from tripledger.sinks.store import Store
from tripledger.sources.tables import union_per_feed

RELEASED = "released"

# Reasons to hold an invoice, in priority order; the first match sets the status.
_HOLD_CONDITIONS = {
    "withdrawn": "posted_lines = 0",
    "no_invoice": "invoice_key IS NULL",
    "unreadable": "unreadable",
    "incomplete": "incomplete",
    "unbalanced": "abs(payable + tax + detail) >= 0.01",
}

_COUNT_CONDITIONS = {
    "superseded_lines": "reason = 'superseded'",
    "dropped_repeats": "reason = 'repeated'",
    "posted_lines": f"leg = '{DETAIL}'",
    "entries": "leg IS NOT NULL",
}


def release_ledger(tables: FeedLines, uploads: DataFrame, store: Store) -> DataFrame:
    """Post all lines except superseded and duplicate ones, then release or hold each invoice.

    A single commit overwrites four tables in ``store``: ``released`` entries, ``held`` entries with
    their status, ``left_out`` lines with their exclusion reason, and ``invoices``.

    Returns:
        The ``invoices`` table: one row per feed and raw invoice number (including null), with its
        ``status``, line counts by outcome, and the total of each leg.
    """
    superseded = find_resent_files(uploads).filter("NOT latest")
    left_out = store.replace(
        "left_out",
        union_per_feed(
            tables, lambda feed, lines: _find_excluded_lines(feed, lines, superseded)
        ),
    )
    filter_tasks = [
        partial(_drop_excluded_lines, tables[feed], filter_by_feed(left_out, feed))
        for feed in tables
    ]
    filtered_tables = dict(zip(tables, run_concurrently(store.spark, *filter_tasks)))
    entries = staged(ledger(filtered_tables))
    invoices = store.replace(
        "invoices",
        _compute_invoice_status(
            entries,
            left_out,
            union_per_feed(filtered_tables, _flag_unreadable_invoices),
        ),
    )

    entries_with_status = _with_status(entries, invoices)
    is_released = F.col("status") == RELEASED
    run_concurrently(
        store.spark,
        lambda: store.replace(
            "released", entries_with_status.filter(is_released).drop("status")
        ),
        lambda: store.replace("held", entries_with_status.filter(~is_released)),
    )
    store.commit()
    return invoices


def _find_excluded_lines(
    feed: Feed, lines: DataFrame, superseded: DataFrame
) -> DataFrame:
    superseded_ids = filter_by_feed(superseded, feed).select("file_id")
    current_lines = lookup_join(lines, superseded_ids, ["file_id"], "left_anti").select(
        lines.columns
    )
    duplicate_ids = staged(repeated_lines(feed, current_lines).select("line_id"))
    candidate_lines = candidates(lines, duplicate_ids, ["line_id"])
    return union_by_name(
        df.selectExpr(
            "line_id", "file_id", "invoice_no AS invoice_key", f"'{reason}' AS reason"
        )
        for reason, df in {
            "superseded": lookup_join(lines, superseded_ids, ["file_id"], "left_semi"),
            "repeated": candidate_lines.join(duplicate_ids, "line_id", "left_semi"),
        }.items()
    )


def _drop_excluded_lines(lines: DataFrame, left_out: DataFrame) -> DataFrame:
    """Drop the lines in ``left_out``. The result can be reused without another shuffle."""
    candidate_lines, unmatched_lines = split_by_bloom_filter(
        lines, left_out, ["line_id"]
    )
    return union_by_name(
        [
            unmatched_lines,
            staged(candidate_lines.join(left_out, "line_id", "left_anti")),
        ]
    )


def _with_status(entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the invoice ``status`` to each entry; only ambiguous entries are shuffled, and only once."""
    key_columns = ["feed", "invoice_key"]
    statuses = [RELEASED, *_HOLD_CONDITIONS]
    labelled = with_unambiguous_label(
        entries, invoices, key_columns, "status", statuses
    )
    # Wrap the join key in a struct so that null invoice numbers match.
    join_key_expr = "struct(feed, invoice_key) AS invoice"
    ambiguous = (
        labelled.filter("status IS NULL").drop("status").selectExpr("*", join_key_expr)
    )
    resolved = lookup_join(
        ambiguous, invoices.selectExpr(join_key_expr, "status"), ["invoice"]
    ).drop("invoice")
    return union_by_name([labelled.filter("status IS NOT NULL"), staged(resolved)])


def _flag_unreadable_invoices(feed: Feed, lines: DataFrame) -> DataFrame:
    return lines_with_unreadable_cells(feed, lines, FATAL_KINDS).selectExpr(
        "invoice_no AS invoice_key", "array_contains(reasons.fatal, true) AS unreadable"
    )


def _compute_invoice_status(
    entries: DataFrame, left_out: DataFrame, unreadable: DataFrame
) -> DataFrame:
    is_incomplete = f"leg = '{DETAIL}' AND (posting_date IS NULL OR amount IS NULL)"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in _HOLD_CONDITIONS.items()
    )
    return (
        union_by_name([entries, left_out, unreadable])
        .groupBy("feed", "invoice_key")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ],
            *[total("amount", f"leg = '{leg}'").alias(leg) for leg in LEGS],
            F.expr("any(unreadable) AS unreadable"),
            F.expr(f"any({is_incomplete}) AS incomplete"),
        )
        .withColumn("status", F.expr(f"CASE {when_clauses} ELSE '{RELEASED}' END"))
        .select("feed", "invoice_key", "status", *_COUNT_CONDITIONS, *LEGS)
    )
