"""Preview the first and last entries of a journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.feeds import CARD, Feed
from tripledger.journals.activity import explicit_travel_mode
from tripledger.journals.combined import build_feed_journal, with_posting_date
from tripledger.journals.postings import INVOICE_LEGS, JOURNAL_COLUMNS, with_sort_key
from tripledger.operators.ordering import LINE_ORDER, RowOrder
from tripledger.operators.positions import head_rows, slice_rows, tail_rows
from tripledger.operators.rows import union_by_name
from tripledger.runtime import checkpoint_reliably, run_concurrently

# Preview sections as inclusive entry number ranges, and the number of rows in the tail section.
SECTIONS = {"head": (1, 10), "range_a": (3, 7), "range_b": (8, 13)}
TAIL_ROWS = 5

_LEADING_ROWS = max(last for _, last in SECTIONS.values())


def preview(
    feed: Feed, journal: DataFrame, total_entries: int, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Return the `SECTIONS` and the tail of a journal with ``total_entries`` rows."""
    keyed, sort_key = with_sort_key(with_posting_date(feed, journal), order)
    preview_columns = [name for name in JOURNAL_COLUMNS if name in keyed.columns]
    # The unpartitioned window is safe because it only runs over the few rows of one section.
    row_number = F.row_number().over(Window.orderBy(*sort_key)).cast("bigint")

    def build_section(name: str, df: DataFrame, offset: int) -> DataFrame:
        return df.withColumn("entry_no", row_number + offset).selectExpr(
            f"'{name}' AS section", "entry_no", *preview_columns
        )

    leading_sections = [
        build_section(name, slice_rows(keyed, first - 1, last, sort_key), first - 1)
        for name, (first, last) in SECTIONS.items()
    ]
    tail_section = build_section(
        "tail", tail_rows(keyed, TAIL_ROWS, sort_key), max(total_entries - TAIL_ROWS, 0)
    )
    return union_by_name([*leading_sections, tail_section])


def preview_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Build a `preview` from a line table, posting only the lines that can affect the result.

    These are the lines of the lowest invoice numbers, the first and last lines of the table and,
    for cards, the lines from which the last lines can inherit their activity.
    """
    line_ids = lines.select("line_id")
    boundary_ids = [
        head_rows(line_ids, _LEADING_ROWS, ["line_id"]),
        tail_rows(line_ids, TAIL_ROWS, ["line_id"]),
    ]
    if feed.name == CARD.name:
        ids_with_mode = lines.filter(F.isnotnull(explicit_travel_mode())).select(
            "line_id"
        )
        boundary_ids.append(tail_rows(ids_with_mode, TAIL_ROWS + 1, ["line_id"]))
    invoices = lines.select("invoice_no").dropna().distinct()
    boundary_rows, first_invoices, (total_entries,) = run_concurrently(
        lines.sparkSession,
        union_by_name(boundary_ids).collect,
        head_rows(invoices, _LEADING_ROWS, ["invoice_no"]).collect,
        lines.selectExpr(
            f"count(*) + {len(INVOICE_LEGS)} * count(DISTINCT invoice_no)"
        ).first,
    )
    relevant_lines = lines.filter(
        F.col("line_id").isin([row.line_id for row in boundary_rows])
        | F.col("invoice_no").isin([row.invoice_no for row in first_invoices])
    )
    return preview(
        feed,
        checkpoint_reliably(build_feed_journal(feed, relevant_lines)),
        total_entries,
    )
