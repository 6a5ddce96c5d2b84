"""Build the journal for any feed and union the journals of several feeds into one ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_INVOICE, Feed, FeedLines
from tripledger.journals import card, hotel
from tripledger.journals.postings import journal_stats, union_legs, with_sort_key
from tripledger.operators.ordering import LINE_ORDER, RowOrder
from tripledger.operators.positions import number_rows
from tripledger.sources.tables import union_per_feed

_TOTALS_BUILDERS = {
    CARD.name: card.card_totals,
    HOTEL_INVOICE.name: hotel.hotel_invoice_totals,
    HOTEL_EXPENSE.name: hotel.hotel_expense_totals,
}
_DETAIL_BUILDERS = {
    CARD.name: card.card_detail,
    HOTEL_INVOICE.name: hotel.hotel_invoice_detail,
    HOTEL_EXPENSE.name: hotel.hotel_expense_detail,
}


def build_feed_totals(
    feed: Feed, lines: DataFrame, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build the payable and tax postings for the given feed."""
    return _TOTALS_BUILDERS[feed.name](lines, feed, order)


def build_feed_details(
    feed: Feed, lines: DataFrame, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build the detail postings for the given feed."""
    return _DETAIL_BUILDERS[feed.name](lines, feed, order)


def build_feed_journal(
    feed: Feed, lines: DataFrame, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build the complete journal for the given feed."""
    return union_legs(
        build_feed_totals(feed, lines, order), build_feed_details(feed, lines, order)
    )


def with_posting_date(feed: Feed, postings: DataFrame) -> DataFrame:
    """Rename the feed-specific date column to the common name ``posting_date``."""
    return postings.withColumnRenamed(feed.date_column, "posting_date")


def ledger(tables: FeedLines) -> DataFrame:
    """Union all postings of the given feeds, with ``feed`` and ``posting_date`` columns."""
    return union_per_feed(
        tables,
        lambda feed, lines: with_posting_date(feed, build_feed_journal(feed, lines)),
    )


def build_ledger_details(tables: FeedLines) -> DataFrame:
    """Build only the detail leg of `ledger`."""
    return union_per_feed(
        tables,
        lambda feed, lines: with_posting_date(feed, build_feed_details(feed, lines)),
    )


def count_entries_by_feed(tables: FeedLines) -> DataFrame:
    """Count entries of each kind, returning one row per feed, including empty feeds."""
    return union_per_feed(
        tables, lambda feed, lines: journal_stats(build_feed_journal(feed, lines))
    )


def with_entry_numbers(postings: DataFrame) -> DataFrame:
    """Add ``entry_no`` to ledger postings: a gapless, 1-based sequence per feed in journal order."""
    keyed, sort_key = with_sort_key(postings)
    other_columns = [name for name in postings.columns if name != "feed"]
    return number_rows(keyed, ["feed"], sort_key, "entry_no").select(
        "feed", "entry_no", *other_columns
    )
