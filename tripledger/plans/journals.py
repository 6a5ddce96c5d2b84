"""Jobs that build journals, individual posting legs and summary views from the line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.audits.cells import FATAL_KINDS, lines_with_unreadable_cells
from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_INVOICE
from tripledger.journals import activity, card, card_views, combined, hotel, preview
from tripledger.journals.postings import select_labelled_columns, order_journal
from tripledger.runtime import checkpoint_reliably, new_run_dir, run_concurrently
from tripledger.sinks.tables import write_table
from tripledger.sources.tables import union_per_feed, read_feeds, read_lines


def card_journal(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Post all card lines to ``journal`` and record those with an invalid date or account code."""
    output = output or new_run_dir(spark, "card_journal")
    lines_df = read_lines(spark, data_dir, CARD)
    journal_df = card.card_journal(lines_df, strict=strict)
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(journal_df, f"{output}/journal"),
        lambda: write_table(
            lines_with_unreadable_cells(CARD, lines_df, FATAL_KINDS),
            f"{output}/unreadable_lines",
        ),
    )
    return written_df


def hotel_invoice_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Post all hotel invoice lines to ``journal``."""
    output = output or new_run_dir(spark, "hotel_invoice_journal")
    journal_df = hotel.hotel_invoice_journal(read_lines(spark, data_dir, HOTEL_INVOICE))
    return write_table(journal_df, f"{output}/journal")


def hotel_expense_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Post all hotel expense lines to ``journal``."""
    output = output or new_run_dir(spark, "hotel_expense_journal")
    journal_df = hotel.hotel_expense_journal(read_lines(spark, data_dir, HOTEL_EXPENSE))
    return write_table(journal_df, f"{output}/journal")


def card_journal_basic(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the basic card journal and write it to ``journal``, sorted and with column labels."""
    output = output or new_run_dir(spark, "card_journal_basic")
    lines_df = read_lines(spark, data_dir, CARD)
    journal_df = checkpoint_reliably(card.card_journal_basic(lines_df, strict=strict))
    write_table(
        select_labelled_columns(order_journal(journal_df), CARD), f"{output}/journal"
    )
    return journal_df


def card_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payable postings of the card journal."""
    return card.card_payable(read_lines(spark, data_dir, CARD))


def card_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax postings of the card journal."""
    return card.card_tax(read_lines(spark, data_dir, CARD))


def card_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail postings of the card journal."""
    return card.card_detail(read_lines(spark, data_dir, CARD))


def hotel_invoice_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payable postings of the hotel invoice journal."""
    return hotel.hotel_invoice_payable(read_lines(spark, data_dir, HOTEL_INVOICE))


def hotel_invoice_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax postings of the hotel invoice journal."""
    return hotel.hotel_invoice_tax(read_lines(spark, data_dir, HOTEL_INVOICE))


def hotel_invoice_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail postings of the hotel invoice journal."""
    return hotel.hotel_invoice_detail(read_lines(spark, data_dir, HOTEL_INVOICE))


def hotel_expense_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payable postings of the hotel expense journal."""
    return hotel.hotel_expense_payable(read_lines(spark, data_dir, HOTEL_EXPENSE))


def hotel_expense_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax postings of the hotel expense journal."""
    return hotel.hotel_expense_tax(read_lines(spark, data_dir, HOTEL_EXPENSE))


def hotel_expense_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail postings of the hotel expense journal."""
    return hotel.hotel_expense_detail(read_lines(spark, data_dir, HOTEL_EXPENSE))


def card_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card invoice's payable amount, cardholder, account, merchant and location."""
    return card_views.card_invoice_summary(read_lines(spark, data_dir, CARD))


def card_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VAT per card invoice, based on the legacy tax column."""
    return card_views.card_tax_summary(read_lines(spark, data_dir, CARD))


def card_coding_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account coding of each card line, flagging incomplete project numbers."""
    return card_views.card_coding_review(read_lines(spark, data_dir, CARD))


def card_payable_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payable across all card invoices."""
    return card_views.card_payable_total(read_lines(spark, data_dir, CARD))


def card_activity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card line's activity code (flight or rail) and the line it was derived from."""
    return activity.trace_activity_sources(read_lines(spark, data_dir, CARD))


def journal_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payable, tax and detail entries in each journal."""
    return combined.count_entries_by_feed(read_feeds(spark, data_dir))


def journal_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries with a gapless sequence number per journal, for exports and audits."""
    columns = (
        "feed",
        "leg",
        "line_id",
        "invoice_key",
        "account_code",
        "invoice_no",
        "amount",
    )
    return combined.with_entry_numbers(
        combined.ledger(read_feeds(spark, data_dir)).select(*columns)
    )


def journal_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each journal with its first entries, two entry ranges and its last entries."""
    return union_per_feed(read_feeds(spark, data_dir), preview.preview_lines)
