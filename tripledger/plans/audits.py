"""Data quality jobs for statement lines and their postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.audits import amounts, balance, cells, coding, invoices, uploads
from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_FEEDS, Feed
from tripledger.journals.combined import ledger
from tripledger.operators.columns import drop_profiled_columns, profile_columns
from tripledger.runtime import checkpoint_reliably, new_run_dir
from tripledger.sinks.tables import write_table
from tripledger.sources import tables
from tripledger.sources.tables import (
    union_per_feed,
    read_feeds,
    read_lines,
    read_uploads,
)

_TYPED_FIELDS = (
    "feed",
    "line_id",
    "file_id",
    "invoice_key",
    "posting_date",
    "travel_date",
    "net",
    "vat",
    "gross",
    "vat_rate",
    "fell_back",
)


def typed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all lines, with parsed amounts and dates, to one table partitioned by feed."""
    output = output or new_run_dir(spark, "typed_lines")
    typed_df = tables.typed_lines(read_feeds(spark, data_dir), *_TYPED_FIELDS)
    return write_table(typed_df, f"{output}/lines", partition_by=["feed"])


def unreadable_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List unparseable amounts, dates and account codes, and write their lines to ``quarantine``."""
    output = output or new_run_dir(spark, "unreadable_cells")
    invalid_df = union_per_feed(
        read_feeds(spark, data_dir), cells.lines_with_unreadable_cells
    )
    return cells.unreadable_cells(write_table(invalid_df, f"{output}/quarantine"))


def empty_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the raw cell columns and write each line table with its empty columns dropped."""
    output = output or new_run_dir(spark, "empty_column_profile")

    def profile_and_write_feed(feed: Feed, lines_df: DataFrame) -> DataFrame:
        profile_df = checkpoint_reliably(
            profile_columns(lines_df, tables.cell_columns(lines_df))
        )
        write_table(
            drop_profiled_columns(lines_df, profile_df),
            f"{output}/{feed.name}_lines.parquet",
        )
        return profile_df

    return union_per_feed(read_feeds(spark, data_dir), profile_and_write_feed)


def amount_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts lost or misparsed under each feed's number format."""
    return union_per_feed(read_feeds(spark, data_dir), cells.compare_readings)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and lines loaded per feed and month, including header-only files."""
    return uploads.count_monthly_loads(
        read_feeds(spark, data_dir), read_uploads(spark, data_dir)
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate statement uploads, regardless of file name."""
    return uploads.repeated_uploads(read_feeds(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate billed lines, within or across files."""
    return union_per_feed(read_feeds(spark, data_dir), uploads.repeated_lines)


def project_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the card and hotel rules format each project number and assign its account."""
    return coding.compare_project_coding(read_feeds(spark, data_dir))


def project_number_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a complete project number for each incomplete one."""
    return coding.suggest_project_repairs(read_feeds(spark, data_dir))


def activity_carry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card lines whose activity was forward-filled across invoices or files and may be wrong."""
    return coding.find_inherited_activities(read_lines(spark, data_dir, CARD))


def card_invoice_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card invoices whose numbers collide once spaces are removed."""
    return invoices.find_invoice_number_collisions(read_lines(spark, data_dir, CARD))


def expense_reference_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expense invoices whose detail and payable postings have different receipt references."""
    return invoices.find_reference_mismatches(
        read_lines(spark, data_dir, HOTEL_EXPENSE)
    )


def invoice_position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each invoice's item numbers, which may indicate lines dropped upstream."""
    return invoices.find_position_gaps(read_feeds(spark, data_dir))


def invoice_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose payable, tax and detail postings do not sum to zero."""
    return balance.find_unbalanced_invoices(ledger(read_feeds(spark, data_dir)))


def invoice_imbalance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each unbalanced invoice's difference by cause."""
    return union_per_feed(read_feeds(spark, data_dir), balance.imbalance_causes)


def vat_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose VAT is inconsistent with their VAT rate or gross amount."""
    return amounts.find_vat_mismatches(read_feeds(spark, data_dir))


def hotel_stated_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotel invoices whose stated total differs from the sum of their lines."""
    return amounts.find_stated_total_mismatches(
        read_feeds(spark, data_dir, HOTEL_FEEDS)
    )


def expense_fallback_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate euro values for foreign-currency amounts the expense journal posts unconverted."""
    return amounts.revalue_unconverted_amounts(
        read_lines(spark, data_dir, HOTEL_EXPENSE)
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets priced far above the median fare for their route."""
    return amounts.fare_outliers(read_lines(spark, data_dir, CARD))
