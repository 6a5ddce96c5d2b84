"""Jobs that report on the ledger and on travel spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.feeds import CARD, HOTEL_FEEDS, HOTEL_INVOICE
from tripledger.journals.combined import ledger, build_ledger_details
from tripledger.reports import accounts, spend
from tripledger.sources.tables import read_feeds, read_lines, read_uploads


def trial_balance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debit, credit and running balance per account and month."""
    return accounts.trial_balance(ledger(read_feeds(spark, data_dir)))


def vat_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net, VAT and VAT not posted to the tax account per quarter and tax code."""
    return accounts.vat_return(read_feeds(spark, data_dir))


def foreign_vat_reclaim(
    spark: SparkSession, data_dir: str, home_country: str = "DE"
) -> DataFrame:
    """Sum foreign hotel VAT per country and year for refund claims."""
    return accounts.foreign_vat(read_feeds(spark, data_dir, HOTEL_FEEDS), home_country)


def late_posting_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end accruals for travel whose statement arrived in a later month."""
    return accounts.late_accruals(
        read_feeds(spark, data_dir), read_uploads(spark, data_dir)
    )


def payables_due_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily payment schedule for hotel invoices."""
    return accounts.due_schedule(read_lines(spark, data_dir, HOTEL_INVOICE))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posted spend by cost centre, project and activity, with subtotals."""
    return spend.spend_rollup(build_ledger_details(read_feeds(spark, data_dir)))


def cost_centre_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly flight, rail and hotel spend per cost centre, with the prior-year total."""
    return spend.monthly_spend(build_ledger_details(read_feeds(spark, data_dir)))


def top_suppliers_per_cost_centre(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` merchants or hotels by spend for each cost centre."""
    return spend.top_suppliers(read_feeds(spark, data_dir), count)


def route_segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate segment counts and spend by origin and destination."""
    return spend.segment_spend(read_lines(spark, data_dir, CARD))


def traveller_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise tickets, fees and hotel charges into trips, and compute each trip's cost."""
    return spend.trips(read_feeds(spark, data_dir))
