"""Jobs for record matching and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_FEEDS, HOTEL_INVOICE
from tripledger.matching import charges, groups
from tripledger.sources.tables import read_feeds, read_lines


def hotel_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotel charges that were both invoiced centrally and claimed by receipt."""
    hotel_tables = read_feeds(spark, data_dir, HOTEL_FEEDS)
    return charges.find_double_billing(
        hotel_tables[HOTEL_INVOICE], hotel_tables[HOTEL_EXPENSE]
    )


def overlapping_hotel_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nights on which a traveller is billed for rooms in different towns."""
    return charges.find_overlapping_nights(read_feeds(spark, data_dir, HOTEL_FEEDS))


def card_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card refund to the charge it reverses, keeping unmatched refunds."""
    return charges.match_refunds(read_lines(spark, data_dir, CARD))


def hotel_rebill_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each hotel invoice through its rebill chain to the original invoice."""
    return groups.trace_rebill_chains(read_lines(spark, data_dir, HOTEL_INVOICE))


def receipt_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hotel receipts that share payments and must be cleared together."""
    return groups.group_receipts(read_lines(spark, data_dir, HOTEL_EXPENSE))


def traveller_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve traveller identities across name changes, spelling variants and new personal IDs."""
    return groups.group_travellers(read_feeds(spark, data_dir, HOTEL_FEEDS))


def hotel_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelt and renamed hotels to their canonical supplier."""
    return groups.group_providers(read_feeds(spark, data_dir, HOTEL_FEEDS))
