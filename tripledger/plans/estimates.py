"""Jobs for approximate aggregation, invoice screening and audit sampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripledger.estimates import samples, screening, sketches
from tripledger.feeds import CARD
from tripledger.runtime import checkpoint_reliably, new_run_dir
from tripledger.sinks.store import Store
from tripledger.sinks.tables import write_table
from tripledger.sources.tables import read_feeds, read_lines, read_uploads


def approx_distinct_travellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``sketches`` per cost centre and year, and use them to estimate distinct travellers."""
    output = output or new_run_dir(spark, "approx_distinct_travellers")
    sketches_df = sketches.build_traveller_sketches(read_feeds(spark, data_dir))
    return sketches.estimate_traveller_counts(
        write_table(sketches_df, f"{output}/sketches")
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount percentiles per feed and month, for setting approval limits."""
    return sketches.estimate_amount_percentiles(read_feeds(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes by share of all tickets, as candidates for negotiated fares."""
    return sketches.find_frequent_routes(read_lines(spark, data_dir, CARD))


def seen_invoice_screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Write a Bloom filter of invoices received before ``cut_off`` and screen later ones against it."""
    store = Store(spark, output or new_run_dir(spark, "seen_invoice_screen"))
    feed_dfs = read_feeds(spark, data_dir)
    uploads_df = read_uploads(spark, data_dir)
    invoices_df = checkpoint_reliably(
        screening.get_received_invoices(feed_dfs, uploads_df)
    )
    cut_off_sql = f"TIMESTAMP_NTZ'{cut_off}'"
    screening.write_invoice_bloom_filter(
        invoices_df.filter(f"first_received < {cut_off_sql}"), store
    )
    return screening.screen_invoices(
        invoices_df.filter(f"last_received >= {cut_off_sql}"), store
    )


def audit_sample_monetary_unit(
    spark: SparkSession, data_dir: str, start: int = 5_000, interval: int = 10_000
) -> DataFrame:
    """Draw a systematic audit sample with selection probability proportional to line amount."""
    return samples.monetary_unit_sample(read_feeds(spark, data_dir), start, interval)


def audit_sample_stratified(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of lines, stratified by feed and cost centre."""
    return samples.stratified_sample(read_feeds(spark, data_dir), size, seed)
