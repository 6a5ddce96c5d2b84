"""Publish a single ledger table for all feeds, partitioned by feed and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import Feed
from tripledger.functions.aggregates import debit_and_credit_sums, row_count
from tripledger.sinks.store import Store
from tripledger.sinks.tables import cluster_for_write

_PARTITION_COLUMNS = ("feed", "month")


def _cluster_by_feed_month(postings: DataFrame) -> DataFrame:
    return cluster_for_write(
        postings.withColumn("month", F.trunc("posting_date", "month")),
        *_PARTITION_COLUMNS,
    )


def publish_ledger(postings: DataFrame, store: Store) -> DataFrame:
    """Atomically overwrite the ``ledger`` table with ``postings`` and return the stored table."""
    store.replace("ledger", _cluster_by_feed_month(postings), _PARTITION_COLUMNS)
    store.commit()
    return store.read("ledger")


def republish_month(
    postings: DataFrame, store: Store, feed: Feed, month: date | None
) -> DataFrame:
    """Overwrite a feed's partition for ``month`` (undated if None) and return the full ledger."""
    month_predicate = (
        "month IS NULL" if month is None else f"month = DATE'{month.replace(day=1)}'"
    )
    store.replace_where(
        "ledger",
        _cluster_by_feed_month(postings),
        f"feed = '{feed.name}' AND {month_predicate}",
    )
    store.commit()
    return store.read("ledger")


def compute_control_totals(published_ledger: DataFrame) -> DataFrame:
    """Return entry and invoice counts and debit and credit totals per feed and month."""
    return published_ledger.groupBy(*_PARTITION_COLUMNS).agg(
        row_count("entries"),
        F.expr("count(DISTINCT invoice_key) AS invoices"),
        *debit_and_credit_sums(),
    )
