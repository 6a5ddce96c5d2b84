"""Screen new invoices against a Bloom filter of previously posted invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import FeedLines
from tripledger.functions.coding import compact_invoice_no
from tripledger.operators import bloom
from tripledger.operators.rows import lookup_join
from tripledger.sinks.store import Store
from tripledger.sources.tables import deduplicate_uploads, typed_lines

_INVOICE_KEY = ["feed", "printed_no"]


def get_received_invoices(tables: FeedLines, uploads_df: DataFrame) -> DataFrame:
    """Return the first and last received timestamps per feed and invoice number, ignoring spaces."""
    file_invoices_df = (
        typed_lines(tables, "feed", "file_id", "invoice_key").dropna().distinct()
    )
    return (
        lookup_join(
            file_invoices_df, deduplicate_uploads(uploads_df), ["feed", "file_id"]
        )
        .groupBy("feed", compact_invoice_no("invoice_key").alias("printed_no"))
        .agg(
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
    )


def write_invoice_bloom_filter(invoices_df: DataFrame, store: Store) -> None:
    """Build a Bloom filter of the invoices and commit it to the store.

    The bit array takes under three bytes per invoice, and no invoice numbers are stored.
    """
    num_words = bloom.estimate_filter_words(invoices_df.count())
    store.replace(
        "seen_invoices", bloom.build_filter(invoices_df, _INVOICE_KEY, num_words)
    )
    store.commit(words=num_words)


def screen_invoices(invoices_df: DataFrame, store: Store) -> DataFrame:
    """Set ``maybe_seen`` for each invoice by probing the stored Bloom filter.

    False positives are rare, and there are no false negatives.
    """
    bloom_filter_df = store.read("seen_invoices")
    return bloom.probe_filter(
        invoices_df.select(*_INVOICE_KEY),
        _INVOICE_KEY,
        bloom_filter_df,
        store.notes["words"],
        "maybe_seen",
    )
