"""Audits for invoice numbering issues that make ledger lookups misleading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import HOTEL_EXPENSE, FeedLines
from tripledger.functions.aggregates import row_count, total
from tripledger.functions.coding import compact_invoice_no
from tripledger.functions.descriptions import RECEIPT_COLUMNS, receipt_reference
from tripledger.journals.card import aggregate_card_invoices, payable_amount
from tripledger.journals.postings import first_by_invoice
from tripledger.operators.ordering import MAX, by_id, with_preceding_aggregates
from tripledger.operators.rows import lookup_join
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines


def find_invoice_number_collisions(lines: DataFrame) -> DataFrame:
    """Return card invoices that are posted separately but share a printed invoice number."""
    invoices_df = checkpoint_reliably(
        aggregate_card_invoices(lines).select(
            "invoice_key",
            compact_invoice_no("invoice_key").alias("printed_no"),
            "lines",
            F.expr("position AS first_line_id"),
            payable_amount().alias("payable"),
        )
    )
    collisions_df = (
        invoices_df.groupBy("printed_no")
        .agg(row_count("spellings"))
        .filter("spellings > 1")
    )
    return lookup_join(invoices_df, collisions_df, ["printed_no"]).select(
        "invoice_key", "printed_no", "spellings", "lines", "first_line_id", "payable"
    )


def find_reference_mismatches(lines: DataFrame) -> DataFrame:
    """Return expense invoices where a detail's receipt reference differs from the payable's."""
    receipt_totals_df = checkpoint_reliably(
        typed_lines(
            {HOTEL_EXPENSE: lines}, "invoice_key", "line_id", "net", *RECEIPT_COLUMNS
        )
        .filter("invoice_key IS NOT NULL")
        .groupBy("invoice_key", *RECEIPT_COLUMNS)
        .agg(
            F.expr("min(line_id) AS line_id"),
            row_count("lines"),
            total("net").alias("net"),
        )
    )
    payables_df = first_by_invoice(receipt_totals_df, *RECEIPT_COLUMNS).select(
        "invoice_key", receipt_reference().alias("payable_reference")
    )
    is_mismatch = "own_reference <> payable_reference"
    return (
        lookup_join(
            receipt_totals_df.withColumn("own_reference", receipt_reference()),
            payables_df,
            ["invoice_key"],
        )
        .groupBy("invoice_key", "payable_reference")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("count(DISTINCT own_reference) AS distinct_references"),
            F.expr(f"sum(IF({is_mismatch}, lines, 0)) AS stray_lines"),
            total("net", is_mismatch).alias("stray_net"),
        )
        .filter("stray_lines > 0")
    )


def find_position_gaps(tables: FeedLines) -> DataFrame:
    """Return the ranges of missing item numbers between 1 and each invoice's maximum."""
    item_numbers_df = (
        typed_lines(tables, "feed", "invoice_key", "item_no")
        .filter(r"invoice_key IS NOT NULL AND item_no RLIKE r'\A\d{1,18}\z'")
        .selectExpr("feed", "invoice_key", "try_cast(item_no AS bigint) AS number")
        .distinct()
        .selectExpr("*", "number AS highest")
    )
    return (
        with_preceding_aggregates(
            item_numbers_df, by_id("number", ["feed", "invoice_key"]), highest=MAX
        )
        .selectExpr(
            "feed",
            "invoice_key",
            "coalesce(highest_before, 0) + 1 AS gap_from",
            "number - 1 AS gap_to",
        )
        .selectExpr("*", "gap_to - gap_from + 1 AS missing")
        .filter("missing > 0")
    )
