"""Find unbalanced invoices and break down each imbalance by cause."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD, Feed
from tripledger.functions.aggregates import amount_or_zero, row_count, total
from tripledger.functions.coding import credit_amount
from tripledger.functions.reading import CENT
from tripledger.journals.card import PAYABLE_SCALE
from tripledger.journals.postings import DETAIL, LEGS
from tripledger.sources.tables import typed_lines

_DEBIT = "(coalesce(net, 0) + coalesce(vat, 0))"
_HAS_NET_AND_VAT = "net IS NOT NULL AND vat IS NOT NULL"


def find_unbalanced_invoices(
    postings: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return invoices whose posting legs are out of balance by at least ``tolerance``.

    Detail postings without an invoice number are grouped under one null key per feed.
    """
    return (
        postings.groupBy("feed", "invoice_key")
        .agg(
            *[total("amount", f"leg = '{leg}'").alias(leg) for leg in LEGS],
            total("amount").alias("difference"),
            F.expr(f"count_if(leg = '{DETAIL}') AS lines"),
            F.expr(
                f"count_if(leg = '{DETAIL}' AND amount IS NULL) AS lines_without_net"
            ),
        )
        .filter(f"abs(difference) >= {tolerance}")
    )


def _card_charges(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return each card item's gross, with separate debits for distinct and duplicate lines."""
    item_keys = ["invoice_key", "item_no"]
    dedup_cols = ["line_type", "service_line2", "gross", "net", "vat"]
    return (
        typed_lines({feed: lines}, "line_id", *item_keys, *dedup_cols)
        .groupBy(*item_keys, *dedup_cols)
        .agg(F.expr("min(line_id) AS line_id"), row_count("copies"))
        .groupBy(*item_keys)
        .agg(
            F.expr("min_by(gross, line_id) AS gross"),
            total(F.expr(_DEBIT)).alias("debit"),
            total(F.expr(f"decimal(copies - 1) * {_DEBIT}")).alias("repeated"),
            F.expr(f"every({_HAS_NET_AND_VAT}) AS complete"),
        )
    )


def _hotel_charges(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return each hotel line's gross and debit amounts.

    Duplicate lines are both debited and credited again, so they cause no imbalance.
    """
    return typed_lines({feed: lines}, "invoice_key", "gross", "net", "vat").selectExpr(
        "*", f"{_DEBIT} AS debit", "0 AS repeated", f"{_HAS_NET_AND_VAT} AS complete"
    )


def imbalance_causes(
    feed: Feed, lines: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Break down each unbalanced invoice's ``difference`` into four additive components.

    - ``repeated_lines``: duplicate card lines with the same type, text and amounts within an item.
      They are debited again, but not credited again.
    - ``missing_amounts``: charges whose net, VAT or gross is missing or cannot be parsed.
    - ``inconsistent_amounts``: other charges where net plus VAT does not equal gross.
    - ``rounding``: the difference from rounding a card payable to cents.
    """
    is_card = feed.name == CARD.name
    charges_df = _card_charges(feed, lines) if is_card else _hotel_charges(feed, lines)
    diff = F.expr("debit - coalesce(gross, 0)")
    is_complete = "(complete AND gross IS NOT NULL)"
    payable = credit_amount(total("gross"), PAYABLE_SCALE if is_card else None)
    return (
        charges_df.filter("invoice_key IS NOT NULL")
        .groupBy("invoice_key")
        .agg(
            amount_or_zero(payable + total("debit") + total("repeated")).alias(
                "difference"
            ),
            total("repeated").alias("repeated_lines"),
            total(diff, f"NOT {is_complete}").alias("missing_amounts"),
            total(diff, is_complete).alias("inconsistent_amounts"),
            amount_or_zero(payable + total("gross")).alias("rounding"),
        )
        .filter(f"abs(difference) >= {tolerance}")
    )
