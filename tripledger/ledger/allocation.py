"""Allocate costs without a cost centre to the cost centres on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import FeedLines
from tripledger.functions.aggregates import amount_or_zero, total
from tripledger.functions.text import trim_to_null
from tripledger.operators.positions import number_rows
from tripledger.operators.rows import lookup_join
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines

_INVOICE_KEY = ["feed", "invoice_key"]


def allocate_unassigned(tables: FeedLines) -> DataFrame:
    """Allocate each invoice's unassigned net to its cost centres, pro rata by their net amounts.

    Uses the largest remainder method so that shares sum exactly: each is rounded down to whole
    cents, and the residual cents go to the largest remainders. If no cost centre on the invoice has
    a positive net, the full amount stays under a null cost centre.
    """
    cost_centre_totals = checkpoint_reliably(
        typed_lines(tables, *_INVOICE_KEY, "cost_centre", "net")
        .filter("invoice_key IS NOT NULL")
        .groupBy(*_INVOICE_KEY, trim_to_null("cost_centre").alias("cost_centre"))
        .agg((total("net") * 100).cast("decimal(18)").alias("cents"))
    )
    is_eligible = "cost_centre IS NOT NULL AND cents > 0"
    invoices = (
        cost_centre_totals.groupBy(*_INVOICE_KEY)
        .agg(
            F.expr("max(IF(cost_centre IS NULL, cents, NULL)) AS unassigned"),
            F.expr(f"sum(IF({is_eligible}, cents, NULL)) AS base"),
        )
        .filter("unassigned <> 0")
    )
    shares = checkpoint_reliably(
        lookup_join(cost_centre_totals, invoices, _INVOICE_KEY)
        .filter(f"IF(base IS NULL, cost_centre IS NULL, {is_eligible})")
        .selectExpr(
            *_INVOICE_KEY,
            "cost_centre",
            "unassigned",
            "coalesce(abs(unassigned) * cents DIV base, abs(unassigned)) AS share",
            "-mod(abs(unassigned) * cents, base) AS shortfall",
        )
    )
    residual_cents = shares.groupBy(*_INVOICE_KEY).agg(
        F.expr("max(abs(unassigned)) - sum(share) AS spare")
    )
    ranked_shares = number_rows(
        shares, _INVOICE_KEY, ["shortfall", "cost_centre"], "turn"
    )
    return lookup_join(ranked_shares, residual_cents, _INVOICE_KEY).select(
        *_INVOICE_KEY,
        "cost_centre",
        amount_or_zero(F.expr("unassigned * 0.01")).alias("unassigned"),
        amount_or_zero(
            F.expr("int(sign(unassigned)) * (share + int(turn <= spare)) * 0.01")
        ).alias("share"),
    )
