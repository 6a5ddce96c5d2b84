"""Amount reconciliation, currency revaluation and outlier detection."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.feeds import BILLING_CURRENCY, CARD, FeedLines
from tripledger.functions.aggregates import first_non_null, total
from tripledger.functions.coding import is_ticket
from tripledger.functions.reading import (
    CENT,
    TOTAL_TYPE,
    UNITS_PER_EURO,
    day_month_year,
)
from tripledger.functions.text import folded, trim_to_null
from tripledger.operators.columns import parse_grouped_amounts
from tripledger.operators.medians import doubled_median
from tripledger.operators.rows import lookup_join
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines


def find_vat_mismatches(tables: FeedLines, tolerance: Decimal = 2 * CENT) -> DataFrame:
    """Return lines where VAT does not match the rate, or net plus VAT does not match gross.

    A card line's gross covers its whole item, so only the first check applies to it.
    """
    lines_df = typed_lines(tables, "feed", "line_id", "net", "vat", "vat_rate", "gross")
    differences_sql = f"""named_struct(
        'rate_gap', CAST(vat - round(net * vat_rate, 0) * 0.01 AS {TOTAL_TYPE}),
        'sum_gap', CAST(IF(feed = '{CARD.name}', NULL, gross - net - vat) AS {TOTAL_TYPE}))"""
    # The inline() generator blocks predicate pushdown, so each value is parsed only once.
    return lines_df.selectExpr(
        "feed", "line_id", "net", "vat", "vat_rate", f"inline(array({differences_sql}))"
    ).filter(f"abs(rate_gap) > {tolerance} OR abs(sum_gap) > {tolerance}")


def find_stated_total_mismatches(
    tables: FeedLines, tolerance: Decimal = CENT
) -> DataFrame:
    """Return hotel invoices whose stated total is missing, varies, or differs from the line sum."""
    fields = ("feed", "invoice_key", "line_id", "file_id", "gross", "invoice_gross")
    subtotals_df = (
        typed_lines(tables, *fields)
        .filter("invoice_key IS NOT NULL")
        .groupBy("feed", "invoice_key", "file_id", "invoice_gross")
        .agg(F.expr("min(line_id) AS line_id"), total("gross").alias("gross"))
    )
    stated_total = first_non_null("invoice_gross", "line_id").cast(TOTAL_TYPE)
    return (
        subtotals_df.groupBy("feed", "invoice_key")
        .agg(
            stated_total.alias("stated"),
            F.expr("count(DISTINCT invoice_gross) AS stated_values"),
            total("gross").alias("summed"),
            (total("gross") - stated_total).cast(TOTAL_TYPE).alias("difference"),
            F.expr("count(DISTINCT file_id) AS files"),
        )
        .filter(
            f"stated IS NULL OR stated_values > 1 OR abs(difference) >= {tolerance}"
        )
    )


def revalue_unconverted_amounts(lines: DataFrame) -> DataFrame:
    """Estimate the euro value of foreign amounts that the hotel expense journal posts unconverted.

    Daily exchange rates are derived from lines with both billing and sales currency amounts. Each
    line uses the latest rate on or before its receipt date. The forward-fill window is partitioned
    by currency and runs over daily aggregates rather than individual lines.
    """
    amounts_df = parse_grouped_amounts(lines, ["gross_bc", "gross_sc"])
    foreign_currency_df = amounts_df.filter(
        F.isnotnull(trim_to_null("sales_currency"))
        & (F.col("sales_currency") != BILLING_CURRENCY)
    ).select(
        "line_id",
        "sales_currency",
        day_month_year("receipt_date").alias("day"),
        F.col("gross_bc").alias("billed"),
        F.col("gross_sc").alias("posted"),
    )
    filter_sql = "FILTER (WHERE billed > 0 AND posted > 0)"
    window = Window.partitionBy("sales_currency").orderBy("day")
    rates_df = (
        foreign_currency_df.groupBy("sales_currency", "day")
        .agg(
            F.expr(
                f"double(sum(billed) {filter_sql}) / double(sum(posted) {filter_sql}) AS rate"
            )
        )
        .withColumn(
            "known", F.expr("IF(rate IS NULL OR day IS NULL, NULL, struct(day, rate))")
        )
        .select(
            "sales_currency", "day", F.last("known", True).over(window).alias("latest")
        )
    )
    unconverted_df = foreign_currency_df.filter("billed IS NULL AND posted IS NOT NULL")
    return lookup_join(
        unconverted_df, rates_df, ["sales_currency", "day"], "left"
    ).selectExpr(
        "line_id",
        "sales_currency",
        "posted",
        "latest.day AS rate_date",
        "latest.rate",
        "posted * latest.rate AS revalued",
    )


def fare_outliers(
    lines: DataFrame, min_tickets: int = 5, mad_factor: int = 6, median_factor: int = 2
) -> DataFrame:
    """Return tickets priced far above the exact median for their line type and route.

    A ticket is an outlier if its net exceeds both ``median_factor`` times the median and the median
    plus ``mad_factor`` times the median absolute deviation (MAD). Groups with fewer than
    ``min_tickets`` tickets are skipped.
    """
    keys = ["line_type", "route"]
    tickets_df = checkpoint_reliably(
        lines.filter(is_ticket(F.col("line_type")))
        .withColumns({"route": folded("routing"), "net": CARD.amount("net")})
        .filter("route IS NOT NULL AND net > 0")
        .selectExpr(
            "line_id", *keys, "net", f"CAST(net * {UNITS_PER_EURO} AS bigint) AS units"
        )
    )
    # Doubling each median keeps all values integral, so the comparisons below are exact.
    medians_df = checkpoint_reliably(
        doubled_median(tickets_df, keys, "units")
        .filter(f"size >= {min_tickets}")
        .selectExpr(*keys, "size AS tickets", "doubled_median AS median2")
    )
    deviations_df = lookup_join(tickets_df, medians_df, keys).selectExpr(
        "*", "abs(2 * units - median2) AS distance2"
    )
    mad_df = doubled_median(deviations_df, keys, "distance2").selectExpr(
        *keys, "doubled_median AS spread4"
    )
    return (
        lookup_join(
            deviations_df.filter(f"2BD * units > {median_factor}BD * median2"),
            mad_df,
            keys,
        )
        .filter(f"4BD * units > 2BD * median2 + {mad_factor}BD * spread4")
        .selectExpr(
            "line_id",
            *keys,
            "net",
            "tickets",
            f"median2 / {2 * UNITS_PER_EURO} AS median_net",
            f"spread4 / {4 * UNITS_PER_EURO} AS spread",
        )
    )
