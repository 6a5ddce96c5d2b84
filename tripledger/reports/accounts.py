"""Accounting reports for the period close.

Window functions run after aggregating to days or months, so window size is bounded by the number
of periods rather than the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.feeds import HOTEL_INVOICE, FeedLines
from tripledger.functions.aggregates import (
    debit_and_credit_sums,
    amount_or_zero,
    row_count,
    total,
)
from tripledger.functions.coding import tax_code
from tripledger.functions.text import trim_to_null
from tripledger.journals.postings import aggregate_by_invoice
from tripledger.operators.columns import lenient_dates
from tripledger.operators.rows import lookup_join
from tripledger.sources.tables import deduplicate_uploads, typed_lines


def trial_balance(postings: DataFrame) -> DataFrame:
    """Return debit, credit and running balance per account and month, undated postings first."""
    running_window = Window.partitionBy("account_code").orderBy("month")
    return (
        postings.groupBy(
            "account_code", F.expr("trunc(posting_date, 'month') AS month")
        )
        .agg(row_count("entries"), *debit_and_credit_sums())
        .withColumn(
            "balance",
            amount_or_zero(F.expr("sum(debit - credit)").over(running_window)),
        )
    )


def vat_return(tables: FeedLines) -> DataFrame:
    """Aggregate net and VAT amounts by feed, quarter and tax code.

    ``unposted_vat`` is the VAT on lines without an invoice number, which get no tax posting.
    """
    return (
        typed_lines(
            tables, "feed", "invoice_key", "posting_date", "net", "vat", "vat_rate"
        )
        .groupBy(
            "feed",
            F.expr("trunc(posting_date, 'quarter') AS quarter"),
            tax_code(F.col("vat_rate")).alias("tax_code"),
        )
        .agg(
            row_count("lines"),
            total("net").alias("net"),
            total("vat").alias("vat"),
            total("vat", "invoice_key IS NULL").alias("unposted_vat"),
        )
    )


def foreign_vat(tables: FeedLines, home_country: str = "DE") -> DataFrame:
    """Aggregate the VAT charged by foreign hotels by country, year and currency.

    The journals post foreign VAT to the regular tax account, but it must be reclaimed from the
    hotel's country. A claim requires the hotel's tax number, so ``documented_vat`` includes only
    lines that have one. VAT stated only in the hotel's local currency is summed in that currency.
    """
    fields = ("feed", "invoice_key", "hotel_country", "provider_tax_no", "posting_date")
    return (
        typed_lines(tables, *fields, "vat", "vat_currency")
        .withColumns(
            {
                "country": F.upper(trim_to_null("hotel_country")),
                "tax_no": trim_to_null("provider_tax_no"),
            }
        )
        .withColumnRenamed("vat_currency", "currency")
        .filter((F.col("country") != home_country) & (F.col("vat") != 0))
        .groupBy("country", F.expr("year(posting_date) AS year"), "currency")
        .agg(
            F.expr("count(DISTINCT feed, invoice_key) AS invoices"),
            row_count("lines"),
            total("vat").alias("vat"),
            total("vat", "tax_no IS NOT NULL").alias("documented_vat"),
        )
    )


def late_accruals(tables: FeedLines, uploads: DataFrame) -> DataFrame:
    """Return spend per cost centre whose statement was received after the month of travel.

    ``still_to_come`` is the net amount for that travel month received after ``received_month``.
    """
    file_key = ["feed", "file_id"]
    file_totals = (
        typed_lines(tables, *file_key, "cost_centre", "travel_date", "net")
        .groupBy(
            *file_key,
            "cost_centre",
            F.expr("trunc(travel_date, 'month') AS travel_month"),
        )
        .agg(row_count("lines"), total("net").alias("net"))
    )
    later_months_window = (
        Window.partitionBy("cost_centre", "travel_month")
        .orderBy(F.desc("received_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup_join(file_totals, deduplicate_uploads(uploads), file_key)
        .withColumn("received_month", F.expr("trunc(date(received_at), 'month')"))
        .filter("received_month > travel_month")
        .groupBy("cost_centre", "travel_month", "received_month")
        .agg(F.expr("sum(lines) AS lines"), total("net").alias("net"))
        .withColumn(
            "still_to_come", amount_or_zero(F.sum("net").over(later_months_window))
        )
    )


def due_schedule(lines: DataFrame) -> DataFrame:
    """Return the hotel invoice amounts billed, falling due and not yet due, per day.

    An invoice without a valid due date is due on its billing date.
    """
    fields = ("invoice_key", "line_id", "gross", "posting_date", "due_date")
    parsed_lines = lenient_dates(
        typed_lines({HOTEL_INVOICE: lines}, *fields), ["due_date"]
    )
    daily_totals = (
        aggregate_by_invoice(parsed_lines, ["gross"], ["posting_date", "due_date"])
        .filter("posting_date IS NOT NULL")
        .selectExpr(
            "gross",
            "stack(2, posting_date, 1, greatest(posting_date, due_date), -1) AS (day, opened)",
        )
        .groupBy("day")
        .agg(
            total("gross", "opened > 0").alias("billed"),
            total("gross", "opened < 0").alias("falling_due"),
            F.expr("sum(opened) AS opened"),
        )
    )
    running_window = Window.orderBy("day")
    return daily_totals.select(
        "day",
        "billed",
        "falling_due",
        F.sum("opened").over(running_window).alias("open_invoices"),
        amount_or_zero(F.expr("sum(billed - falling_due)").over(running_window)).alias(
            "open_amount"
        ),
    )
