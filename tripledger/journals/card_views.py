"""Views of individual card legs with extra columns, for reviewing a statement before posting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD
from tripledger.functions import coding, descriptions
from tripledger.functions.aggregates import row_count
from tripledger.functions.reading import integer_code
from tripledger.journals.activity import with_card_activity
from tripledger.journals.card import BASIC_CARD, aggregate_card_invoices, payable_amount
from tripledger.journals.postings import (
    LEDGER_POSTING,
    PAYABLE_POSTING,
    aggregate_by_invoice,
    grand_total,
)
from tripledger.operators.rows import dedup_first
from tripledger.sources.tables import typed_lines


def _posting_columns(posting_type: str, account: int) -> list[Column]:
    return [
        F.lit(posting_type).alias("posting_type"),
        F.lit(account).cast("bigint").alias("account_code"),
        descriptions.header_description("invoice_key", "invoice_date").alias(
            "description"
        ),
    ]


def card_invoice_summary(lines: DataFrame) -> DataFrame:
    """Return each card invoice's payable amount, cardholder, account, merchant and place."""
    attribute_columns = [
        "invoice_date",
        "cardholder",
        "place",
        "account_no",
        "merchant",
        "sales_date",
    ]
    typed = typed_lines(
        {CARD: lines}, "line_id", "invoice_key", "item_no", "gross", *attribute_columns
    )
    items = dedup_first(typed, ["invoice_key", "item_no"])
    return aggregate_by_invoice(items, ["gross"], attribute_columns).select(
        F.col("invoice_key").alias("invoice_no"),
        "invoice_date",
        "cardholder",
        "place",
        payable_amount().alias("gross_amount"),
        "account_no",
        "merchant",
        "sales_date",
        *_posting_columns(PAYABLE_POSTING, coding.PAYABLE_ACCOUNT),
    )


def card_tax_summary(lines: DataFrame) -> DataFrame:
    """Return each card invoice's VAT from the legacy tax column, with its place and sales date."""
    attribute_columns = ["invoice_date", "place", "sales_date"]
    typed = typed_lines(
        {BASIC_CARD: lines}, "line_id", "invoice_key", "vat", *attribute_columns
    )
    return aggregate_by_invoice(typed, ["vat"], attribute_columns).select(
        F.col("invoice_key").alias("invoice_no"),
        "invoice_date",
        "place",
        F.col("vat").alias("tax"),
        "sales_date",
        *_posting_columns(LEDGER_POSTING, coding.TAX_ACCOUNT),
    )


def card_coding_review(lines: DataFrame) -> DataFrame:
    """Return the accounting codes of each card line, flagging incomplete project numbers.

    The account is derived from the flagged value, so a short number never matches a special project.
    """
    coded_lines = with_card_activity(lines).withColumn(
        "project_no", coding.review_project(F.col("project_no"))
    )
    return coded_lines.select(
        "line_id",
        "invoice_no",
        "invoice_date",
        coding.card_account(integer_code("action_no"), F.col("project_no")).alias(
            "account_code"
        ),
        "cost_centre",
        "project_no",
        "activity_code",
        F.lit(LEDGER_POSTING).alias("posting_type"),
        descriptions.card_description("invoice_no", routing=False).alias("description"),
    )


def card_payable_total(lines: DataFrame) -> DataFrame:
    """Return one row with the amount payable on all card invoices, as a payment control total."""
    item_count = F.expr("coalesce(sum(item_count), 0) AS item_count")
    return grand_total(
        aggregate_card_invoices(lines),
        payable_amount(),
        row_count("invoices"),
        item_count,
    )
