"""Build the journals for the hotel invoice and hotel expense feeds.

Detail postings need no shuffle. The payable and tax legs share one aggregation by invoice, with
partial aggregation before the shuffle. The functions accept both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import HOTEL_EXPENSE, HOTEL_INVOICE, Feed
from tripledger.functions import coding, descriptions
from tripledger.functions.reading import day_month_year
from tripledger.journals.postings import (
    DETAIL,
    INVOICE_LEGS,
    PAYABLE,
    TAX,
    aggregate_by_invoice,
    case_by_leg,
    post,
    union_legs,
    explode_legs,
)
from tripledger.operators.columns import (
    apply_currency_fallback,
    parse_columns,
    require_columns,
)
from tripledger.operators.ordering import LINE_ORDER, RowOrder

# Optional array column listing the columns missing from a line's batch. Descriptions omit
# missing columns but still render null values of existing columns.
ABSENT_COLUMNS = "absent_columns"


def _prepare_lines(lines: DataFrame, feed: Feed, order: RowOrder) -> DataFrame:
    """Validate required columns, null-fill missing optional ones, and derive key, date and amounts."""
    require_columns(lines, [*order.within, *order.columns, *feed.required])
    existing_columns = set(lines.columns)
    missing_columns = [name for name in feed.headers if name not in existing_columns]
    new_columns = {name: F.expr("CAST(NULL AS string)") for name in missing_columns}
    if ABSENT_COLUMNS not in existing_columns:
        new_columns[ABSENT_COLUMNS] = F.lit(missing_columns).cast("array<string>")
    new_columns["invoice_key"] = F.col("invoice_no")
    new_columns["posting_date"] = day_month_year(feed.date_column)
    typed = parse_columns(
        lines.withColumns(new_columns), chain(*feed.amounts.values()), feed.read_number
    )
    fallbacks = {
        billing: sales
        for billing, *sales_columns in feed.amounts.values()
        for sales in sales_columns
    }
    return apply_currency_fallback(typed, fallbacks).withColumns(
        {kind: F.col(billing) for kind, (billing, *_) in feed.amounts.items()}
    )


def _aggregate_invoices(
    lines: DataFrame, feed: Feed, order: RowOrder, texts: Sequence[str]
) -> DataFrame:
    typed = _prepare_lines(lines, feed, order)
    return aggregate_by_invoice(
        typed, ["gross", "vat"], ["posting_date", *texts], order
    )


def _leg_amount() -> Column:
    return case_by_leg(coding.credit_amount("gross"), F.col("vat"))


def _build_detail_postings(
    lines: DataFrame, feed: Feed, order: RowOrder, invoice_no: Column
) -> DataFrame:
    project = F.col("project_no")
    return post(
        _prepare_lines(lines, feed, order).withColumn(
            "vat_rate", feed.read_number("vat_rate")
        ),
        feed,
        order,
        leg=F.lit(DETAIL),
        account_code=coding.hotel_account(project, feed.accounts),
        cost_centre=F.col("cost_centre"),
        project_no=coding.hotel_project(project),
        activity_code=F.lit(coding.HOTEL),
        invoice_no=invoice_no,
        posting_date=F.col("posting_date"),
        amount=F.col("net"),
        description=descriptions.hotel_description(invoice_no, ABSENT_COLUMNS),
        tax_code=coding.tax_code(F.col("vat_rate")),
    )


def hotel_invoice_totals(
    lines: DataFrame,
    feed: Feed = HOTEL_INVOICE,
    order: RowOrder = LINE_ORDER,
    legs: Sequence[str] = INVOICE_LEGS,
) -> DataFrame:
    """Build the payable and tax postings for each hotel invoice, or only the given ``legs``."""
    leg_description = case_by_leg(
        descriptions.PAYABLE_WORDING, descriptions.TAX_WORDING
    )
    return post(
        explode_legs(_aggregate_invoices(lines, feed, order, texts=[]), legs),
        feed,
        order,
        invoice_no=F.col("invoice_key"),
        posting_date=F.col("posting_date"),
        amount=_leg_amount(),
        description=descriptions.header_description("invoice_key", leg_description),
    )


def hotel_expense_totals(
    lines: DataFrame,
    feed: Feed = HOTEL_EXPENSE,
    order: RowOrder = LINE_ORDER,
    legs: Sequence[str] = INVOICE_LEGS,
) -> DataFrame:
    """Build the payable and tax postings for each expense invoice, or only the given ``legs``."""
    description_columns = [
        *descriptions.RECEIPT_COLUMNS,
        *descriptions.HOTEL_SEGMENTS,
        ABSENT_COLUMNS,
    ]
    invoice_no = descriptions.receipt_reference()
    return post(
        explode_legs(
            _aggregate_invoices(lines, feed, order, description_columns), legs
        ),
        feed,
        order,
        invoice_no=invoice_no,
        posting_date=F.col("posting_date"),
        amount=_leg_amount(),
        description=descriptions.hotel_description(invoice_no, ABSENT_COLUMNS),
    )


def hotel_invoice_payable(
    lines: DataFrame, feed: Feed = HOTEL_INVOICE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one posting per hotel invoice crediting its unrounded total gross."""
    return hotel_invoice_totals(lines, feed, order, [PAYABLE])


def hotel_invoice_tax(
    lines: DataFrame, feed: Feed = HOTEL_INVOICE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one posting per hotel invoice with its total VAT."""
    return hotel_invoice_totals(lines, feed, order, [TAX])


def hotel_invoice_detail(
    lines: DataFrame, feed: Feed = HOTEL_INVOICE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one detail posting per hotel invoice line with its accounting codes and net amount."""
    return _build_detail_postings(lines, feed, order, F.col("invoice_key"))


def hotel_invoice_journal(
    lines: DataFrame, feed: Feed = HOTEL_INVOICE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build the payable, tax and detail postings for centrally billed hotel stays."""
    return union_legs(
        hotel_invoice_totals(lines, feed, order),
        hotel_invoice_detail(lines, feed, order),
    )


def hotel_expense_payable(
    lines: DataFrame, feed: Feed = HOTEL_EXPENSE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one posting per expense invoice crediting its total gross, referencing its first receipt."""
    return hotel_expense_totals(lines, feed, order, [PAYABLE])


def hotel_expense_tax(
    lines: DataFrame, feed: Feed = HOTEL_EXPENSE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one posting per expense invoice with its total VAT, referencing its first receipt."""
    return hotel_expense_totals(lines, feed, order, [TAX])


def hotel_expense_detail(
    lines: DataFrame, feed: Feed = HOTEL_EXPENSE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one detail posting per expense line with its codes, net amount and receipt reference."""
    return _build_detail_postings(lines, feed, order, descriptions.receipt_reference())


def hotel_expense_journal(
    lines: DataFrame, feed: Feed = HOTEL_EXPENSE, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build the payable, tax and detail postings for hotel stays claimed by receipt.

    A missing billing amount falls back to the sales-currency amount, without currency conversion.
    """
    return union_legs(
        hotel_expense_totals(lines, feed, order),
        hotel_expense_detail(lines, feed, order),
    )
