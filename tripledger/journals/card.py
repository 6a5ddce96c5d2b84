"""Build the journal for corporate card statements.

A card invoice item can span several lines, each of which repeats the item's gross amount. The
payable leg therefore uses only the first line of each item, while the tax and detail legs use all
lines. Aggregation runs in two stages, by item and then by invoice, so that even the largest invoice
is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD, Feed
from tripledger.functions import coding, descriptions
from tripledger.functions.aggregates import total
from tripledger.functions.reading import (
    day_month_year,
    integer_code,
    make_strict_parser,
)
from tripledger.journals.activity import with_card_activity
from tripledger.journals.postings import (
    DETAIL,
    INVOICE_LEGS,
    PAYABLE,
    TAX,
    case_by_leg,
    post,
    union_legs,
    explode_legs,
)
from tripledger.operators.columns import lenient_dates, select_columns, strict_dates
from tripledger.operators.ordering import LINE_ORDER, RowOrder

# The payable amount of a card invoice is rounded to cents.
PAYABLE_SCALE = 2


@dataclass(frozen=True)
class CardFormat:
    """Formatting rules for invoice numbers, projects and descriptions on card postings."""

    invoice_no: Callable[[str], Column]
    project: Callable[[Column], Column]
    routing: bool


FULL_FORMAT = CardFormat(coding.compact_invoice_no, coding.card_project, routing=True)
BASIC_FORMAT = CardFormat(F.col, coding.basic_card_project, routing=False)

# The basic journal reads VAT from the legacy tax column and does not require routing.
BASIC_CARD = replace(
    CARD,
    amounts={**CARD.amounts, "vat": ("tax",)},
    required=(
        *[name for name in CARD.required if name not in ("routing", "tax_sc")],
        "tax",
    ),
)


def _select_required_columns(
    lines: DataFrame, feed: Feed, order: RowOrder
) -> DataFrame:
    return select_columns(lines, [*order.within, *order.columns, *feed.required])


def aggregate_card_items(
    lines: DataFrame, feed: Feed = CARD, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Aggregate card lines to one row per invoice item.

    ``gross`` and ``payable_date`` come from the item's first line. ``vat`` and ``tax_date`` are
    aggregated over all its lines. Dates remain strings; ``*_date_at`` is their source row position.
    """
    return (
        _select_required_columns(lines, feed, order)
        .filter("invoice_no IS NOT NULL")
        .withColumns(
            {
                "invoice_key": F.col("invoice_no"),
                "at": F.expr(order.position),
                "date_at": F.expr(f"IF(invoice_date IS NULL, NULL, {order.position})"),
                "gross": feed.amount("gross"),
                "vat": feed.amount("vat"),
            }
        )
        .groupBy(*order.within, "invoice_key", "item_no")
        .agg(
            F.expr("min(at) AS position"),
            F.expr("count(*) AS lines"),
            F.expr("1L AS item_count"),
            F.expr("min_by(gross, at) AS gross"),
            F.expr("sum(vat) AS vat"),
            F.expr("min_by(invoice_date, at) AS payable_date"),
            F.expr("IF(min(date_at) = min(at), min(at), NULL) AS payable_date_at"),
            F.expr("min_by(invoice_date, date_at) AS tax_date"),
            F.expr("min(date_at) AS tax_date_at"),
        )
    )


def roll_up_items(items: DataFrame, order: RowOrder = LINE_ORDER) -> DataFrame:
    """Roll up `aggregate_card_items` to one row per invoice. The result can be re-aggregated."""
    return items.groupBy(*order.within, "invoice_key").agg(
        F.expr("min(position) AS position"),
        F.expr("sum(lines) AS lines"),
        F.expr("sum(item_count) AS item_count"),
        total("gross").alias("gross"),
        total("vat").alias("vat"),
        F.expr("min_by(payable_date, payable_date_at) AS payable_date"),
        F.expr("min(payable_date_at) AS payable_date_at"),
        F.expr("min_by(tax_date, tax_date_at) AS tax_date"),
        F.expr("min(tax_date_at) AS tax_date_at"),
    )


def aggregate_card_invoices(
    lines: DataFrame, feed: Feed = CARD, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Return one row per card invoice with its line and item counts, unrounded gross and VAT."""
    return roll_up_items(aggregate_card_items(lines, feed, order), order)


def payable_amount(gross: Column | str = "gross") -> Column:
    """Return the credit amount for a card invoice's gross, rounded to cents."""
    return coding.credit_amount(gross, PAYABLE_SCALE)


def post_card_invoices(
    invoices: DataFrame,
    feed: Feed = CARD,
    order: RowOrder = LINE_ORDER,
    *,
    legs: Sequence[str] = INVOICE_LEGS,
    wording: CardFormat = FULL_FORMAT,
) -> DataFrame:
    """Build payable and tax postings from the output of `aggregate_card_invoices`."""
    invoice_legs = explode_legs(
        invoices.selectExpr("*", *order.unpack("position")), legs
    ).withColumn("date_text", case_by_leg(F.col("payable_date"), F.col("tax_date")))
    invoice_no = wording.invoice_no("invoice_key")
    return post(
        invoice_legs,
        feed,
        order,
        invoice_no=invoice_no,
        posting_date=day_month_year("date_text"),
        amount=case_by_leg(payable_amount(), F.col("vat")),
        description=descriptions.header_description(invoice_no, "date_text"),
    )


def card_totals(
    lines: DataFrame, feed: Feed = CARD, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build the payable and tax postings for each card invoice."""
    return post_card_invoices(aggregate_card_invoices(lines, feed, order), feed, order)


def card_payable(
    lines: DataFrame, feed: Feed = CARD, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one posting per card invoice crediting its items' total gross, rounded to cents."""
    return post_card_invoices(
        aggregate_card_invoices(lines, feed, order), feed, order, legs=[PAYABLE]
    )


def card_tax(
    lines: DataFrame, feed: Feed = CARD, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Build one posting per card invoice with the total VAT of all its lines."""
    return post_card_invoices(
        aggregate_card_invoices(lines, feed, order), feed, order, legs=[TAX]
    )


def post_card_lines(
    lines_with_activity: DataFrame,
    feed: Feed = CARD,
    order: RowOrder = LINE_ORDER,
    *,
    strict: bool = False,
    wording: CardFormat = FULL_FORMAT,
) -> DataFrame:
    """Build detail postings from the output of `with_card_activity`."""
    parse_dates = strict_dates if strict else lenient_dates
    parse_account = make_strict_parser(integer_code) if strict else integer_code
    formatted = parse_dates(lines_with_activity, ["invoice_date"]).withColumns(
        {
            "invoice_key": F.col("invoice_no"),
            "invoice_no": wording.invoice_no("invoice_no"),
            "project_no": wording.project(F.col("project_no")),
            "vat_rate": feed.read_number("vat_rate"),
        }
    )
    project = F.col("project_no")
    return post(
        formatted,
        feed,
        order,
        leg=F.lit(DETAIL),
        account_code=coding.card_account(
            parse_account("action_no"), project, feed.accounts
        ),
        cost_centre=F.col("cost_centre"),
        project_no=project,
        activity_code=F.col("activity_code"),
        invoice_no=F.col("invoice_no"),
        posting_date=F.col("invoice_date"),
        amount=feed.amount("net"),
        description=descriptions.card_description("invoice_no", wording.routing),
        tax_code=coding.tax_code(F.col("vat_rate")),
    )


def card_detail(
    lines: DataFrame,
    feed: Feed = CARD,
    order: RowOrder = LINE_ORDER,
    carried: int | None = None,
) -> DataFrame:
    """Build one detail posting per card line with its accounting codes and net amount.

    ``carried`` is the last activity code from previously posted lines and seeds the forward fill.
    """
    return post_card_lines(
        with_card_activity(
            _select_required_columns(lines, feed, order), order, carried
        ),
        feed,
        order,
    )


def card_journal(
    lines: DataFrame,
    feed: Feed = CARD,
    order: RowOrder = LINE_ORDER,
    *,
    strict: bool = False,
    wording: CardFormat = FULL_FORMAT,
) -> DataFrame:
    """Build the payable, tax and detail postings for card lines.

    Args:
        lines: the statement lines, with cell values as strings.
        feed: the posting settings.
        order: the row order used to select first values and forward-fill the activity.
        strict: fail on an unparseable invoice date or account code instead of treating it as null.
        wording: the formatting rules for invoice numbers, projects and descriptions.

    Raises:
        MissingColumnsError: if ``lines`` lacks required columns; the error lists all of them.
    """
    lines_with_activity = with_card_activity(
        _select_required_columns(lines, feed, order), order
    )
    return union_legs(
        post_card_invoices(
            aggregate_card_invoices(lines, feed, order), feed, order, wording=wording
        ),
        post_card_lines(
            lines_with_activity, feed, order, strict=strict, wording=wording
        ),
    )


def card_journal_basic(
    lines: DataFrame, order: RowOrder = LINE_ORDER, *, strict: bool = False
) -> DataFrame:
    """Build the card journal with the legacy tax column, raw invoice numbers and no supplier ID."""
    journal = card_journal(
        lines, BASIC_CARD, order, strict=strict, wording=BASIC_FORMAT
    )
    return journal.drop("supid")
