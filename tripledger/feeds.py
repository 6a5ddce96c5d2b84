"""Configuration for the three supplier statement feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import headers
from tripledger.functions.coding import CARD_ACCOUNTS, HOTEL_ACCOUNTS, ExpenseAccounts
from tripledger.functions.reading import CellParser, comma_number, dotted_number

# The currency of all billing amounts.
BILLING_CURRENCY = "EUR"


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and posting settings for one type of statement.

    To override settings, pass a modified copy to a journal function, for example
    ``dataclasses.replace(CARD, read_number=dotted_number)``.

    Attributes:
        name: the feed identifier used in tables and reports.
        headers: a mapping from column name to source file header.
        required: the columns required to build a journal.
        read_number: the parser for amounts and rates.
        amounts: the source columns for ``net``, ``vat`` and ``gross``, in priority order.
        date_column: the posting date column.
        date_label: the label of the posting date in exports.
        item_column: the invoice item number column.
        supplier_column: the merchant or hotel name column.
        supplier_id: the creditor ID set on all postings.
        accounts: the expense accounts for detail postings.
        workbook: the journal workbook's file name, without ``.xlsx``.
        sheet: the sheet name in exported workbooks.
        synonyms: accepted aliases for the source headers in ``headers``.
    """

    name: str
    headers: Mapping[str, str]
    required: tuple[str, ...]
    read_number: CellParser
    amounts: Mapping[str, tuple[str, ...]]
    date_column: str
    date_label: str
    item_column: str
    supplier_column: str
    supplier_id: int
    accounts: ExpenseAccounts
    workbook: str
    sheet: str
    synonyms: Mapping[str, str] = field(default_factory=dict)

    def amount(self, kind: str) -> Column:
        """Return ``net``, ``vat`` or ``gross`` from the first source column that parses.

        Hotel expenses therefore fall back to the sales currency amount, without conversion.
        Zero is a valid amount and does not trigger the fallback.
        """
        return F.coalesce(*[self.read_number(name) for name in self.amounts[kind]])

    def headers_of(self, column: str) -> list[str]:
        """Return the accepted source file headers for ``column``."""
        header = self.headers[column]
        return [header, self.synonyms[header]] if header in self.synonyms else [header]


CARD = Feed(
    name="card",
    headers=headers.CARD_HEADERS,
    synonyms=headers.CARD_HEADER_SYNONYMS,
    required=(
        "invoice_no",
        "invoice_date",
        "item_no",
        "line_type",
        "traveller_name",
        "routing",
        "travel_date",
        "service_line2",
        "gross_amount",
        "net_amount_sc",
        "tax_sc",
        "vat_rate",
        "cost_centre",
        "project_no",
        "action_no",
    ),
    read_number=comma_number,
    amounts={"net": ("net_amount_sc",), "vat": ("tax_sc",), "gross": ("gross_amount",)},
    date_column="invoice_date",
    date_label="Invoice Date",
    item_column="item_no",
    supplier_column="merchant",
    supplier_id=41297,
    accounts=CARD_ACCOUNTS,
    workbook="Combined_Output",
    sheet="All Data",
)

HOTEL_INVOICE = Feed(
    name="hotel_invoice",
    headers=headers.HOTEL_INVOICE_HEADERS,
    required=(
        "invoice_no",
        "invoice_date",
        "cost_centre",
        "net_bc",
        "vat_bc",
        "gross_bc",
    ),
    read_number=comma_number,
    amounts={"net": ("net_bc",), "vat": ("vat_bc",), "gross": ("gross_bc",)},
    date_column="invoice_date",
    date_label="Invoice Date",
    item_column="position_no",
    supplier_column="provider",
    supplier_id=41253,
    accounts=HOTEL_ACCOUNTS,
    workbook="Rechnung_Journal",
    sheet="Journal",
)

HOTEL_EXPENSE = Feed(
    name="hotel_expense",
    headers=headers.HOTEL_EXPENSE_HEADERS,
    required=(
        "invoice_no",
        "cost_centre",
        "net_bc",
        "vat_bc",
        "gross_bc",
        "receipt_no",
        "receipt_date",
        "payment_receipts",
        "service_code",
    ),
    read_number=dotted_number,
    amounts={
        "net": ("net_bc", "net_sc"),
        "vat": ("vat_bc", "vat_sc"),
        "gross": ("gross_bc", "gross_sc"),
    },
    date_column="receipt_date",
    date_label="Receipt Date",
    item_column="position_no",
    supplier_column="provider",
    supplier_id=41253,
    accounts=HOTEL_ACCOUNTS,
    workbook="Auslagen_Journal",
    sheet="Journal",
)

HOTEL_FEEDS = (HOTEL_INVOICE, HOTEL_EXPENSE)
FEEDS = (CARD, *HOTEL_FEEDS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# DataFrames of statement lines, keyed by feed.
FeedLines = Mapping[Feed, DataFrame]


def filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Return rows whose ``feed`` column matches the given feed."""
    return df.filter(f"feed = '{feed.name}'")


def case_by_feed(value_fn: Callable[[Feed], str], otherwise: str = "NULL") -> Column:
    """Build a CASE expression on the ``feed`` column, with each branch's SQL from ``value_fn``."""
    when_clauses = " ".join(
        f"WHEN '{feed.name}' THEN {value_fn(feed)}" for feed in FEEDS
    )
    return F.expr(f"CASE feed {when_clauses} ELSE {otherwise} END")
