"""The schema and helpers shared by all journals.

A journal has three legs. Each invoice produces one *payable* and one *tax* posting, and each line
produces one *detail* posting. Besides the twelve columns that accounting imports, a posting has its
leg, its source line position and its ``invoice_key``, the supplier's raw invoice number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import Feed
from tripledger.functions.aggregates import first_non_null, row_count, total
from tripledger.functions.coding import PAYABLE_ACCOUNT, TAX_ACCOUNT
from tripledger.functions.reading import TOTAL_TYPE
from tripledger.operators.ordering import LINE_ORDER, RowOrder
from tripledger.operators.rows import union_by_name

PAYABLE = "payable"
TAX = "tax"
DETAIL = "detail"
INVOICE_LEGS = (PAYABLE, TAX)
LEGS = (*INVOICE_LEGS, DETAIL)

# Posting types: accounts payable and general ledger.
PAYABLE_POSTING = "AP"
LEDGER_POSTING = "GL"

# The columns that accounting imports, in order, with label and type. The date label is set per feed.
JOURNAL_COLUMNS = {
    "account_code": ("Account Code", "bigint"),
    "cost_centre": ("Cost Centre", "string"),
    "project_no": ("Project No", "string"),
    "activity_code": ("Activity Code", "bigint"),
    "invoice_no": ("Invoice No", "string"),
    "posting_date": (None, "date"),
    "cur_amount": ("Cur_amount", TOTAL_TYPE),
    "amount": ("Amount", TOTAL_TYPE),
    "description": ("Description", "string"),
    "tax_code": ("Tax Code", "string"),
    "posting_type": ("Posting type", "string"),
    "supid": ("SUPID", "bigint"),
}

# Entries are classified by account, so a detail posting booked to the tax account counts as tax.
ENTRY_KINDS = {
    PAYABLE: f"posting_type = '{PAYABLE_POSTING}'",
    TAX: f"account_code = {TAX_ACCOUNT}",
    DETAIL: f"posting_type = '{LEDGER_POSTING}' AND account_code <> {TAX_ACCOUNT}",
}


def aggregate_by_invoice(
    lines: DataFrame,
    sums: Sequence[str] = (),
    firsts: Sequence[str] = (),
    order: RowOrder = LINE_ORDER,
) -> DataFrame:
    """Aggregate to one row per non-null ``invoice_key``, with the position of its first line.

    Args:
        lines: typed lines.
        sums: amount columns to sum; nulls are skipped and an empty sum is 0.
        firsts: columns to take the first non-null value from, independently per column.
        order: the row order of the lines.
    """
    keys = [*order.within, "invoice_key"]
    return (
        lines.filter("invoice_key IS NOT NULL")
        .selectExpr("*", f"{order.position} AS position")
        .groupBy(*keys)
        .agg(
            F.expr("min(position) AS first_position"),
            *[total(name).alias(name) for name in sums],
            *[first_non_null(name, "position").alias(name) for name in firsts],
        )
        .selectExpr(*keys, *order.unpack("first_position"), *sums, *firsts)
    )


def sum_by_invoice(lines: DataFrame, *amounts: str) -> DataFrame:
    """Sum ``amounts`` per invoice; see `aggregate_by_invoice`."""
    return aggregate_by_invoice(lines, sums=amounts)


def first_by_invoice(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the first non-null values of ``columns`` per invoice; see `aggregate_by_invoice`."""
    return aggregate_by_invoice(lines, firsts=columns)


def explode_legs(invoices: DataFrame, legs: Sequence[str] = INVOICE_LEGS) -> DataFrame:
    """Explode each invoice into one row per leg, so that payable and tax share one aggregation."""
    return invoices.withColumn("leg", F.explode(F.lit(list(legs))))


def case_by_leg(payable: Column | str, tax: Column | str) -> Column:
    """Return ``payable`` for the payable leg and ``tax`` otherwise."""
    return F.when(F.expr(f"leg = '{PAYABLE}'"), payable).otherwise(tax)


def with_posting_attributes(postings: DataFrame, feed: Feed) -> DataFrame:
    """Add the posting type, ``cur_amount``, supplier ID and, if missing, the leg's fixed account."""
    attributes = {
        "posting_type": f"IF(leg = '{PAYABLE}', '{PAYABLE_POSTING}', '{LEDGER_POSTING}')",
        "cur_amount": "amount",
        "supid": feed.supplier_id,
    }
    if "account_code" not in postings.columns:
        attributes["account_code"] = (
            f"IF(leg = '{PAYABLE}', {PAYABLE_ACCOUNT}, {TAX_ACCOUNT})"
        )
    return postings.selectExpr(
        "*", *[f"{value} AS {name}" for name, value in attributes.items()]
    )


def conform_journal(
    postings: DataFrame, feed: Feed, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Conform postings to the journal schema, filling missing columns with null."""
    existing_columns = set(postings.columns)
    columns = [
        f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {_feed_column_name(name, feed)}"
        for name, (_, data_type) in JOURNAL_COLUMNS.items()
    ]
    return postings.selectExpr(
        *order.within, "leg", *order.columns, "invoice_key", *columns
    )


def post(df: DataFrame, feed: Feed, order: RowOrder, **values: Column) -> DataFrame:
    """Convert lines or invoices to postings, setting journal columns from ``values``."""
    columns = dict.fromkeys(
        [*order.within, *order.columns, "leg", "invoice_key", *values]
    )
    projected = df.withColumns(values).selectExpr(*columns)
    return conform_journal(with_posting_attributes(projected, feed), feed, order)


def union_legs(*legs: DataFrame) -> DataFrame:
    """Union the postings of the given legs into one journal."""
    return union_by_name(legs)


def _feed_column_name(column: str, feed: Feed) -> str:
    return feed.date_column if column == "posting_date" else column


def journal_labels(feed: Feed, journal: DataFrame | None = None) -> dict[str, str]:
    """Map a feed's export columns to their labels, limited to those in ``journal`` if given."""
    labels = {
        _feed_column_name(name, feed): label or feed.date_label
        for name, (label, _) in JOURNAL_COLUMNS.items()
    }
    existing_columns = labels if journal is None else journal.columns
    return {name: label for name, label in labels.items() if name in existing_columns}


def select_labelled_columns(journal: DataFrame, feed: Feed) -> DataFrame:
    """Select the columns that accounting imports and rename them to their labels."""
    labels = journal_labels(feed, journal)
    return journal.select(*labels).toDF(*labels.values())


def with_sort_key(
    journal: DataFrame, order: RowOrder = LINE_ORDER
) -> tuple[DataFrame, list[str]]:
    """Add the columns that define journal order; return the DataFrame and the full sort key.

    Payable postings come first, then tax postings, both sorted by ``invoice_key``; detail postings
    follow in line order.
    """
    rank_cases = " ".join(f"WHEN '{leg}' THEN {rank}" for rank, leg in enumerate(LEGS))
    keyed = journal.selectExpr(
        "*",
        f"CASE leg {rank_cases} END AS leg_rank",
        f"IF(leg = '{DETAIL}', '', invoice_key) AS invoice_rank",
    )
    return keyed, ["leg_rank", "invoice_rank", *order.columns]


def order_journal(journal: DataFrame, order: RowOrder = LINE_ORDER) -> DataFrame:
    """Sort postings into journal order with a global, range-partitioned sort."""
    keyed, sort_key = with_sort_key(journal, order)
    return keyed.orderBy(*order.within, *sort_key).select(*journal.columns)


def filter_entries(journal: DataFrame, kind: str) -> DataFrame:
    """Filter a journal to its ``payable``, ``tax`` or ``detail`` entries."""
    return journal.filter(ENTRY_KINDS[kind])


def entry_kind() -> Column:
    """Classify an entry as ``payable``, ``tax`` or ``detail``."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{kind}'" for kind, predicate in ENTRY_KINDS.items()
    )
    return F.expr(f"CASE {cases} END")


def journal_stats(journal: DataFrame, *keys: str) -> DataFrame:
    """Count entries by kind and in total, optionally grouped by ``keys``."""
    counts = [
        F.expr(f"count_if({predicate}) AS {kind}_entries")
        for kind, predicate in ENTRY_KINDS.items()
    ]
    return journal.groupBy(*keys).agg(*counts, row_count("total_entries"))


def grand_total(
    postings: DataFrame, amount: Column | str = "amount", *counts: Column
) -> DataFrame:
    """Return one row with any ``counts`` aggregates and the sum of ``amount`` as ``total``."""
    return postings.agg(*counts, total(amount).alias("total"))
