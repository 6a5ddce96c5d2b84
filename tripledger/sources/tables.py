"""Readers for the Parquet tables in a data directory, and a typed view over all feeds' lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.feeds import BILLING_CURRENCY, FEEDS, Feed, FeedLines
from tripledger.functions.reading import day_month_year
from tripledger.functions.text import folded, trim_to_null
from tripledger.operators.rows import union_by_name
from tripledger.runtime import run_concurrently

# Columns that identify a line's position; all other columns hold statement data.
POSITION_COLUMNS = ("line_id", "file_id", "line_no")


def read_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's line table with its raw cell values."""
    return spark.read.parquet(f"{data_dir}/{feed.name}_lines.parquet")


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> FeedLines:
    """Read the line tables of the given feeds, keyed by feed."""
    tables = run_concurrently(
        spark, *[partial(read_lines, spark, data_dir, feed) for feed in feeds]
    )
    return dict(zip(feeds, tables))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload log for the line tables. An upload may be logged more than once."""
    return spark.read.parquet(f"{data_dir}/statement_uploads.parquet")


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per ``feed, file_id`` with the earliest ``received_at``."""
    return uploads.groupBy("feed", "file_id").agg(
        F.expr("min(received_at) AS received_at")
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload archive, which has one row per file, including its bytes."""
    return spark.read.parquet(f"{data_dir}/statement_files.parquet")


def cell_columns(lines: DataFrame) -> list[str]:
    """Return a line table's source column names, excluding `POSITION_COLUMNS`."""
    return [name for name in lines.columns if name not in POSITION_COLUMNS]


def union_per_feed(
    tables: FeedLines, transform: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each feed's lines and union the results, prepending a ``feed`` column.

    Feeds are processed concurrently, so ``transform`` may trigger Spark actions.
    """
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, *[partial(transform, feed, lines) for feed, lines in tables.items()]
    )
    return union_by_name(
        df.selectExpr(f"'{feed.name}' AS feed", "*")
        for feed, df in zip(tables, results)
    )


def _uses_fallback(feed: Feed) -> Column:
    conditions = [
        F.isnull(feed.read_number(billing_col))
        & F.isnotnull(feed.read_number(sales_col))
        for billing_col, *fallback_cols in feed.amounts.values()
        for sales_col in fallback_cols
    ]
    return reduce(or_, conditions, F.lit(False))


def _currency(feed: Feed, amount_type: str) -> Column:
    billing_col, *fallback_cols = feed.amounts[amount_type]
    if not fallback_cols:
        return F.lit(BILLING_CURRENCY)
    is_fallback = F.isnull(feed.read_number(billing_col)) & F.isnotnull(
        feed.amount(amount_type)
    )
    return F.when(is_fallback, F.upper(trim_to_null("sales_currency"))).otherwise(
        BILLING_CURRENCY
    )


_TYPED_FIELDS: dict[str, Callable[[Feed], Column]] = {
    "feed": lambda feed: F.lit(feed.name),
    "invoice_key": lambda feed: F.col("invoice_no"),
    "item_no": lambda feed: F.col(feed.item_column),
    "posting_date": lambda feed: day_month_year(feed.date_column),
    "travel_date": lambda feed: day_month_year("travel_date"),
    "net": lambda feed: feed.amount("net"),
    "vat": lambda feed: feed.amount("vat"),
    "gross": lambda feed: feed.amount("gross"),
    "vat_rate": lambda feed: feed.read_number("vat_rate"),
    "invoice_gross": lambda feed: feed.read_number("invoice_gross"),
    "fell_back": _uses_fallback,
    "vat_currency": lambda feed: _currency(feed, "vat"),
    "gross_currency": lambda feed: _currency(feed, "gross"),
    "traveller": lambda feed: folded("traveller_name"),
    "supplier": lambda feed: folded(feed.supplier_column),
}


def typed_lines(tables: FeedLines, *fields: str) -> DataFrame:
    """Parse each feed's lines using that feed's rules and union the requested fields.

    The following fields are derived; any other name is passed through as an existing column:

    - ``feed``, and the unparsed identifiers ``invoice_key`` and ``item_no``;
    - the dates ``posting_date`` and ``travel_date``;
    - the numbers ``net``, ``vat``, ``gross``, ``vat_rate`` and, for hotels, ``invoice_gross``;
    - ``fell_back``, true if an amount was taken from the sales currency;
    - ``vat_currency`` and ``gross_currency``, the amount's actual currency, or null if unspecified;
    - the normalized names ``traveller`` and ``supplier``.
    """
    return union_by_name(
        lines.withColumns(
            {
                name: _TYPED_FIELDS[name](feed)
                for name in fields
                if name in _TYPED_FIELDS
            }
        ).selectExpr(*fields)
        for feed, lines in tables.items()
    )
