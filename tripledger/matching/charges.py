"""Detect double-billed, refunded and conflicting charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_INVOICE, Feed, FeedLines
from tripledger.functions.aggregates import row_count, total
from tripledger.functions.coding import LODGING
from tripledger.functions.text import folded
from tripledger.operators.ordering import by_id, with_row_number
from tripledger.operators.rows import dedup_first, lookup_join
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines

# Date bucket width as a multiple of the date tolerance, so that few lines need a second bucket.
_PERIOD_FACTOR = 16


def _select_charges(feed: Feed, lines: DataFrame, id_col: str) -> DataFrame:
    return (
        typed_lines({feed: lines}, "line_id", "traveller", "gross", "travel_date")
        .filter("traveller IS NOT NULL AND travel_date IS NOT NULL AND gross > 0")
        .withColumnRenamed("line_id", id_col)
    )


def find_double_billing(
    invoice_lines: DataFrame,
    expense_lines: DataFrame,
    max_days_apart: int = 1,
    spread: int = 1,
) -> DataFrame:
    """Find hotel charges on both feeds: same traveller and gross, within ``max_days_apart`` days.

    Lines are joined on traveller, gross and a date bucket (``period``). Each expense line is
    replicated to every bucket it could match: usually one, and at most two. The inputs may be two
    streaming or two batch DataFrames.

    To mitigate skew, ``spread`` salts each join key over a square grid of that size. An invoice
    line is replicated across one row and an expense line across one column, so each pair still
    joins exactly once.
    """
    period_days = max(_PERIOD_FACTOR * max_days_apart, 1)
    min_period, period, max_period = (
        f"floor((unix_date(travel_date) + {day_offset}) / {period_days})"
        for day_offset in (-max_days_apart, 0, max_days_apart)
    )
    invoice_charges = _select_charges(
        HOTEL_INVOICE, invoice_lines, "invoice_line_id"
    ).selectExpr("*", f"{period} AS period")
    expense_charges = (
        _select_charges(HOTEL_EXPENSE, expense_lines, "expense_line_id")
        .selectExpr("*", f"explode(sequence({min_period}, {max_period})) AS period")
        .withColumnRenamed("travel_date", "claimed_date")
    )
    all_salts = f"explode(sequence(0L, {spread - 1}))"
    invoice_charges = invoice_charges.selectExpr(
        "*",
        f"pmod(xxhash64(invoice_line_id), {spread}) AS grid_row",
        f"{all_salts} AS grid_column",
    )
    expense_charges = expense_charges.selectExpr(
        "*",
        f"pmod(xxhash64(expense_line_id), {spread}) AS grid_column",
        f"{all_salts} AS grid_row",
    )
    join_keys = ["traveller", "gross", "period", "grid_row", "grid_column"]
    return (
        invoice_charges.join(expense_charges, join_keys)
        .withColumn("days_apart", F.datediff("claimed_date", "travel_date"))
        .filter(f"abs(days_apart) <= {max_days_apart}")
        .select(
            "invoice_line_id", "expense_line_id", "traveller", "gross", "days_apart"
        )
    )


def match_refunds(lines: DataFrame) -> DataFrame:
    """Return every card refund with the charge it reverses, if any.

    Among items with the same traveller, travel date and absolute gross, the k-th refund matches the
    k-th charge. Matching on row number avoids a pairwise comparison.
    """
    raw_cols = (
        "line_id",
        "invoice_no",
        "item_no",
        "traveller_name",
        "travel_date",
        "gross_amount",
    )
    deduplicated = dedup_first(
        lines.filter("invoice_no IS NOT NULL").select(*raw_cols),
        ["invoice_no", "item_no"],
    )
    typed_cols = ("line_id", "invoice_no", "gross", "traveller", "travel_date")
    items = checkpoint_reliably(
        typed_lines({CARD: deduplicated}, *typed_cols).selectExpr(
            "line_id",
            "invoice_no",
            "sign(gross) AS side",
            "struct(traveller, travel_date, abs(gross) AS size) AS booking",
        )
    )
    refunded_bookings = items.filter("side < 0").select("booking").distinct()
    candidates = checkpoint_reliably(
        lookup_join(items, refunded_bookings, ["booking"], "left_semi")
    )
    has_match_keys = "booking.traveller IS NOT NULL AND booking.travel_date IS NOT NULL"
    return (
        with_row_number(candidates, by_id("line_id", ["booking", "side"]), "turn")
        .groupBy("booking", "turn")
        .agg(
            F.expr("max(IF(side < 0, struct(line_id, invoice_no), NULL)) AS refund"),
            F.expr(
                f"max(IF(side > 0 AND {has_match_keys}, struct(line_id, invoice_no), NULL)) AS charge"
            ),
        )
        .filter("refund IS NOT NULL")
        .selectExpr(
            "refund.line_id AS refund_line_id",
            "-booking.size AS gross",
            "charge.line_id AS charge_line_id",
            "refund.invoice_no = charge.invoice_no AS same_invoice",
        )
    )


def find_overlapping_nights(tables: FeedLines) -> DataFrame:
    """Find nights on which a traveller is billed for lodging in more than one town.

    Returns one row per traveller, night, town and currency. Credits offset only charges in the same
    currency, and fully credited stays are excluded.
    """
    night_keys = ["traveller", "night"]
    lodging_lines = {
        feed: lines.filter(F.col("service_code") == LODGING)
        for feed, lines in tables.items()
    }
    stays = checkpoint_reliably(
        typed_lines(
            lodging_lines,
            "traveller",
            "travel_date",
            "destination",
            "gross",
            "gross_currency",
        )
        .withColumnsRenamed({"travel_date": "night", "gross_currency": "currency"})
        .groupBy(*night_keys, folded("destination").alias("town"), "currency")
        .agg(row_count("lines"), total("gross").alias("gross"))
    ).filter(
        "traveller IS NOT NULL AND night IS NOT NULL AND town IS NOT NULL AND gross > 0"
    )
    overlaps = (
        stays.groupBy(*night_keys)
        .agg(F.expr("count(DISTINCT town) AS towns"))
        .filter("towns > 1")
    )
    return lookup_join(stays, overlaps, night_keys)
