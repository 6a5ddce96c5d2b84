"""Derive the activity code (flight or rail) of card lines.

Tickets and some fees have an explicit travel mode. Other fees and an item's untyped continuation
lines are forward-filled from the last line with an explicit mode, across invoices and files. Lines
of any other type get a null activity and do not interrupt the forward fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.coding import inherits_activity, is_ticket, travel_mode
from tripledger.operators.ordering import LINE_ORDER, RowOrder, forward_fill


def explicit_travel_mode() -> Column:
    """Return the travel mode specified on the card line itself, or null."""
    return travel_mode(F.col("line_type"), F.col("service_line2"))


def last_travel_mode() -> Column:
    """Return an aggregate for the last explicit travel mode, which subsequent lines inherit."""
    mode = explicit_travel_mode()
    return F.max_by(mode, F.when(F.isnotnull(mode), F.col("line_id")))


def _when_activity_applies(value: Column) -> Column:
    line_type = F.col("line_type")
    return F.when(is_ticket(line_type) | inherits_activity(line_type), value)


def with_card_activity(
    lines: DataFrame, order: RowOrder = LINE_ORDER, initial_activity: int | None = None
) -> DataFrame:
    """Add ``activity_code`` to card lines; ``initial_activity`` seeds the fill from earlier lines."""
    modes = forward_fill(
        lines.withColumn("activity_code", explicit_travel_mode()),
        ["activity_code"],
        order,
    )
    return modes.withColumn(
        "activity_code",
        _when_activity_applies(F.coalesce("activity_code", F.lit(initial_activity))),
    )


def trace_activity_sources(lines: DataFrame) -> DataFrame:
    """Return each card line's ``activity_code`` and the ``source_line_id`` that supplied it."""
    fill_columns = ["activity_code", "source_line_id"]
    modes = lines.select(
        "line_id", "line_type", explicit_travel_mode().alias("activity_code")
    ).selectExpr("*", "IF(activity_code IS NULL, NULL, line_id) AS source_line_id")
    return forward_fill(modes, fill_columns).select(
        "line_id",
        *[_when_activity_applies(F.col(name)).alias(name) for name in fill_columns],
    )
