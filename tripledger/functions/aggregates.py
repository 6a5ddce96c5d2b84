"""Aggregates that follow the journal conventions. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.reading import TOTAL_TYPE


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, condition: str | None = None) -> Column:
    """Return the exact sum of the amounts on rows matching ``condition``, or 0 if there are none."""
    if condition is not None:
        amount = F.when(
            F.expr(condition), F.col(amount) if isinstance(amount, str) else amount
        )
    return amount_or_zero(F.sum(amount))


def first_non_null(value: Column | str, order_col: str) -> Column:
    """Return the first non-null value ordered by ``order_col``, or null if there is none."""
    return F.min_by(value, F.when(F.isnotnull(value), F.col(order_col)))


def row_count(alias: str) -> Column:
    """Return the row count as a column named ``alias``."""
    return F.expr(f"count(*) AS {alias}")


def debit_and_credit_sums() -> list[Column]:
    """Sum positive ``amount`` values as ``debit`` and negative ones as ``credit``, both unsigned."""
    return [
        total("amount", "amount > 0").alias("debit"),
        total(F.negative("amount"), "amount < 0").alias("credit"),
    ]
