"""Parsers for numbers, dates and account codes in string columns.

Each parser takes the name of a string column. Values are validated against a regex before casting,
because Spark's casts accept more formats than a statement allows. Values in any other format are
*unparseable* and return null. Results do not depend on ANSI mode or the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.text import quoted

CellParser = Callable[[str], Column]

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Scale factor that converts an amount to an integer that fits in 64 bits.
UNITS_PER_EURO = 10_000

CENT = Decimal("0.01")

_DIGITS = r"[+-]?(?:\d++[.,]?\d*+|[.,]\d++)"
_PLAIN_NUMBER = rf"\A *+{_DIGITS} *+\z"
_EXPONENT_NUMBER = rf"\A *+{_DIGITS}[eE][+-]?\d++ *+\z"
_DAY_MONTH_YEAR = r"\A\d\d?\.\d\d?\.(?!0000)\d{4}\z"
_ACCOUNT_CODE = r"\A *+[+-]?\d{1,14}(?:\.0*+)? *+\z"


def _parse_decimal(text_sql: str) -> Column:
    normalized_sql = f"replace({text_sql}, ',', '.')"
    decimal_sql = f"try_cast({normalized_sql} AS {AMOUNT_TYPE})"
    # Rescaling 1e-99999999 as a decimal would take minutes, so detect near-zero values as doubles.
    return F.expr(f"""CASE WHEN {text_sql} RLIKE r'{_PLAIN_NUMBER}' THEN {decimal_sql}
                 WHEN {text_sql} RLIKE r'{_EXPONENT_NUMBER}'
                 THEN IF(abs(double({normalized_sql})) < 1e-5, CAST(0 AS {AMOUNT_TYPE}), {decimal_sql})
            END""")


def comma_number(name: str) -> Column:
    """Parse with ``,`` as decimal separator: ``12,5`` and ``12.5`` are 12.5, ``1.234,56`` is null."""
    return _parse_decimal(quoted(name))


def dotted_number(name: str) -> Column:
    """Parse with ``.`` as thousands separator: ``1.234,56`` is 1234.56, and ``12.5`` is 125."""
    return _parse_decimal(f"replace({quoted(name)}, '.', '')")


def day_month_year(name: str) -> Column:
    """Parse ``1.2.2025`` or ``01.02.2025``; invalid dates and other formats return null."""
    cell = quoted(name)
    return F.expr(rf"""CASE WHEN {cell} RLIKE r'{_DAY_MONTH_YEAR}'
                  THEN try_cast(array_join(reverse(split({cell}, r'\.')), '-') AS date)
             END""")


def integer_code(name: str) -> Column:
    """Parse a code of up to 14 digits; ``4400.0`` is 4400, but ``4400.5`` is null."""
    cell = quoted(name)
    return F.expr(f"""CASE WHEN {cell} RLIKE r'{_ACCOUNT_CODE}'
                 THEN try_cast(substring_index({cell}, '.', 1) AS bigint)
            END""")


def is_unparseable(parser: CellParser, name: str) -> Column:
    """Return whether the value is non-null and ``parser`` cannot parse it."""
    return F.isnotnull(quoted(name)) & F.isnull(parser(name))


def make_strict_parser(parser: CellParser) -> CellParser:
    """Wrap ``parser`` to raise an error on unparseable values; nulls pass through."""

    def parse_strict(name: str) -> Column:
        message = F.concat(F.lit(f"Unreadable {name}: '"), quoted(name), F.lit("'"))
        return F.coalesce(
            parser(name), F.when(F.isnotnull(quoted(name)), F.raise_error(message))
        )

    return parse_strict
