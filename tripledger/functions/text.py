"""Helpers for trimming, normalizing and formatting string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in [
        (0x0009, 0x000D),
        (0x0020, 0x0020),
        (0x0085, 0x0085),
        (0x00A0, 0x00A0),
        (0x1680, 0x1680),
        (0x2000, 0x200A),
        (0x2028, 0x2029),
        (0x202F, 0x202F),
        (0x205F, 0x205F),
        (0x3000, 0x3000),
    ]
    for code_point in range(first, last + 1)
)

# Placeholder for a null inside an invoice number or a description.
NULL_TEXT = "nan"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_array(values: Iterable[str]) -> str:
    """Build a SQL array literal from strings."""
    literals = [
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    ]
    return f"CAST(array({', '.join(literals)}) AS array<string>)"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def folded(text: Column | str) -> Column:
    """Normalize a name for comparison: trim, lowercase and collapse whitespace; null if blank."""
    return F.lower(F.nullif(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit("")))


def printed(text: Column | str, null_text: str = NULL_TEXT) -> Column:
    """Replace nulls with ``null_text``."""
    return F.coalesce(text, F.lit(null_text))


def pieces(text: Column | str, separator: str) -> Column:
    """Split on the ``separator`` regex and return the trimmed, non-empty tokens."""
    return F.array_remove(F.transform(F.split(text, separator), trimmed), "")
