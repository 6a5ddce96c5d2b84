"""Operators for validating, renaming, parsing and pruning DataFrame columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.reading import (
    CellParser,
    comma_number,
    day_month_year,
    dotted_number,
    make_strict_parser,
)
from tripledger.functions.text import quoted

# Values of the ``verdict`` column returned by `profile_columns`.
KEEP = "keep"
DROP_NULL = "drop_null"
DROP_EMPTY = "drop_empty"


class MissingColumnsError(ValueError):
    """Raised when required columns are missing; ``columns`` lists all of them."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Missing required columns: {', '.join(columns)}")
        self.columns = list(columns)


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise a single `MissingColumnsError` listing any missing ``required`` columns."""
    existing_cols = set(rows.columns)
    missing_cols = [name for name in required if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(missing_cols)


def select_columns(
    rows: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the ``required`` columns and any ``optional`` columns that exist."""
    require_columns(rows, required)
    return rows.selectExpr(
        *map(quoted, [*required, *_get_existing_columns(rows, optional)])
    )


def _get_existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    existing_cols = set(rows.columns)
    return [name for name in names if name in existing_cols]


def translate_headers(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exactly match a key in ``names``."""
    return _rename_columns(rows, [names.get(column, column) for column in rows.columns])


def replace_in_headers(rows: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Apply substring replacements to every column name."""
    names = rows.columns
    for old, new in replacements.items():
        names = [name.replace(old, new) for name in names]
    return _rename_columns(rows, names)


def _rename_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns would be named: {', '.join(duplicates)}")
    return rows.toDF(*names)


def parse_columns(
    rows: DataFrame, names: Iterable[str], parser: CellParser
) -> DataFrame:
    """Parse the named string columns with ``parser``, skipping any that don't exist."""
    return rows.withColumns(
        {name: parser(name) for name in _get_existing_columns(rows, names)}
    )


def parse_comma_amounts(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse amounts with a decimal comma and no thousands separators."""
    return parse_columns(rows, names, comma_number)


def parse_grouped_amounts(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse amounts with a decimal comma and dots as thousands separators."""
    return parse_columns(rows, names, dotted_number)


def lenient_dates(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse day.month.year dates; invalid values become null."""
    return parse_columns(rows, names, day_month_year)


def strict_dates(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse day.month.year dates; an invalid value fails the job."""
    return parse_columns(rows, names, make_strict_parser(day_month_year))


def apply_currency_fallback(
    rows: DataFrame, fallback_cols: Mapping[str, str]
) -> DataFrame:
    """Coalesce each billing-currency column with its sales-currency fallback, if both exist."""
    existing_cols = set(rows.columns)
    return rows.withColumns(
        {
            billing_col: F.coalesce(quoted(billing_col), quoted(sales_col))
            for billing_col, sales_col in fallback_cols.items()
            if {billing_col, sales_col} <= existing_cols
        }
    )


def profile_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the null, empty and non-empty values of the named columns in a single pass.

    Returns one row per column. ``verdict`` is `DROP_NULL` if all values are null, `DROP_EMPTY` if
    all are ``''``, and `KEEP` otherwise. Whitespace counts as non-empty.
    """
    metric_exprs = []
    for name in names:
        text = f"CAST({quoted(name)} AS string)"
        metric_exprs.append(f"""struct(count(*) - count({text}) AS null_cells,
                       count_if({text} = '') AS empty_cells,
                       count({text}) - count_if({text} = '') AS filled_cells,
                       max(length({text})) AS longest)""")
    metrics_by_column = F.map_from_arrays(F.lit(list(names)), "measures")
    return (
        rows.selectExpr(f"array({', '.join(metric_exprs)}) AS measures")
        .select(F.explode(metrics_by_column).alias("column_name", "cells"))
        .selectExpr(
            "column_name",
            "cells.*",
            f"""CASE WHEN cells.empty_cells + cells.filled_cells = 0 THEN '{DROP_NULL}'
                     WHEN cells.null_cells + cells.filled_cells = 0 THEN '{DROP_EMPTY}'
                     ELSE '{KEEP}' END AS verdict""",
        )
    )


def drop_profiled_columns(
    rows: DataFrame,
    profile: DataFrame,
    verdicts: Sequence[str] = (DROP_NULL, DROP_EMPTY),
) -> DataFrame:
    """Drop the columns whose verdict in ``profile`` (one row per column) is in ``verdicts``."""
    cols_to_drop = (
        profile.filter(F.col("verdict").isin(*verdicts)).select("column_name").collect()
    )
    return rows.drop(*[row.column_name for row in cols_to_drop])


def drop_null_columns(rows: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Drop the columns that are null in every row, reusing ``profile`` if provided."""
    return drop_profiled_columns(
        rows, profile or profile_columns(rows, rows.columns), [DROP_NULL]
    )


def drop_blank_columns(rows: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Drop the columns that are ``''`` in every row, reusing ``profile`` if provided."""
    return drop_profiled_columns(
        rows, profile or profile_columns(rows, rows.columns), [DROP_EMPTY]
    )
