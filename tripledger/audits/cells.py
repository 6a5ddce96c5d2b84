"""Audits for unparseable cells and ambiguous number formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD, Feed
from tripledger.functions.aggregates import total
from tripledger.functions.reading import (
    CellParser,
    comma_number,
    day_month_year,
    dotted_number,
    integer_code,
    is_unparseable,
)

DATE = "date"
ACCOUNT = "account"
NUMBER = "number"

# Parse errors of these kinds fail a card run in strict mode.
FATAL_KINDS = (DATE, ACCOUNT)


def _get_cell_checks(feed: Feed) -> dict[str, tuple[str, CellParser]]:
    numeric_columns = [
        *(name for names in feed.amounts.values() for name in names),
        "vat_rate",
    ]
    checks = {feed.date_column: (DATE, day_month_year)}
    if feed.name == CARD.name:
        checks["action_no"] = (ACCOUNT, integer_code)
    return {**checks, **dict.fromkeys(numeric_columns, (NUMBER, feed.read_number))}


def lines_with_unreadable_cells(
    feed: Feed, lines: DataFrame, kinds: tuple[str, ...] = (DATE, ACCOUNT, NUMBER)
) -> DataFrame:
    """Return lines with parse errors of the given kinds, adding a ``reasons`` column."""
    checks = {
        name: check
        for name, check in _get_cell_checks(feed).items()
        if check[0] in kinds
    }
    flags = {
        f"_bad_{name}": is_unparseable(parser, name)
        for name, (_, parser) in checks.items()
    }
    reason_exprs = [
        f"""IF(_bad_{name}, struct('{name}' AS column_name, '{kind}' AS kind, {name} AS cell,
               {feed.name == CARD.name and kind in FATAL_KINDS} AS fatal), NULL)"""
        for name, (kind, _) in checks.items()
    ]
    return (
        lines.withColumns(flags)
        .filter(" OR ".join(flags))
        .selectExpr(
            *lines.columns,
            f"array_compact(array({', '.join(reason_exprs)})) AS reasons",
        )
    )


def unreadable_cells(flagged_df: DataFrame) -> DataFrame:
    """Explode the output of `lines_with_unreadable_cells` into one row per parse error.

    The caller must add a ``feed`` column first.
    """
    return flagged_df.selectExpr(
        "feed", "line_id", "file_id", "line_no", "inline(reasons)"
    ).select(
        "feed", "line_id", "column_name", "file_id", "line_no", "kind", "cell", "fatal"
    )


def compare_readings(feed: Feed, lines: DataFrame) -> DataFrame:
    """Compare the feed's number parser with the alternative parser for each amount column.

    ``lost`` counts cells that only the alternative can parse, ``ambiguous`` those that parse to
    different values, and ``hopeless`` those that neither can parse. Returns one row per amount
    column even if the input is empty.
    """
    alt_parser = dotted_number if feed.read_number is comma_number else comma_number
    amount_columns = [names[0] for names in feed.amounts.values()]

    def build_metrics(name: str) -> Column:
        parsed_col = f"own_{name}"
        alt_col = f"other_{name}"
        return F.struct(
            F.expr(f"'{name}' AS column_name"),
            F.expr(f"count({name}) AS cells"),
            total(parsed_col).alias("own_total"),
            F.expr(f"count_if({parsed_col} IS NULL AND {alt_col} IS NOT NULL) AS lost"),
            total(alt_col, f"{parsed_col} IS NULL").alias("lost_total"),
            F.expr(f"count_if({parsed_col} <> {alt_col}) AS ambiguous"),
            F.expr(
                f"count({name}) - count(coalesce({parsed_col}, {alt_col})) AS hopeless"
            ),
        )

    parsed_amounts = {f"own_{name}": feed.read_number(name) for name in amount_columns}
    parsed_amounts.update(
        {f"other_{name}": alt_parser(name) for name in amount_columns}
    )
    return (
        lines.withColumns(parsed_amounts)
        .agg(F.array(*map(build_metrics, amount_columns)).alias("figures"))
        .selectExpr("inline(figures)")
    )
