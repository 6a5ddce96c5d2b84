"""Approximate distinct traveller counts, amount percentiles and frequent routes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import FeedLines
from tripledger.functions.aggregates import row_count
from tripledger.functions.coding import is_ticket
from tripledger.functions.reading import AMOUNT_TYPE, UNITS_PER_EURO
from tripledger.functions.text import folded
from tripledger.operators.rows import union_by_name
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines

# 2^14 registers: at most 16 KiB per HyperLogLog sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14

# KLL sketch size; keeps the rank error below 0.1 percentage points.
_KLL_SIZE = 4096

_GROUPING_SETS = {
    "year": ("cost_centre", "year"),
    "centre": ("cost_centre",),
    "all": (),
}


def build_traveller_sketches(tables: FeedLines) -> DataFrame:
    """Compute a line count and a HyperLogLog sketch of travellers per cost centre and year."""
    return (
        typed_lines(tables, "cost_centre", "posting_date", "traveller")
        .groupBy("cost_centre", F.expr("year(posting_date) AS year"))
        .agg(
            F.expr("count(traveller, posting_date) AS lines"),
            F.hll_sketch_agg("traveller", _HLL_PRECISION).alias("sketch"),
        )
        .filter("lines > 0")
    )


def estimate_traveller_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct travellers by merging sketches, without rescanning the lines.

    Returns counts per cost centre and year, per cost centre, and overall.
    """
    return union_by_name(
        sketches_df.groupBy(*keys).agg(
            F.expr(f"'{scope}' AS scope"),
            F.expr("coalesce(sum(lines), 0) AS lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS travellers"),
        )
        for scope, keys in _GROUPING_SETS.items()
    ).select("scope", "cost_centre", "year", "lines", "travellers")


def estimate_amount_percentiles(
    tables: FeedLines, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate net amount percentiles per feed and month in a single pass.

    The sketch stores scaled integers rather than doubles, so each estimate is an observed amount.
    """
    stack_args = ", ".join(
        f"{percentile}, kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D)"
        for percentile in percentiles
    )
    return (
        typed_lines(tables, "feed", "posting_date", "net")
        .groupBy("feed", F.expr("trunc(posting_date, 'month') AS month"))
        .agg(
            F.expr("count(net) AS lines"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(net * {UNITS_PER_EURO}), {_KLL_SIZE}) AS sketch"
            ),
        )
        .filter("lines > 0")
        .selectExpr(
            "*", f"stack({len(percentiles)}, {stack_args}) AS (percentile, units)"
        )
        .withColumn("net", F.expr(f"CAST(units / {UNITS_PER_EURO}BD AS {AMOUNT_TYPE})"))
        .select("feed", "month", "percentile", "lines", "net")
    )


def find_frequent_routes(
    lines: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all tickets with a route.

    Route cardinality is low relative to ticket volume, so exact counts cost no more than a sketch.
    """
    route_counts_df = checkpoint_reliably(
        lines.filter(is_ticket(F.col("line_type")))
        .groupBy(folded("routing").alias("route"))
        .agg(row_count("tickets"))
    ).filter("route IS NOT NULL")
    return route_counts_df.withColumn(
        "all_tickets", route_counts_df.selectExpr("sum(tickets)").scalar()
    ).filter(f"tickets >= {min_share} * all_tickets")
