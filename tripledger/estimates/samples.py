"""Audit sampling of statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.feeds import FeedLines
from tripledger.functions.aggregates import amount_or_zero, row_count
from tripledger.functions.reading import TOTAL_TYPE
from tripledger.operators.ordering import SUM, by_id, with_preceding_aggregates
from tripledger.operators.rows import join_null_safe
from tripledger.sources.tables import typed_lines


def monetary_unit_sample(
    tables: FeedLines, start: int = 5_000, interval: int = 10_000
) -> DataFrame:
    """Select lines where a feed's running total of positive net amounts reaches a sampling point.

    Points begin at ``start`` and repeat every ``interval``, both in whole euros. Selection
    probability therefore scales with a line's amount. ``hits`` counts the points a line covers.
    """
    if interval <= 0:
        raise ValueError("The interval must be positive.")

    def count_points_sql(amount_col: str) -> str:
        euros = f"bigint({amount_col})"
        return f"IF({euros} < {start:d}, 0, ({euros} - {start:d}) DIV {interval:d} + 1)"

    charges_df = typed_lines(tables, "feed", "line_id", "net").filter("net > 0")
    return (
        with_preceding_aggregates(charges_df, by_id("line_id", ["feed"]), net=SUM)
        .withColumn("net_before", amount_or_zero("net_before"))
        .selectExpr("*", f"CAST(net_before + net AS {TOTAL_TYPE}) AS running_net")
        .selectExpr(
            *charges_df.columns,
            "running_net",
            f"{count_points_sql('running_net')} - {count_points_sql('net_before')} AS hits",
        )
        .filter("hits > 0")
    )


def stratified_sample(
    tables: FeedLines, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` lines per feed and cost centre, with extrapolation weights.

    The lines with the lowest hashes are selected, so the sample is deterministic for a given seed.
    Spark applies the limit within each task before the shuffle, so large strata do not cause skew.
    """
    stratum_key = ["feed", "cost_centre"]
    lines = typed_lines(tables, "feed", "line_id", "cost_centre")
    hash_window = Window.partitionBy(*stratum_key).orderBy(
        F.xxhash64(F.lit(seed), "feed", "line_id"), "line_id"
    )
    sampled_df = lines.withColumn("draw", F.row_number().over(hash_window)).filter(
        f"draw <= {sample_size}"
    )
    stratum_counts_df = lines.groupBy(*stratum_key).agg(row_count("stratum_lines"))
    return join_null_safe(sampled_df, stratum_counts_df, stratum_key).selectExpr(
        *lines.columns,
        "stratum_lines",
        f"stratum_lines / least(stratum_lines, {sample_size}) AS weight",
    )
