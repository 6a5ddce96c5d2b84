"""Linear trend forecasts of monthly spend per cost centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import FeedLines
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines


def forecast_spend(tables: FeedLines, horizon_months: int = 3) -> DataFrame:
    """Fit a least-squares trend per cost centre and forecast the next ``horizon_months`` months.

    All cost centres use the same date range, from the first to the last month with any spend.
    Months without spend count as 0 and don't affect the sums, so no gap filling is needed.
    """
    month_index = "12 * year(posting_date) + month(posting_date)"
    regression_stats = checkpoint_reliably(
        typed_lines(tables, "cost_centre", "posting_date", "net")
        .selectExpr("*", f"IF(net IS NULL, NULL, {month_index}) AS x")
        .groupBy("cost_centre")
        .agg(
            F.expr("min(x) AS own_first"),
            F.expr("max(x) AS own_last"),
            F.expr("sum(IF(x IS NULL, NULL, net)) AS sum_y"),
            F.expr("sum(x * net) AS sum_xy"),
        )
        .filter("own_first IS NOT NULL")
    )
    month_range = regression_stats.selectExpr(
        "struct(min(own_first) AS first, max(own_last) AS last)"
    ).scalar()
    # Compute the covariance in decimal arithmetic to avoid floating-point cancellation.
    slope = (
        "6 * double(2 * sum_xy - (span.first + span.last) * sum_y) / (n * (n * n - 1))"
    )
    return (
        regression_stats.withColumn("span", month_range)
        .selectExpr("*", "double(span.last - span.first + 1) AS n")
        .selectExpr("*", f"IF(n > 1, {slope}, 0) AS slope")
        .selectExpr("*", f"explode(sequence(1, {horizon_months})) AS months_ahead")
        .selectExpr(
            "cost_centre",
            "months_ahead",
            "slope",
            "sum_y / n + slope * ((n - 1) / 2 + months_ahead) AS forecast",
        )
    )
