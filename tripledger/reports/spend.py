"""Travel spend reports by cost centre, project, supplier, route and trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.feeds import CARD, FeedLines
from tripledger.functions import coding
from tripledger.functions.aggregates import amount_or_zero, row_count, total
from tripledger.functions.reading import AMOUNT_TYPE
from tripledger.functions.text import pieces
from tripledger.operators.rows import union_by_name
from tripledger.sources.tables import typed_lines

_ROLLUP_LEVELS = ("cost_centre", "project_no", "activity_code")
_ACTIVITIES = {"flight": coding.FLIGHT, "rail": coding.RAIL, "hotel": coding.HOTEL}


def spend_rollup(details: DataFrame) -> DataFrame:
    """Roll up detail postings by cost centre, project and activity, including a grand total.

    ``depth`` is a row's number of grouping columns, which distinguishes subtotals from null keys.
    """
    leaf_totals = details.groupBy(*_ROLLUP_LEVELS).agg(
        row_count("lines"), total("amount").alias("net")
    )
    levels = leaf_totals.selectExpr(
        "*", f"explode(sequence(0, {len(_ROLLUP_LEVELS)})) AS depth"
    ).withColumns(
        {
            name: F.expr(f"IF(depth > {level}, {name}, NULL)")
            for level, name in enumerate(_ROLLUP_LEVELS)
        }
    )
    # Spark's built-in rollup returns no grand total for empty input; this row guarantees one.
    zero_total = details.sparkSession.sql("SELECT 0 AS depth, 0L AS lines")
    return (
        union_by_name([levels, zero_total])
        .groupBy("depth", *_ROLLUP_LEVELS)
        .agg(F.expr("sum(lines) AS lines"), total("net").alias("net"))
    )


def monthly_spend(details: DataFrame) -> DataFrame:
    """Return monthly spend by cost centre and activity, with year-to-date and prior-year totals."""
    monthly_totals = (
        details.groupBy("cost_centre", F.expr("trunc(posting_date, 'month') AS month"))
        .agg(
            *[
                total("amount", f"activity_code = {code}").alias(name)
                for name, code in _ACTIVITIES.items()
            ],
            total("amount", "activity_code IS NULL").alias("uncoded"),
            total("amount").alias("total"),
        )
        .filter("month IS NOT NULL")
    )
    month_index = F.expr("12 * year(month) + month(month)")
    prior_year_window = (
        Window.partitionBy("cost_centre").orderBy(month_index).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("cost_centre", F.year("month")).orderBy("month")
    return (
        monthly_totals.withColumn("prior_year", F.max("total").over(prior_year_window))
        .withColumn("year_to_date", amount_or_zero(F.sum("total").over(ytd_window)))
        .select(*monthly_totals.columns, "year_to_date", "prior_year")
    )


def top_suppliers(tables: FeedLines, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` merchants or hotels by net spend for each cost centre."""
    rank_window = Window.partitionBy("cost_centre").orderBy(
        F.desc("net"), "supplier_name"
    )
    return (
        typed_lines(tables, "cost_centre", "supplier", "net")
        .groupBy("cost_centre", F.expr("supplier AS supplier_name"))
        .agg(total("net").alias("net"), F.expr("count(supplier, net) AS lines"))
        .filter("lines > 0")
        .withColumn("ranking", F.row_number().over(rank_window))
        .filter(f"ranking <= {top_n}")
        .select("cost_centre", "ranking", "supplier_name", "net", "lines")
    )


def segment_spend(lines: DataFrame) -> DataFrame:
    """Return volume and spend per route segment, splitting a ticket's net evenly over its legs."""
    segments = (
        lines.filter(coding.is_ticket(F.col("line_type")))
        .withColumns(
            {"stops": pieces(F.upper("routing"), "/"), "net": CARD.amount("net")}
        )
        .selectExpr(
            "line_type",
            f"""inline(transform(slice(stops, 2, array_size(stops)), (stop, place) -> struct(
                stops[place] AS origin,
                stop AS destination,
                CAST(net / (size(stops) - 1) AS {AMOUNT_TYPE}) AS share)))""",
        )
    )
    return (
        segments.groupBy("line_type", "origin", "destination")
        .agg(F.expr("count(share) AS segments"), total("share").alias("net"))
        .filter("segments > 0")
    )


def trips(tables: FeedLines, max_gap_days: int = 2) -> DataFrame:
    """Sessionize each traveller's lines into trips and return the cost of each trip.

    A gap of more than ``max_gap_days`` starts a new trip. Lines are pre-aggregated by day, so
    window size is bounded by the number of days even when the traveller key is skewed.
    """
    is_card = f"feed = '{CARD.name}'"
    daily_totals = (
        typed_lines(tables, "feed", "traveller", "travel_date", "net")
        .groupBy("traveller", "travel_date")
        .agg(
            F.expr("count(traveller, travel_date) AS lines"),
            total("net", is_card).alias("card_net"),
            total("net", f"NOT {is_card}").alias("hotel_net"),
        )
        .filter("lines > 0")
    )
    window = Window.partitionBy("traveller").orderBy("travel_date")
    return (
        daily_totals.withColumn(
            "gap", F.datediff("travel_date", F.lag("travel_date").over(window))
        )
        .withColumn("trip", F.expr(f"count_if(gap > {max_gap_days})").over(window))
        .groupBy("traveller", "trip")
        .agg(
            F.expr("min(travel_date) AS first_day"),
            F.expr("max(travel_date) AS last_day"),
            F.expr("sum(lines) AS lines"),
            total("card_net").alias("card_net"),
            total("hotel_net").alias("hotel_net"),
        )
        .drop("trip")
    )
