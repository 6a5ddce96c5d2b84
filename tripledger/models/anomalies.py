"""Rank invoices by anomaly score for review before payment.

Features are derived from each invoice's amounts, coding and timing. Each feed's baseline is the
median and spread of every feature. An invoice's score is the Euclidean norm of its robust z-scores
against that baseline, and the feature that contributes most is reported as the reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import FeedLines
from tripledger.functions.aggregates import row_count, total
from tripledger.functions.coding import PROJECT_SEPARATORS
from tripledger.functions.text import trim_to_null
from tripledger.operators.positions import number_rows
from tripledger.runtime import checkpoint_reliably
from tripledger.sinks.tables import write_table
from tripledger.sources.tables import typed_lines


class Measure(NamedTuple):
    """A SQL aggregate over an invoice's lines, with a minimum spread to damp small deviations."""

    aggregate: str
    least_spread: float


def _magnitude_measure(expr: str, least_spread: float = 0.1) -> Measure:
    """Build an asinh-scaled measure that captures relative rather than absolute differences."""
    return Measure(f"asinh(double({expr}))", least_spread)


def _share_measure(condition: str) -> Measure:
    """Build a measure of the share of lines matching ``condition``, smoothed for small invoices."""
    return Measure(f"count_if({condition}) / (count(*) + 1)", least_spread=0.05)


_VALID_PROJECT_LENGTHS = ", ".join(map(str, PROJECT_SEPARATORS))

MEASURES = {
    "invoice_total": _magnitude_measure("abs(sum(net))"),
    "largest_line": _magnitude_measure("max(abs(net))"),
    "credit_lines": _share_measure("net < 0"),
    "unreadable_amounts": _share_measure("net IS NULL"),
    "vat_off_rate": _share_measure("abs(vat - net * vat_rate / 100) > 0.02"),
    "missing_cost_centres": _share_measure("cost_centre IS NULL"),
    "incomplete_projects": _share_measure(
        f"coalesce(length(project_no), 0) NOT IN ({_VALID_PROJECT_LENGTHS})"
    ),
    "undated_lines": _share_measure("posting_date IS NULL"),
    "billing_delay": Measure(
        "double(max(abs(datediff(posting_date, travel_date))))", 7
    ),
    "posting_date_span": _magnitude_measure(
        "datediff(max(posting_date), min(posting_date))", 1
    ),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_invoice_features(tables: FeedLines) -> DataFrame:
    """Compute the line count, net total and `MEASURES` for each invoice."""
    fields = (
        "net",
        "vat",
        "vat_rate",
        "posting_date",
        "travel_date",
        "cost_centre",
        "project_no",
    )
    return (
        typed_lines(tables, "feed", "invoice_key", *fields)
        .filter("invoice_key IS NOT NULL")
        .withColumn("cost_centre", trim_to_null("cost_centre"))
        .groupBy("feed", "invoice_key")
        .agg(
            row_count("lines"),
            total("net").alias("net"),
            *[
                F.expr(f"{measure.aggregate} AS {name}")
                for name, measure in MEASURES.items()
            ],
        )
    )


def compute_feed_baselines(invoices: DataFrame) -> DataFrame:
    """Return one row per feed with the median and spread of each measure.

    Spread is estimated from the interquartile range (IQR). A measure that is nearly always 0 has
    zero IQR and would dominate the score, so half the standard deviation and the measure's
    `least_spread` act as lower bounds.
    """
    agg_exprs = []
    for name, measure in MEASURES.items():
        quartiles = f"percentile_approx({name}, array(0.25, 0.5, 0.75), 1000)"
        robust_stddev = f"({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}"
        spread = f"greatest({robust_stddev}, stddev_pop({name}) / 2, {measure.least_spread}D)"
        agg_exprs += [
            F.expr(f"{quartiles}[1] AS {name}_median"),
            F.expr(f"{spread} AS {name}_spread"),
        ]
    return invoices.groupBy("feed").agg(*agg_exprs)


def score_invoices(tables: FeedLines, model_path: str) -> DataFrame:
    """Compute and save the baselines, then rank invoices per feed by descending anomaly score."""
    invoices = checkpoint_reliably(compute_invoice_features(tables))
    baselines = write_table(compute_feed_baselines(invoices), model_path)
    deviations = ", ".join(
        f"struct(coalesce(try_divide(abs({name} - {name}_median), {name}_spread), 0) AS size,"
        f" '{name}' AS measure)"
        for name in MEASURES
    )
    # The baselines have one row per feed, so they are safe to broadcast.
    scored = (
        invoices.join(F.broadcast(baselines), "feed")
        .selectExpr(
            "feed", "invoice_key", "lines", "net", f"array({deviations}) AS deviations"
        )
        .selectExpr(
            "* EXCEPT (deviations)",
            "sqrt(aggregate(deviations, 0D, (sum, one) -> sum + one.size * one.size)) AS score",
            "IF(array_max(deviations).size > 0, array_max(deviations).measure, NULL) AS reason",
        )
        .selectExpr("*", "-score AS usualness")
    )
    return number_rows(scored, ["feed"], ["usualness", "invoice_key"], "ranking").drop(
        "usualness"
    )
