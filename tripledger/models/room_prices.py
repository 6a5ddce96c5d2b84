"""Estimate nightly hotel prices as a baseline for detecting overcharges.

Log price is modelled as a seasonal effect plus a hotel effect, with hierarchical shrinkage: hotels
with few nights shrink towards their destination, destinations towards their country, and countries
towards the global mean. Unseen and missing values therefore still get a prediction. The model is
stored as a table because it grows with the number of hotels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import HOTEL_INVOICE
from tripledger.functions.aggregates import row_count
from tripledger.functions.coding import LODGING
from tripledger.functions.text import folded
from tripledger.operators.rows import lookup_join
from tripledger.runtime import checkpoint_reliably
from tripledger.sinks.tables import write_table
from tripledger.sources.tables import typed_lines

# Model terms mapped to their SQL key expressions. Locations are ordered from coarsest to finest.
_LOCATION_TERMS = {
    "overall": "array('overall')",
    "country": "array('country', hotel_country)",
    "town": "array('town', destination)",
    "hotel": "array('hotel', destination, supplier)",
}
_SEASON_TERMS = {"season": "array('season', string(month(travel_date)))"}

# Weight of the prior, as a pseudo-count of nights.
_PRIOR_NIGHTS = 2


def _nights(lines: DataFrame) -> DataFrame:
    location_cols = ("destination", "hotel_country")
    lodging = {HOTEL_INVOICE: lines.filter(F.col("service_code") == LODGING)}
    term_exprs = [
        f"{key} AS {term}" for term, key in {**_LOCATION_TERMS, **_SEASON_TERMS}.items()
    ]
    return (
        typed_lines(
            lodging, "line_id", "gross", "travel_date", "supplier", *location_cols
        )
        .filter("gross > 0")
        .withColumns({name: folded(name) for name in location_cols})
        .selectExpr("line_id", "gross", "travel_date", *term_exprs)
    )


def _fit(training: DataFrame) -> DataFrame:
    """Compute the night count and the sum of log-price residuals for each ``term``.

    Season terms are adjusted for the hotel effect, and location terms for the seasonal effect.
    """
    hotel_season_stats = checkpoint_reliably(
        training.groupBy(*_LOCATION_TERMS, *_SEASON_TERMS).agg(
            row_count("nights"), F.expr("sum(ln(gross)) AS log_sum")
        )
    )
    hotel_effects = hotel_season_stats.groupBy("hotel").agg(
        F.expr("sum(log_sum) / sum(nights) AS other_effect")
    )
    agg_exprs = [
        F.expr("sum(nights) AS nights"),
        F.expr("sum(log_sum - nights * other_effect) AS log_sum"),
    ]
    season_stats = (
        hotel_season_stats.join(hotel_effects, "hotel")
        .groupBy(F.expr("season AS term"))
        .agg(*agg_exprs)
    )
    season_effects = season_stats.selectExpr(
        "term AS season", f"log_sum / (nights + {_PRIOR_NIGHTS}) AS other_effect"
    )
    # There are at most twelve seasonal effects, so they are safe to broadcast.
    location_stats = (
        hotel_season_stats.join(F.broadcast(season_effects), "season")
        .withColumn("term", F.explode(F.array(*_LOCATION_TERMS)))
        .groupBy("term")
        .agg(*agg_exprs)
    )
    return location_stats.unionByName(season_stats)


def _predict(nights: DataFrame, model: DataFrame) -> DataFrame:
    for term in [*_LOCATION_TERMS, *_SEASON_TERMS][1:]:
        term_stats = model.filter(f"term[0] = '{term}'").toDF(
            term, f"{term}_nights", f"{term}_sum"
        )
        nights = lookup_join(nights, term_stats, [term], "left")

    def shrink_to_prior(prior: str, term: str) -> str:
        return (
            f"((coalesce({term}_sum, 0) + {_PRIOR_NIGHTS} * {prior})"
            f" / (coalesce({term}_nights, 0) + {_PRIOR_NIGHTS}))"
        )

    location_effect = "overall_mean"
    for term in list(_LOCATION_TERMS)[1:]:
        location_effect = shrink_to_prior(location_effect, term)
    overall_mean = (
        model.filter("term[0] = 'overall'").selectExpr("log_sum / nights").scalar()
    )
    return nights.withColumn("overall_mean", overall_mean).selectExpr(
        "line_id",
        "gross",
        f"exp({location_effect} + {shrink_to_prior('0', 'season')}) AS expected",
    )


def expected_room_prices(
    lines: DataFrame, holdout_start: date, model_path: str
) -> DataFrame:
    """Train on nights before ``holdout_start``, save the model, and predict the holdout prices."""
    nights = _nights(lines)
    model = write_table(
        _fit(nights.filter(f"travel_date < DATE'{holdout_start}'")), model_path
    )
    return _predict(nights.filter(f"travel_date >= DATE'{holdout_start}'"), model)
