"""Jobs that train a model and apply it. Models are saved to ``<output>/model``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripledger.feeds import CARD, HOTEL_INVOICE
from tripledger.models import (
    activity,
    anomalies,
    cost_centres,
    forecast,
    room_prices,
    segments,
)
from tripledger.runtime import new_run_dir
from tripledger.sources.tables import read_feeds, read_lines


def activity_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on tickets, then classify held-out tickets and untyped card lines as flight or rail."""
    output = output or new_run_dir(spark, "activity_classifier")
    lines = read_lines(spark, data_dir, CARD)
    return activity.classify_activities(lines, held_out_from, f"{output}/model")


def cost_centre_suggestion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: date = date(2025, 10, 1),
) -> DataFrame:
    """Train on labelled lines, then predict cost centres for held-out and unlabelled lines."""
    output = output or new_run_dir(spark, "cost_centre_suggestion")
    tables = read_feeds(spark, data_dir)
    return cost_centres.suggest_cost_centres(tables, held_out_from, f"{output}/model")


def room_price_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Return the predicted and actual price of each held-out hotel night."""
    output = output or new_run_dir(spark, "room_price_model")
    lines = read_lines(spark, data_dir, HOTEL_INVOICE)
    return room_prices.expected_room_prices(lines, held_out_from, f"{output}/model")


def traveller_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Cluster travellers by travel frequency, mode and spend."""
    return segments.segment_travellers(read_lines(spark, data_dir, CARD), count)


def spend_forecast(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Forecast each cost centre's monthly spend from its linear trend."""
    return forecast.forecast_spend(read_feeds(spark, data_dir), months)


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank invoices by an anomaly score based on their amounts, coding and timing."""
    output = output or new_run_dir(spark, "invoice_anomaly_scores")
    return anomalies.score_invoices(read_feeds(spark, data_dir), f"{output}/model")
