"""Effective-dated (SCD Type 2) history of the cost centre that each traveller charges.

Window partitions hold one row per distinct day for a person, so their size is bounded by the date
range regardless of how many lines that person has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.feeds import HOTEL_EXPENSE, FeedLines
from tripledger.functions.text import trim_to_null
from tripledger.runtime import checkpoint_reliably, run_concurrently
from tripledger.sinks.store import Store, compute_changes
from tripledger.sources.tables import typed_lines

_PERIOD_KEY = ["personal_id", "valid_from"]


def _get_latest_per_day(observations: DataFrame) -> DataFrame:
    return observations.groupBy("personal_id", "day").agg(
        F.max("sighting").alias("sighting")
    )


def get_daily_cost_centres(tables: FeedLines) -> DataFrame:
    """Return the latest hotel line's cost centre per person and travel day; expenses win ties."""
    lines = typed_lines(
        tables, "feed", "line_id", "personal_id", "cost_centre", "travel_date"
    )
    return _get_latest_per_day(
        lines.withColumns(
            {name: trim_to_null(name) for name in ("personal_id", "cost_centre")}
        )
        .dropna()
        .selectExpr(
            "personal_id",
            "travel_date AS day",
            f"struct(line_id, feed = '{HOTEL_EXPENSE.name}' AS claimed, cost_centre) AS sighting",
        )
    )


def build_cost_centre_periods(daily_cost_centres: DataFrame) -> DataFrame:
    """Collapse each person's consecutive days with the same cost centre into contiguous periods."""
    person_window = Window.partitionBy("personal_id")
    ordered_window = person_window.orderBy("day")
    period_starts = daily_cost_centres.select(
        "personal_id",
        "day",
        "sighting.cost_centre",
        F.lag("sighting.cost_centre").over(ordered_window).alias("previous"),
        F.row_number().over(ordered_window).alias("day_no"),
        F.count("*").over(person_window).alias("days"),
    ).filter("cost_centre IS DISTINCT FROM previous")
    next_day_no = F.coalesce(F.lead("day_no").over(ordered_window), F.expr("days + 1"))
    return period_starts.select(
        "personal_id",
        F.expr("day AS valid_from"),
        F.lead("day").over(ordered_window).alias("valid_to"),
        "cost_centre",
        (next_day_no - F.col("day_no")).alias("days_seen"),
    )


def merge_history(tables: FeedLines, store: Store) -> DataFrame:
    """Merge a batch of hotel lines into the stored history and return the updated history.

    Batches may arrive out of order or be replayed. Periods for the people in the batch are
    recomputed from their stored days, so a late-arriving line can split, shorten or remove a period.
    """
    new_days = checkpoint_reliably(get_daily_cost_centres(tables))
    if "days" in store:
        person_ids = new_days.select("personal_id").distinct()
        stored_days = store.read("days").join(person_ids, "personal_id", "left_semi")
        changes = compute_changes(
            store.read("history").join(person_ids, "personal_id", "left_semi"),
            build_cost_centre_periods(
                _get_latest_per_day(stored_days.unionByName(new_days))
            ),
            _PERIOD_KEY,
        )
    else:
        changes = build_cost_centre_periods(new_days)
    run_concurrently(
        store.spark,
        lambda: store.append("days", new_days),
        lambda: store.upsert("history", changes, _PERIOD_KEY),
    )
    store.commit()
    return store.read("history")
