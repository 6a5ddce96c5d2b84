"""Tests for the stream-stream join state used to detect double billing."""

from __future__ import annotations

from datetime import date, timedelta

from tests import making
from tests.comparing import assert_same_rows
from tripledger.feeds import HOTEL_FEEDS
from tripledger.sinks.store import Store
from tripledger.streaming.monitors import alert_double_billing
from tripledger.streaming.portions import start_stream


def test_join_matches_adjacent_days_without_replicating_state_per_day(spark, tmp_path):
    ids = range(1, 65)
    days = [date(1969, 12, 1) + timedelta(offset) for offset in ids]
    charge = {"traveller_name": "Roe", "gross_bc": "9"}
    streams = []
    for feed in HOTEL_FEEDS:
        rows = [charge | {"travel_date": f"{day:%d.%m.%Y}"} for day in days]
        lines_df = making.lines(spark, feed, *rows)
        lines_df.write.parquet(f"{tmp_path}/{feed.name}")
        streams.append(
            spark.readStream.schema(lines_df.schema).parquet(f"{tmp_path}/{feed.name}")
        )
    writer = alert_double_billing(*streams, f"{tmp_path}/out")
    query = start_stream(spark, writer.trigger(availableNow=True))
    query.awaitTermination()

    (join_state,) = query.lastProgress.stateOperators
    assert join_state.numRowsUpdated < 4.5 * len(ids)
    assert_same_rows(
        Store(spark, f"{tmp_path}/out").read("alerts").drop("traveller", "gross"),
        [
            (left, right, right - left)
            for left in ids
            for right in ids
            if abs(right - left) <= 1
        ],
    )
