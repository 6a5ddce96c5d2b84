"""Test that a table is broadcast only when its measured size is within the threshold."""

from __future__ import annotations

import pytest

from tests.llm.corpus import get_executed_plan
from tripledger.llm import joins


@pytest.mark.parametrize(
    ("rows", "text", "is_broadcast"),
    [
        (10, "'short'", True),
        (10, "repeat('long', 1000)", False),
        (1000, "string(NULL)", False),
    ],
)
def test_broadcasts_only_tables_within_size_threshold(
    spark, monkeypatch, rows, text, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.range(rows).selectExpr("id", f"struct({text} AS url) AS page")
    joined_df = joins.lookup_narrow(session.range(5000), lookup_df, ["id"])
    assert ("Broadcast" in get_executed_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        rows,
    )
