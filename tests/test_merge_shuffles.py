"""Tests that a merge shuffles only the changed postings rather than the full ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests import making
from tripledger.feeds import HOTEL_INVOICE
from tripledger.ledger.merging import merge_ledger_files
from tripledger.sinks.store import Store


def max_shuffle_records(df: DataFrame) -> int:
    """Execute ``df`` and return the maximum number of records written by any single shuffle."""

    def get_max_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        num_records = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                num_records,
                *[get_max_records(children.apply(i)) for i in range(children.size())],
            ]
        )

    df.collect()
    return get_max_records(df._jdf.queryExecution().executedPlan())


def test_reading_merged_ledger_does_not_shuffle_unchanged_postings(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [{"file_id": i, "invoice_no": f"R{i}"} for i in range(500)]
    tables = {HOTEL_INVOICE: making.lines(session, HOTEL_INVOICE, *rows)}
    for file_id in (1, 2):
        excluded_df = making.make_df(
            session, feed=[HOTEL_INVOICE.name], file_id=[file_id]
        )
        merged_df = merge_ledger_files(
            tables, excluded_df.hint("broadcast"), Store(session, str(tmp_path))
        )
    assert 0 < max_shuffle_records(merged_df) < 20
    assert merged_df.count() == 3 * 499
