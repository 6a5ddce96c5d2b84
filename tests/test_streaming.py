"""Tests for streaming jobs with out-of-order data and checkpoint recovery."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import making
from tests.comparing import assert_matches_sql
from tests.stopping import stop_after_commit, stop_before_commit
from tripledger.feeds import CARD, FEEDS, HOTEL_EXPENSE
from tripledger.ledger.incremental import post_increment, read_journal
from tripledger.operators.rows import split_by_id_range
from tripledger.plans import streams_sql
from tripledger.sinks.store import Store
from tripledger.streaming import journals, monitors
from tripledger.streaming.backfill import backfill
from tripledger.streaming.portions import start_stream


def rolling_spend(*streams, folder):
    return monitors.track_rolling_spend(dict(zip(FEEDS, streams)), folder)


def filter_sql_by_feed(feed: str, sql: str) -> str:
    return f"SELECT * FROM ({sql}) WHERE feed = '{feed}'"


def run_with_restarts(job, inputs, folder: str) -> Store:
    """Run a backfill to completion, injecting one failure after a commit and one before."""
    run_backfill = partial(
        backfill, partial(job, folder=folder), inputs, f"{folder}/deliveries"
    )
    for inject_failure in (stop_after_commit, stop_before_commit):
        with inject_failure(), pytest.raises(StreamingQueryException, match="Stop"):
            run_backfill()
    run_backfill()
    return Store(inputs[0][0].sparkSession, folder)


@pytest.fixture
def halves(spark, awkward_dir):
    """Return a function that splits a table into lower and upper ID ranges.

    Tables are read in a separate session with two state partitions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def split_table(name: str, id_col: str = "line_id"):
        return split_by_id_range(
            session.read.parquet(f"{awkward_dir}/{name}.parquet"), id_col, 2
        )

    return split_table


def test_hotel_totals_use_line_order_not_arrival_order(halves, awkward_dir, tmp_path):
    job = partial(journals.post_hotel_stream, feed=HOTEL_EXPENSE)
    store = run_with_restarts(job, [halves("hotel_expense_lines")[::-1]], str(tmp_path))
    expected_sql = filter_sql_by_feed(
        "hotel_expense", streams_sql.STREAM_HOTEL_JOURNALS
    )
    assert_matches_sql(journals.read_streamed_journal(store), expected_sql, awkward_dir)


def test_late_first_line_corrects_card_payable(halves, awkward_dir, tmp_path):
    store = run_with_restarts(
        journals.total_card_stream, [halves("card_lines")[::-1]], str(tmp_path)
    )
    assert_matches_sql(
        store.read("invoices"), streams_sql.STREAM_CARD_PAYABLES, awkward_dir
    )


def make_ongoing_invoice_batch(spark, batch_id: int):
    """Build a batch with ten new items for an ongoing invoice and a duplicate of its first item."""
    item_numbers = [0, *range(100 * batch_id + 1, 100 * batch_id + 11)]
    rows = [
        {
            "line_id": 20 * batch_id + i,
            "invoice_no": "S",
            "item_no": str(item),
            "gross_amount": "1",
        }
        for i, item in enumerate(item_numbers)
    ]
    return making.lines(spark, CARD, *rows)


def test_card_micro_batches_read_no_stored_tables_and_update_constant_state_row_count(
    spark, tmp_path
):
    input_dir = str(tmp_path / "arrivals")
    updates = []
    (tmp_path / "arrivals").mkdir()
    stream_df = spark.readStream.schema(
        make_ongoing_invoice_batch(spark, 0).schema
    ).parquet(input_dir)
    query = start_stream(
        spark, journals.total_card_stream(stream_df, f"{tmp_path}/out")
    )
    with patch.object(Store, "read", side_effect=AssertionError), ExitStack() as stack:
        stack.callback(query.stop)
        for batch_id in range(6):
            make_ongoing_invoice_batch(spark, batch_id).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
            query.processAllAvailable()
            updates.append(
                sum(op.numRowsUpdated for op in query.lastProgress.stateOperators)
            )
    assert updates == [2] * 6
    assert Store(spark, f"{tmp_path}/out").read("invoices").collect() == [
        ("S", 66, 61, -61, 0)
    ]


def test_incremental_card_posting_reads_no_stored_tables(spark, tmp_path):
    with patch.object(Store, "read", side_effect=AssertionError):
        for batch_id in range(3):
            post_increment(
                make_ongoing_invoice_batch(spark, batch_id), Store(spark, str(tmp_path))
            )
    payable_df = read_journal(Store(spark, str(tmp_path))).filter("leg = 'payable'")
    assert [posting.amount for posting in payable_df.collect()] == [-31]


def test_late_lines_update_rolling_periods(halves, awkward_dir, tmp_path):
    inputs = [halves(f"{feed.name}_lines")[::-1] for feed in FEEDS]
    store = run_with_restarts(rolling_spend, inputs, str(tmp_path))
    assert_matches_sql(
        store.read("periods"), streams_sql.STREAM_ROLLING_SPEND, awkward_dir
    )


def test_version_register_ignores_late_duplicates(halves, awkward_dir, tmp_path):
    lower_df, upper_df = halves("statement_uploads", "file_id")
    store = run_with_restarts(
        monitors.register_versions,
        [[upper_df, lower_df.union(upper_df)]],
        str(tmp_path),
    )
    assert_matches_sql(
        store.read("register"), streams_sql.STREAM_UPLOAD_VERSIONS, awkward_dir
    )


def test_stores_state_on_disk_and_leaves_session_config_unchanged(halves, tmp_path):
    uploads_df = halves("statement_uploads", "file_id")[0]
    job = partial(monitors.register_versions, folder=str(tmp_path))
    backfill(job, [[uploads_df]], f"{tmp_path}/deliveries")
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert uploads_df.sparkSession.conf.get(provider_key, None) is None


def test_alerts_are_emitted_once_regardless_of_arrival_order(
    halves, awkward_dir, tmp_path
):
    inputs = [halves("hotel_invoice_lines"), halves("hotel_expense_lines")[::-1]]
    store = run_with_restarts(monitors.alert_double_billing, inputs, str(tmp_path))
    assert_matches_sql(
        store.read("alerts"), streams_sql.STREAM_DOUBLE_BILLING, awkward_dir
    )


def test_every_line_is_either_late_or_on_time(halves, awkward_dir, tmp_path):
    job = partial(journals.divert_late_stream, feed=CARD)
    store = run_with_restarts(job, [halves("card_lines")], str(tmp_path))
    late_df = store.read("late")
    assert_matches_sql(
        late_df,
        filter_sql_by_feed("card", streams_sql.STREAM_CLOSED_PERIOD_LINES),
        awkward_dir,
    )
    line_ids_df = late_df.union(store.read("on_time")).select("line_id")
    assert_matches_sql(line_ids_df, "SELECT line_id FROM card_lines", awkward_dir)


def test_activity_code_survives_restarts_and_line_order_is_enforced(spark, tmp_path):
    def make_line(line_id: int, line_type: str | None = None):
        return making.lines(spark, CARD, {"line_id": line_id, "line_type": line_type})

    folder = str(tmp_path)
    batches = [make_line(1, "DO"), make_line(3, "HO"), make_line(4), make_line(2)]
    with pytest.raises(StreamingQueryException, match="Line 2 arrived after line 4"):
        run_with_restarts(journals.post_card_detail_stream, [batches], folder)
    details_df = Store(spark, folder).read("details").select("line_id", "activity_code")
    assert sorted(details_df.collect()) == [(1, 101), (3, None), (4, 101)]


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "payables")
    input_dir.mkdir()
    stream_df = spark.readStream.schema(making.lines(spark, CARD).schema).parquet(
        str(input_dir)
    )
    query = start_stream(spark, journals.total_card_stream(stream_df, output_dir))
    try:
        for item_no in (1, 2):
            item = {"line_id": item_no, "invoice_no": "A", "item_no": str(item_no)}
            lines_df = making.lines(spark, CARD, {**item, "gross_amount": "5"})
            lines_df.write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert (
                Store(spark, output_dir).read("invoices").first().payable
                == -5 * item_no
            )
    finally:
        query.stop()
