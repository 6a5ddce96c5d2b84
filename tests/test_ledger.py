"""Tests for ledger publishing, exports and updates, including failure recovery and idempotency."""

from __future__ import annotations

import csv
from collections import defaultdict
from datetime import date

import pytest

from tests import making
from tests.by_hand import read_workbook
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
)
from tests.stopping import Stop, stop_after_commit, stop_before_commit
from tripledger.feeds import CARD, FEEDS_BY_NAME, HOTEL_EXPENSE, HOTEL_INVOICE
from tripledger.journals.combined import build_feed_journal, ledger
from tripledger.journals.postings import journal_labels
from tripledger.ledger import exports, history, incremental, merging, publishing
from tripledger.operators.rows import split_by_id_range
from tripledger.plans import journals_sql
from tripledger.plans import ledger as jobs
from tripledger.sinks.store import Store
from tripledger.sources.tables import read_lines

ORDERED_ENTRIES_SQL = f"""WITH {journals_sql.LEDGER}
SELECT feed, date_trunc('month', posting_date)::DATE, {journals_sql.JOURNAL_COLUMNS}
FROM ledger JOIN (SELECT feed, leg, line_id, entry_no FROM ({journals_sql.JOURNAL_IN_ORDER}))
USING (feed, leg, line_id) ORDER BY entry_no"""


def make_hotel_ledger(spark, *charges: tuple[str | None, str]):
    rows = [{"invoice_date": day, "net_bc": net} for day, net in charges]
    return ledger({HOTEL_INVOICE: making.lines(spark, HOTEL_INVOICE, *rows)})


def test_republish_atomically_overwrites_only_target_month(spark, tmp_path):
    store_dir = str(tmp_path)
    january = date(2025, 1, 1)
    initial_df = make_hotel_ledger(
        spark, ("5.1.2025", "1"), ("5.2.2025", "2"), (None, "3")
    )
    corrected_df = make_hotel_ledger(spark, ("5.1.2025", "10"), ("5.2.2025", "20"))

    def read_amounts() -> list:
        return sorted(
            row.amount for row in Store(spark, store_dir).read("ledger").collect()
        )

    for _ in range(2):
        publishing.publish_ledger(initial_df, Store(spark, store_dir))
    with stop_before_commit(), pytest.raises(Stop):
        publishing.republish_month(
            corrected_df, Store(spark, store_dir), HOTEL_INVOICE, january
        )
    assert read_amounts() == [1, 2, 3]
    for _ in range(2):
        publishing.republish_month(
            corrected_df, Store(spark, store_dir), HOTEL_INVOICE, january
        )
    assert read_amounts() == [2, 3, 10]
    publishing.republish_month(
        corrected_df, Store(spark, store_dir), HOTEL_INVOICE, None
    )
    assert read_amounts() == [2, 10]


def test_monthly_workbooks_contain_ledger_in_journal_order(spark, data_dir, tmp_path):
    expected = defaultdict(list)
    for feed, month, *entry in run_duckdb_query(ORDERED_ENTRIES_SQL, data_dir):
        expected[feed, month].append(tuple(entry))
    manifest = jobs.journal_workbook_export(spark, data_dir, str(tmp_path)).collect()

    assert_same_rows(
        [workbook[:3] for workbook in manifest], [(*key, 1) for key in expected]
    )
    for workbook in manifest:
        feed, entries = (
            FEEDS_BY_NAME[workbook.feed],
            expected[workbook.feed, workbook.month],
        )
        labels = tuple(journal_labels(feed).values())
        assert read_workbook(workbook.path) == (feed.sheet, [labels, *entries])
        total = sum(entry[7] or 0 for entry in entries)
        assert workbook[3:8] == (
            feed.sheet,
            len(entries),
            total,
            entries[0][8],
            entries[-1][8],
        )


def test_csv_files_sorted_by_name_preserve_journal_order(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    journal_df = build_feed_journal(
        HOTEL_EXPENSE, read_lines(session, awkward_dir, HOTEL_EXPENSE)
    )
    exports.write_journal_csv(journal_df, HOTEL_EXPENSE, str(tmp_path / "out"))

    files = sorted((tmp_path / "out").glob("*.csv"))
    descriptions = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as stream:
            labels, *entries = csv.reader(stream, delimiter=";")
        assert labels == list(journal_labels(HOTEL_EXPENSE).values())
        descriptions += [entry[8] for entry in entries]
    assert len(files) > 1
    expected = run_duckdb_query(ORDERED_ENTRIES_SQL, awkward_dir)
    assert descriptions == [row[10] for row in expected if row[0] == HOTEL_EXPENSE.name]


def test_incremental_load_recovers_from_failures_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    store_dir = str(tmp_path)
    first_batch_df, second_batch_df = split_by_id_range(
        read_lines(spark, awkward_dir, CARD), count=2
    )
    incremental.post_increment(first_batch_df, Store(spark, store_dir))
    with stop_before_commit(), pytest.raises(Stop):
        incremental.post_increment(second_batch_df, Store(spark, store_dir))
    previous_rows = collect_rows(incremental.read_journal(Store(spark, store_dir)))
    with stop_after_commit(), pytest.raises(Stop):
        incremental.post_increment(second_batch_df, Store(spark, store_dir))
    assert_same_rows(incremental.read_journal(Store(spark, store_dir)), previous_rows)
    for batch_df in (second_batch_df, second_batch_df):
        incremental.post_increment(batch_df, Store(spark, store_dir))
    stored_df = incremental.read_journal(Store(spark, store_dir))
    assert_matches_sql(stored_df, journals_sql.CARD_JOURNAL, awkward_dir)


def test_incremental_load_rejects_out_of_order_lines(spark, tmp_path):
    lines_df = making.lines(spark, CARD, *[{"invoice_no": "A"}] * 4)
    incremental.post_increment(
        lines_df.filter("line_id IN (1, 3)"), Store(spark, str(tmp_path))
    )
    with pytest.raises(ValueError, match="Line 2 arrived after line 3"):
        incremental.post_increment(lines_df, Store(spark, str(tmp_path)))


def test_merge_recodes_later_files_and_writes_only_changed_rows(spark, tmp_path):
    lines_df = making.lines(
        spark,
        CARD,
        {"file_id": 1, "invoice_no": "A", "line_type": "DO"},
        {"file_id": 2, "invoice_no": "B", "line_type": "FL"},
        {"file_id": 3, "invoice_no": "C", "line_type": "SO"},
        {"file_id": 4, "invoice_no": "D", "line_type": "FL"},
    )

    def run_merge(excluded_file_id: int):
        excluded_df = making.make_df(spark, feed=["card"], file_id=[excluded_file_id])
        return merging.merge_ledger_files(
            {CARD: lines_df}, excluded_df, Store(spark, str(tmp_path))
        )

    previous_rows = collect_rows(run_merge(excluded_file_id=4))
    with stop_before_commit(), pytest.raises(Stop):
        run_merge(excluded_file_id=2)
    assert_same_rows(Store(spark, str(tmp_path)).read("ledger"), previous_rows)

    run_merge(excluded_file_id=2)
    merged_df = run_merge(excluded_file_id=2)
    assert_same_rows(merged_df, ledger({CARD: lines_df.filter("file_id <> 2")}))
    num_deleted, num_inserted, num_recoded = 3, 3, 1
    num_written = spark.read.parquet(*merged_df.inputFiles()).count()
    assert num_written == len(previous_rows) + num_deleted + num_inserted + num_recoded


def test_release_accounts_for_every_line_and_replaces_previous_release(
    spark, empty_dir, awkward_dir, tmp_path
):
    invoices_df = jobs.ledger_release_run(spark, awkward_dir, str(tmp_path))
    store, key_cols = Store(spark, str(tmp_path)), ["feed", "invoice_key"]
    released_df = store.read("released").selectExpr("*", "'released' AS status")
    assert_same_rows(
        released_df.union(store.read("held")).groupBy(*key_cols, "status").count(),
        invoices_df.filter("entries > 0").select(*key_cols, "status", "entries"),
    )
    assert (
        released_df.count()
        and store.read("held").filter("status = 'released'").isEmpty()
    )
    excluded_by_reason = (
        store.read("left_out")
        .groupBy(*key_cols)
        .pivot("reason", ["superseded", "repeated"])
    )
    counts_df = invoices_df.select(*key_cols, "superseded_lines", "dropped_repeats")
    assert_same_rows(
        excluded_by_reason.count().fillna(0),
        counts_df.filter(counts_df[2] + counts_df[3] > 0),
    )

    jobs.ledger_release_run(spark, empty_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert all(store.read(name).isEmpty() for name in ("released", "held", "left_out"))


def test_late_arriving_line_splits_existing_validity_period(spark, tmp_path):
    def merge_stays(*stays: tuple[int, str, str]):
        rows = [
            {
                "line_id": line_id,
                "personal_id": "7",
                "travel_date": day,
                "cost_centre": cost_centre,
            }
            for line_id, day, cost_centre in stays
        ]
        lines_df = making.lines(spark, HOTEL_INVOICE, *rows)
        merged_df = history.merge_history(
            {HOTEL_INVOICE: lines_df}, Store(spark, str(tmp_path))
        )
        return sorted(
            merged_df.selectExpr(
                "day(valid_from)", "cost_centre", "days_seen"
            ).collect()
        )

    assert merge_stays((1, "1.3.2025", "A"), (2, "9.3.2025", "A")) == [(1, "A", 2)]
    assert merge_stays((3, "5.3.2025", "B")) == [(1, "A", 1), (5, "B", 1), (9, "A", 1)]
    assert merge_stays((4, "5.3.2025", "A"), (0, "9.3.2025", "C")) == [(1, "A", 3)]
