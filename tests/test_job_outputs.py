"""Tests for the outputs that line-table jobs write in addition to their returned DataFrame."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.comparing import assert_matches_sql, assert_same_rows, run_duckdb_query
from tripledger.feeds import CARD, FEEDS, HOTEL_INVOICE
from tripledger.journals.postings import journal_labels
from tripledger.plans import audits, journals, journals_sql, ledger
from tripledger.sources.tables import read_lines


def test_basic_journal_is_written_sorted_with_column_labels(
    spark, awkward_dir, tmp_path
):
    journals.card_journal_basic(spark, awkward_dir, str(tmp_path))
    actual = pq.read_table(sorted((tmp_path / "journal").glob("*.parquet")))
    expected_sql = f"""SELECT * EXCLUDE (leg, line_id, invoice_key)
        FROM ({journals_sql.CARD_JOURNAL_BASIC})
        ORDER BY leg = 'detail', leg, if(leg = 'detail', NULL, invoice_key), line_id"""
    assert actual.column_names == list(journal_labels(CARD).values())[:11]
    assert [tuple(row.values()) for row in actual.to_pylist()] == run_duckdb_query(
        expected_sql, awkward_dir
    )


def test_every_entry_is_in_exactly_one_extract(spark, awkward_dir, tmp_path):
    ledger.journal_entries_by_kind(spark, awkward_dir, str(tmp_path))
    for kind, condition in {
        "payable": "leg = 'payable'",
        "tax": "account_code = 1910",
        "detail": "leg = 'detail' AND account_code <> 1910",
    }.items():
        extract_df = spark.read.parquet(f"{tmp_path}/extracts/kind={kind}")
        expected_sql = (
            f"WITH {journals_sql.LEDGER} SELECT * FROM ledger WHERE {condition}"
        )
        assert_matches_sql(extract_df, expected_sql, awkward_dir)


def test_typed_lines_are_partitioned_by_feed(spark, awkward_dir, tmp_path):
    audits.typed_lines(spark, awkward_dir, str(tmp_path))
    partitions = {path.name for path in (tmp_path / "lines").glob("feed=*")}
    assert partitions == {f"feed={feed.name}" for feed in FEEDS}


def test_lines_with_unparseable_cells_are_quarantined_in_full(
    spark, awkward_dir, tmp_path
):
    errors_df = audits.unreadable_cells(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    for feed in FEEDS:
        lines = read_lines(spark, awkward_dir, feed)
        feed_filter = f"feed = '{feed.name}'"
        invalid_df = lines.join(errors_df.filter(feed_filter), "line_id", "left_semi")
        assert_same_rows(
            quarantine_df.filter(feed_filter).select(*lines.columns), invalid_df
        )


def test_pruning_preserves_all_rows_and_non_empty_columns(spark, sample_dir, tmp_path):
    profile_df = audits.empty_column_profile(spark, sample_dir, str(tmp_path))
    empty_columns = profile_df.filter(
        "feed = 'hotel_invoice' AND verdict <> 'keep'"
    ).collect()
    expected = read_lines(spark, sample_dir, HOTEL_INVOICE).drop(
        *[row[1] for row in empty_columns]
    )
    pruned_df = read_lines(spark, str(tmp_path), HOTEL_INVOICE)
    assert empty_columns and pruned_df.columns == expected.columns
    assert_same_rows(pruned_df, expected)
