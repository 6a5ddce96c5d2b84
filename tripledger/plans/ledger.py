"""Jobs that publish, export and maintain the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripledger.feeds import CARD, FEEDS_BY_NAME, HOTEL_FEEDS, Feed
from tripledger.journals.combined import build_feed_journal, ledger, with_posting_date
from tripledger.journals.postings import ENTRY_KINDS, TAX, filter_entries
from tripledger.ledger import (
    allocation,
    exports,
    history,
    incremental,
    merging,
    publishing,
    release,
    versions,
)
from tripledger.operators.rows import split_by_id_range
from tripledger.runtime import checkpoint_reliably, new_run_dir
from tripledger.sinks.store import Store
from tripledger.sources.tables import (
    union_per_feed,
    read_feeds,
    read_lines,
    read_uploads,
)


def ledger_table_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Publish all journals as one table partitioned by feed and month; return its control totals.

    If ``feed`` is given, republish only its ``month`` partition, or its undated postings when
    ``month`` is None.
    """
    store = Store(spark, output or new_run_dir(spark, "ledger_table_publish"))
    postings = ledger(read_feeds(spark, data_dir))
    if feed is None:
        published = publishing.publish_ledger(postings, store)
    else:
        published = publishing.republish_month(
            postings, store, FEEDS_BY_NAME[feed], month
        )
    return publishing.compute_control_totals(published)


def journal_workbook_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the journals as XLSX workbooks per feed and month; return the manifest."""
    output = output or new_run_dir(spark, "journal_workbook_export")
    postings = checkpoint_reliably(ledger(read_feeds(spark, data_dir)))
    return exports.write_monthly_workbooks(postings, output)


def journal_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each journal as CSV files with headers, and return the rows read back from them."""
    output = output or new_run_dir(spark, "journal_csv_export")

    def export_feed(feed: Feed, lines: DataFrame) -> DataFrame:
        journal = build_feed_journal(feed, lines)
        feed_dir = f"{output}/{feed.name}"
        return with_posting_date(
            feed, exports.write_journal_csv(journal, feed, feed_dir)
        )

    return union_per_feed(read_feeds(spark, data_dir), export_feed)


def journal_entries_by_kind(
    spark: SparkSession, data_dir: str, output: str | None = None, kind: str = TAX
) -> DataFrame:
    """Write the payable, tax and detail extracts of all journals; return the one for ``kind``."""
    if kind not in ENTRY_KINDS:
        raise ValueError(f"The kinds of entry are {', '.join(ENTRY_KINDS)}.")
    output = output or new_run_dir(spark, "journal_entries_by_kind")
    extracts = exports.write_extracts(
        ledger(read_feeds(spark, data_dir)), f"{output}/extracts"
    )
    return filter_entries(extracts, kind).drop("kind")


def card_journal_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Update the stored card journal incrementally, one batch of lines at a time."""
    output = output or new_run_dir(spark, "card_journal_incremental")
    for batch in split_by_id_range(read_lines(spark, data_dir, CARD), count=increments):
        incremental.post_increment(batch, Store(spark, output))
    return incremental.read_journal(Store(spark, output))


def ledger_merge_resent_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the ledger from first statement versions if absent, then merge in the latest."""
    store = Store(spark, output or new_run_dir(spark, "ledger_merge_resent_files"))
    tables = read_feeds(spark, data_dir)
    resent_files = versions.find_resent_files(read_uploads(spark, data_dir))
    if "ledger" not in store:
        merging.merge_ledger_files(tables, resent_files.filter("NOT earliest"), store)
    return merging.merge_ledger_files(tables, resent_files.filter("NOT latest"), store)


def ledger_release_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Post deduplicated current lines, release complete, balanced invoices, and hold the rest."""
    store = Store(spark, output or new_run_dir(spark, "ledger_release_run"))
    return release.release_ledger(
        read_feeds(spark, data_dir), read_uploads(spark, data_dir), store
    )


def ledger_correction_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings that adjust a closed ledger from first to latest statement versions."""
    return versions.build_correction_postings(
        read_feeds(spark, data_dir), read_uploads(spark, data_dir)
    )


def unassigned_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate unassigned costs pro rata across their invoice's cost centres, exact to the cent."""
    return allocation.allocate_unassigned(read_feeds(spark, data_dir))


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level diff between consecutive versions of each supplier statement."""
    return versions.find_changed_lines(
        read_feeds(spark, data_dir), read_uploads(spark, data_dir)
    )


def traveller_cost_centre_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each hotel feed in turn into the SCD Type 2 history of travellers' cost centres."""
    store = Store(spark, output or new_run_dir(spark, "traveller_cost_centre_history"))
    for feed, lines in read_feeds(spark, data_dir, HOTEL_FEEDS).items():
        history.merge_history({feed: lines}, store)
    return store.read("history")
