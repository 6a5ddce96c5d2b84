"""Jobs that process the archive of uploaded files.

Jobs that read from an inbox first restore the archived files to a new inbox. Replays therefore use
the same code path as fresh uploads and are isolated from the files of earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.feeds import (
    CARD,
    FEEDS,
    HOTEL_EXPENSE,
    HOTEL_FEEDS,
    HOTEL_INVOICE,
    Feed,
)
from tripledger.intake import (
    batches,
    checks,
    cleaning,
    landing,
    outbox,
    salvage,
    stacking,
)
from tripledger.operators.ordering import by_id
from tripledger.operators.rows import dedup_first, split_by_id_range
from tripledger.runtime import (
    cached,
    checkpoint_reliably,
    new_run_dir,
    run_concurrently,
)
from tripledger.sinks.store import Store
from tripledger.sinks.tables import write_table
from tripledger.sources.inbox import write_to_inbox, read_inbox
from tripledger.sources.records import explode_records, parse_files
from tripledger.sources.tables import read_archive


def _read_archived_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    return read_archive(spark, data_dir).filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )


def _restore_to_inbox(files: DataFrame) -> str:
    return write_to_inbox(files, new_run_dir(files.sparkSession, "inbox"))


def _files_to_journal(
    feed: Feed, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output = output or new_run_dir(spark, f"{feed.name}_files_to_journal")
    inbox = _restore_to_inbox(_read_archived_files(spark, data_dir, [feed]))
    batches.run_batches(spark, inbox, output, feed.name, replace=True)
    return batches.get_feed_store(spark, output, feed).read("journal")


def card_files_to_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the journal, workbook and entry counts for each batch of card files."""
    return _files_to_journal(CARD, spark, data_dir, output)


def hotel_invoice_files_to_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the journal, workbook and entry counts for each batch of hotel invoice files."""
    return _files_to_journal(HOTEL_INVOICE, spark, data_dir, output)


def hotel_expense_files_to_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the journal, workbook and entry counts for each batch of hotel expense files."""
    return _files_to_journal(HOTEL_EXPENSE, spark, data_dir, output)


def batch_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every batch through its feed's job, and report its outcome and entry counts."""
    output = output or new_run_dir(spark, "batch_run_report")
    inbox = _restore_to_inbox(read_archive(spark, data_dir))
    return batches.run_batches(spark, inbox, output).drop("reason")


def batch_workbook_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run: date = date(2025, 7, 1),
) -> DataFrame:
    """Incrementally publish one workbook per batch and report which workbooks changed.

    The first run processes each batch's first file if it was received before ``first_run``.
    The second run processes all files.
    """
    output = output or new_run_dir(spark, "batch_workbook_outbox")
    archive_df = read_archive(spark, data_dir)
    first_files_df = dedup_first(
        archive_df.drop("file_bytes"), ["batch_id", "feed"], by_id("file_id")
    )
    initial_load_df = first_files_df.filter(F.to_date("received_at") < first_run)
    outbox.publish_outbox(
        spark,
        _restore_to_inbox(archive_df.join(initial_load_df, "file_id", "left_semi")),
        output,
    )
    return outbox.publish_outbox(spark, _restore_to_inbox(archive_df), output)


def statement_batch_stack(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Union each batch's files by column name, keeping all columns, and write ``damaged_files``.

    A corrupt file fails its batch or, with ``strict``, the whole load.
    """
    store = Store(spark, output or new_run_dir(spark, "statement_batch_stack"))
    inbox = _restore_to_inbox(_read_archived_files(spark, data_dir, FEEDS))
    with cached(parse_files(read_inbox(spark, inbox)).drop("file_bytes")) as parsed_df:
        if strict:
            checks.require_readable(parsed_df)
        unioned_df, _ = run_concurrently(
            spark,
            lambda: store.replace("stacked", stacking.union_batch_files(parsed_df)),
            lambda: store.replace("damaged_files", checks.unreadable_files(parsed_df)),
        )
    store.commit()
    return unioned_df


def statement_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each file into numbered records and write parse failures to ``unreadable_files``."""
    output = output or new_run_dir(spark, "statement_records")
    inbox = _restore_to_inbox(read_archive(spark, data_dir))
    parsed_df = checkpoint_reliably(
        parse_files(read_inbox(spark, inbox)).drop("file_bytes")
    )
    write_table(checks.unreadable_files(parsed_df), f"{output}/unreadable_files")
    return explode_records(parsed_df)


def statement_file_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check files for corruption, missing headers and duplicates; ``quarantine`` corrupt ones."""
    output = output or new_run_dir(spark, "statement_file_check")
    with cached(parse_files(read_archive(spark, data_dir))) as parsed_df:
        file_summary_df, _ = run_concurrently(
            spark,
            lambda: checkpoint_reliably(checks.describe_files(parsed_df)),
            lambda: write_table(
                checks.unreadable_files(parsed_df), f"{output}/quarantine"
            ),
        )
    return checks.flag_duplicate_files(file_summary_df)


def statement_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each supplier's header rows with its usual layout."""
    return checks.compare_file_layouts(parse_files(read_archive(spark, data_dir)))


def _ingest_in_runs(
    files: DataFrame,
    ingest_fn: Callable[[str, Store], DataFrame],
    output: str,
    runs: int,
) -> DataFrame:
    inbox_dir = new_run_dir(files.sparkSession, "inbox")
    for run_files_df in split_by_id_range(files, "file_id", runs):
        inbox = write_to_inbox(run_files_df, inbox_dir)
        ingested_df = ingest_fn(inbox, Store(files.sparkSession, f"{output}/landing"))
    return ingested_df


def card_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally ingest all card files into one typed table, loading each exactly once."""
    output = output or new_run_dir(spark, "card_files_load")
    return _ingest_in_runs(
        _read_archived_files(spark, data_dir, [CARD]),
        landing.land_card_files,
        output,
        runs,
    )


def hotel_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally ingest both hotel feeds into one table, loading each file exactly once."""
    output = output or new_run_dir(spark, "hotel_files_load")
    files = _read_archived_files(spark, data_dir, HOTEL_FEEDS)
    return _ingest_in_runs(files, landing.land_hotel_files, output, runs)


def clean_statement_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each hotel statement with English headers and without its empty columns."""
    output = output or new_run_dir(spark, "clean_statement_export")
    inbox = _restore_to_inbox(_read_archived_files(spark, data_dir, HOTEL_FEEDS))
    with cached(parse_files(read_inbox(spark, inbox)).drop("file_bytes")) as parsed_df:
        cleaned_df, _ = run_concurrently(
            spark,
            lambda: write_table(
                cleaning.clean_statements(parsed_df), f"{output}/cleaned"
            ),
            lambda: write_table(
                cleaning.name_collisions(parsed_df), f"{output}/name_collisions"
            ),
        )
    cleaning.write_clean_workbooks(cleaned_df, f"{output}/workbooks")
    return cleaned_df


def broken_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from files with malformed quoting, extra fields or the wrong encoding."""
    return salvage.salvage_records(read_archive(spark, data_dir))
