"""Incremental, exactly-once ingestion of uploaded files into a landing table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD, HOTEL_FEEDS, Feed
from tripledger.headers import CARD_NUMERIC_COLUMNS
from tripledger.intake.checks import unreadable_files
from tripledger.operators.columns import parse_comma_amounts
from tripledger.operators.rows import union_by_name
from tripledger.runtime import cached, run_concurrently
from tripledger.sinks.store import Store
from tripledger.sources.inbox import REPEATED_ID, STRAY_FILE, read_inbox
from tripledger.sources.records import extract_feed_lines, parse_files


def card_records(parsed: DataFrame) -> DataFrame:
    """Extract card records into named columns, parsing amounts and rates as numbers."""
    return parse_comma_amounts(extract_feed_lines(parsed, CARD), CARD_NUMERIC_COLUMNS)


def hotel_records(parsed: DataFrame) -> DataFrame:
    """Extract the records of both hotel feeds into string columns with English names."""
    return union_by_name(
        extract_feed_lines(parsed, feed, keep=("batch_id", "feed"))
        for feed in HOTEL_FEEDS
    )


def land_card_files(inbox: str, store: Store) -> DataFrame:
    """Ingest new card files from the inbox; see `ingest_new_files`."""
    return ingest_new_files(inbox, store, [CARD], card_records)


def land_hotel_files(inbox: str, store: Store) -> DataFrame:
    """Ingest new hotel files from the inbox; see `ingest_new_files`."""
    return ingest_new_files(inbox, store, HOTEL_FEEDS, hotel_records)


def ingest_new_files(
    inbox: str,
    store: Store,
    feeds: Sequence[Feed],
    extract_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append the records of unprocessed files to the ``records`` table and return the full table.

    Unreadable files go to ``quarantine``. Both tables are committed atomically with the ``seen``
    table of processed files, so an interrupted run neither loses nor duplicates a file. Unrecognized
    files and files with duplicate ids are skipped and listed in ``misplaced`` until fixed.
    """
    processed_files = store.read("seen") if "seen" in store else None
    files = read_inbox(
        store.spark, inbox, [feed.name for feed in feeds], skip=processed_files
    )
    is_misplaced = F.col("status").isin(STRAY_FILE, REPEATED_ID)
    with cached(parse_files(files)) as parsed:
        accepted_files = parsed.filter(~is_misplaced)
        run_concurrently(
            store.spark,
            lambda: store.append("records", extract_records(accepted_files)),
            lambda: store.append("quarantine", unreadable_files(accepted_files)),
            lambda: store.append(
                "seen", accepted_files.select("feed", "batch_id", "file_id")
            ),
            lambda: store.replace(
                "misplaced", unreadable_files(parsed.filter(is_misplaced))
            ),
        )
    store.commit()
    return store.read("records")
