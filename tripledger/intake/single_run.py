"""One-off runs over an explicit list of statement files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.feeds import CARD, Feed
from tripledger.intake.cleaning import CLEAN_SHEET
from tripledger.journals.card import BASIC_CARD, card_journal, card_journal_basic
from tripledger.journals.combined import build_feed_journal
from tripledger.journals.postings import journal_stats
from tripledger.journals.preview import preview
from tripledger.ledger.exports import write_journal_workbooks
from tripledger.runtime import staged
from tripledger.sinks.tables import write_table
from tripledger.sinks.workbooks import SheetSpec, write_workbooks
from tripledger.sources.statements import (
    STATEMENT_ORDER,
    clean_statement,
    load_feed,
    compute_load_stats,
    read_statement,
    statement_columns,
)


@dataclass(frozen=True)
class PostingResult:
    """The outputs of `post_statements`.

    Attributes:
        journal: the postings, as stored.
        workbooks: the manifest of the exported workbooks.
        preview: the first and last journal entries.
        counts: the number of files, columns and lines loaded, and of entries of each kind.
    """

    journal: DataFrame
    workbooks: DataFrame
    preview: DataFrame
    counts: dict[str, int]


def post_statements(
    spark: SparkSession,
    feed: Feed,
    paths: Sequence[str],
    output_dir: str,
    strict: bool = True,
) -> PostingResult:
    """Post the files, in the order given, to ``<output_dir>/journal`` and ``<output_dir>/workbooks``.

    A corrupt file fails the run. With ``strict``, so does an unparseable invoice date or account
    code on a card line. Pass `BASIC_CARD` as the feed to build the basic card journal.
    """
    # Stage the lines so that cells are split once and reused by all legs.
    lines = staged(load_feed(feed, spark, paths))
    if feed is BASIC_CARD:
        postings = card_journal_basic(lines, STATEMENT_ORDER, strict=strict)
    elif feed.name == CARD.name:
        postings = card_journal(lines, feed, STATEMENT_ORDER, strict=strict)
    else:
        postings = build_feed_journal(feed, lines, STATEMENT_ORDER)
    journal = write_table(postings, f"{output_dir}/journal")
    counts = (
        compute_load_stats(lines, paths).first().asDict()
        | journal_stats(journal).first().asDict()
    )
    return PostingResult(
        journal=journal,
        workbooks=write_journal_workbooks(
            journal, feed, f"{output_dir}/workbooks", STATEMENT_ORDER
        ),
        preview=preview(feed, journal, counts["total_entries"], STATEMENT_ORDER),
        counts=counts,
    )


def export_clean_statement(
    spark: SparkSession, path: str, output_dir: str
) -> DataFrame:
    """Export a hotel statement to a workbook, translated to English and without empty columns.

    Returns the workbook manifest.
    """
    cleaned = clean_statement(read_statement(spark, path))
    columns = statement_columns(cleaned)
    sheet = SheetSpec(
        F.lit(CLEAN_SHEET), F.lit(columns), columns, F.lit("Cleaned_Statement")
    )
    return write_workbooks(
        cleaned, output_dir, sheet, shard_by=[], order_by=STATEMENT_ORDER.columns
    )
