"""Export journals as workbooks, CSV files and extracts for users and downstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import Feed, case_by_feed
from tripledger.functions.aggregates import amount_or_zero, total
from tripledger.functions.text import sql_string_array
from tripledger.journals.postings import (
    JOURNAL_COLUMNS,
    entry_kind,
    journal_labels,
    select_labelled_columns,
    order_journal,
    with_sort_key,
)
from tripledger.operators.ordering import LINE_ORDER, RowOrder
from tripledger.runtime import checkpoint_reliably
from tripledger.sinks.tables import write_table
from tripledger.sinks.workbooks import MAX_SHEET_ENTRIES, SheetSpec, write_workbooks


def _control_aggregates(sort_key: list[str]) -> dict[str, Column]:
    position = F.struct(*sort_key)
    return {
        "total": total("amount"),
        "first_description": F.min_by("description", position),
        "last_description": F.max_by("description", position),
    }


def write_journal_workbooks(
    journal: DataFrame,
    feed: Feed,
    folder: str,
    order: RowOrder = LINE_ORDER,
    batch_ids: DataFrame | None = None,
) -> DataFrame:
    """Write a stored journal under the feed's configured workbook name; return the manifest.

    If ``batch_ids`` is given, each batch gets a workbook in its own subfolder, even if it has no
    entries, and the workbooks of other batches are preserved.
    """
    labels = journal_labels(feed, journal)
    keyed, sort_key = with_sort_key(journal, order)
    file_stem = F.concat_ws("/", *order.within, F.lit(feed.workbook))
    manifest = write_workbooks(
        keyed,
        folder,
        SheetSpec(
            F.lit(feed.sheet), F.lit(list(labels.values())), list(labels), file_stem
        ),
        shard_by=order.within,
        order_by=sort_key,
        shards=batch_ids,
        figures={"total": total("amount")},
        keep_others=batch_ids is not None,
    )
    return manifest.withColumn("total", amount_or_zero("total")).selectExpr(
        f"'{feed.name}' AS feed", "*"
    )


def write_monthly_workbooks(
    postings: DataFrame, folder: str, max_entries: int = MAX_SHEET_ENTRIES
) -> DataFrame:
    """Write a stored ledger as workbooks per feed and month; return the manifest."""
    keyed, sort_key = with_sort_key(
        postings.withColumn("month", F.trunc("posting_date", "month"))
    )
    sheet = SheetSpec(
        name=case_by_feed(lambda feed: f"'{feed.sheet}'"),
        labels=case_by_feed(
            lambda feed: sql_string_array(journal_labels(feed).values())
        ),
        columns=list(JOURNAL_COLUMNS),
    )
    return write_workbooks(
        keyed,
        folder,
        sheet,
        shard_by=["feed", "month"],
        order_by=sort_key,
        figures=_control_aggregates(sort_key),
        max_entries=max_entries,
    )


def write_journal_csv(
    journal: DataFrame, feed: Feed, folder: str, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Write a journal as labelled CSV files that preserve journal order when read by file name.

    Returns the rows read back from the files, with the journal's column names restored.
    """
    # Checkpoint because a range-partitioned sort reads its input twice, first to sample it.
    ordered = order_journal(checkpoint_reliably(journal), order)
    written = write_table(select_labelled_columns(ordered, feed), folder, "csv")
    return written.withColumnsRenamed(
        {label: name for name, label in journal_labels(feed).items()}
    )


def write_extracts(postings: DataFrame, folder: str) -> DataFrame:
    """Write entries partitioned by ``kind`` (payable, tax or detail); return them with that column."""
    return write_table(
        postings.withColumn("kind", entry_kind()), folder, partition_by=["kind"]
    )
