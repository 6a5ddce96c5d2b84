"""Jobs that backfill a streaming job from the stored tables and return its output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripledger.feeds import CARD, FEEDS, HOTEL_FEEDS, Feed
from tripledger.operators.columns import select_columns
from tripledger.operators.rows import split_by_id_range, union_by_name
from tripledger.runtime import new_run_dir, run_concurrently
from tripledger.sinks.store import Store
from tripledger.sources.tables import read_archive, read_lines, read_uploads
from tripledger.streaming import journals, monitors
from tripledger.streaming.backfill import backfill


def _read_micro_batches(
    spark: SparkSession, data_dir: str, feed: Feed, cells: Sequence[str]
) -> list[DataFrame]:
    return split_by_id_range(
        select_columns(read_lines(spark, data_dir, feed), ["line_id"], cells)
    )


def stream_file_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the statement files as a stream, and return the daily ingestion metrics."""
    output = output or new_run_dir(spark, "stream_file_intake")
    batches = split_by_id_range(read_archive(spark, data_dir), "file_id")
    backfill(
        partial(monitors.take_in_files, folder=output),
        [batches],
        f"{output}/deliveries",
    )
    return Store(spark, output).read("daily")


def stream_upload_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the upload log, and return the register of each statement's current version."""
    output = output or new_run_dir(spark, "stream_upload_versions")
    batches = split_by_id_range(read_uploads(spark, data_dir), "file_id")
    backfill(
        partial(monitors.register_versions, folder=output),
        [batches],
        f"{output}/deliveries",
    )
    return Store(spark, output).read("register")


def stream_hotel_journals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Post both hotel feeds from streams, and return the stored journals."""
    output = output or new_run_dir(spark, "stream_hotel_journals")

    def backfill_journal(feed: Feed) -> DataFrame:
        feed_dir = f"{output}/{feed.name}"
        batches = _read_micro_batches(spark, data_dir, feed, list(feed.headers))
        job = partial(journals.post_hotel_stream, feed=feed, folder=feed_dir)
        backfill(job, [batches], f"{feed_dir}/deliveries")
        return journals.read_streamed_journal(Store(spark, feed_dir))

    return union_by_name(
        run_concurrently(
            spark, *[partial(backfill_journal, feed) for feed in HOTEL_FEEDS]
        )
    )


def stream_card_payables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate streamed card lines by invoice, and return the payable and VAT totals."""
    output = output or new_run_dir(spark, "stream_card_payables")
    batches = _read_micro_batches(
        spark, data_dir, CARD, ["invoice_no", "item_no", "gross_amount", "tax_sc"]
    )
    backfill(
        partial(journals.total_card_stream, folder=output),
        [batches],
        f"{output}/deliveries",
    )
    return Store(spark, output).read("invoices")


def stream_card_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign accounting codes to streamed card lines, and return the stored detail postings."""
    output = output or new_run_dir(spark, "stream_card_details")
    job = partial(journals.post_card_detail_stream, folder=output)
    backfill(
        job,
        [_read_micro_batches(spark, data_dir, CARD, CARD.required)],
        f"{output}/deliveries",
    )
    return Store(spark, output).read("details")


def stream_rolling_spend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all three feeds, and return spend per cost centre over sliding four-week windows.

    A new window starts every Monday.
    """
    output = output or new_run_dir(spark, "stream_rolling_spend")

    def read_feed_batches(feed: Feed) -> list[DataFrame]:
        columns = ["cost_centre", feed.date_column, *feed.amounts["net"]]
        return _read_micro_batches(spark, data_dir, feed, columns)

    backfill(
        lambda *streams: monitors.track_rolling_spend(
            dict(zip(FEEDS, streams)), output
        ),
        run_concurrently(spark, *[partial(read_feed_batches, feed) for feed in FEEDS]),
        f"{output}/deliveries",
    )
    return Store(spark, output).read("periods")


def stream_closed_period_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all three feeds, and return the lines that arrived after their period had closed."""
    output = output or new_run_dir(spark, "stream_closed_period_lines")

    def backfill_late_lines(feed: Feed) -> DataFrame:
        feed_dir = f"{output}/{feed.name}"
        batches = _read_micro_batches(
            spark, data_dir, feed, [feed.date_column, *feed.amounts["net"]]
        )
        job = partial(journals.divert_late_stream, feed=feed, folder=feed_dir)
        backfill(job, [batches], f"{feed_dir}/deliveries")
        return Store(spark, feed_dir).read("late")

    return union_by_name(
        run_concurrently(spark, *[partial(backfill_late_lines, feed) for feed in FEEDS])
    )


def stream_double_billing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both hotel feeds, and return an alert for each charge that appears in both."""
    output = output or new_run_dir(spark, "stream_double_billing")

    def read_feed_batches(feed: Feed) -> list[DataFrame]:
        columns = ["traveller_name", "travel_date", *feed.amounts["gross"]]
        return _read_micro_batches(spark, data_dir, feed, columns)

    backfill(
        partial(monitors.alert_double_billing, folder=output),
        run_concurrently(
            spark, *[partial(read_feed_batches, feed) for feed in HOTEL_FEEDS]
        ),
        f"{output}/deliveries",
    )
    return Store(spark, output).read("alerts")
