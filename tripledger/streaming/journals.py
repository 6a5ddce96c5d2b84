"""Streaming jobs that post lines on arrival. Each returns a writer for the store in ``folder``.

Late lines are never dropped, so there are no watermarks and state does not expire. Start the
writers with `start_stream`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripledger.feeds import CARD, Feed
from tripledger.functions.aggregates import total
from tripledger.journals.activity import last_travel_mode
from tripledger.journals.card import card_detail, payable_amount
from tripledger.journals.combined import ledger
from tripledger.journals.postings import DETAIL, union_legs
from tripledger.operators.ordering import LINE_ORDER, MAX, with_preceding_aggregates
from tripledger.operators.rows import union_by_name
from tripledger.runtime import cached, run_concurrently
from tripledger.sinks.store import Store
from tripledger.sources.tables import typed_lines
from tripledger.streaming.items import NUM_BUCKETS, compute_item_deltas
from tripledger.streaming.portions import build_store_writer, build_upsert_writer


def post_hotel_stream(lines: DataFrame, feed: Feed, folder: str) -> DataStreamWriter:
    """Append a hotel feed's ``details`` and upsert its payable and tax postings into ``totals``.

    This runs the batch journal logic on a stream, so lines may arrive in any order.
    """

    def write_batch(postings_df: DataFrame, store: Store) -> None:
        totals_df = postings_df.filter(f"leg <> '{DETAIL}'")
        run_concurrently(
            store.spark,
            lambda: store.append("details", postings_df.filter(f"leg = '{DETAIL}'")),
            lambda: store.upsert("totals", totals_df, ["invoice_key", "leg"]),
        )

    return build_store_writer(ledger({feed: lines}), folder, write_batch, "update")


def read_streamed_journal(store: Store) -> DataFrame:
    """Read all postings written by `post_hotel_stream`."""
    return union_legs(store.read("totals"), store.read("details"))


def total_card_stream(
    lines: DataFrame, folder: str, buckets: int = NUM_BUCKETS
) -> DataStreamWriter:
    """Upsert each card invoice's payable and VAT into ``invoices``; lines may arrive in any order.

    Aggregation state is keyed by invoice, and item state is hashed into ``buckets``; see
    `compute_item_deltas`. Allow about one bucket per 10,000 items. The bucket count must not change
    between restarts.
    """
    fields = ("invoice_key", "item_no", "line_id", "gross", "vat")
    typed_df = typed_lines({CARD: lines}, *fields).filter("invoice_key IS NOT NULL")
    invoices_df = (
        union_by_name(
            [
                typed_df.select("invoice_key", "line_id", "vat"),
                compute_item_deltas(typed_df, buckets),
            ]
        )
        .groupBy("invoice_key")
        .agg(
            F.expr("count(line_id) AS lines"),
            F.expr("sum(item_count) AS item_count"),
            payable_amount(total("gross")).alias("payable"),
            total("vat").alias("tax"),
        )
    )
    return build_upsert_writer(invoices_df, folder, "invoices", ["invoice_key"])


def _advance_high_water_mark(
    batch_df: DataFrame, store: Store, state_agg: Column
) -> Row:
    """Validate batch order, advance the ``line_id`` high-water mark and compute ``state_agg``."""
    batch_stats = batch_df.agg(
        F.expr("min(line_id) AS first"),
        F.expr("max(line_id) AS last"),
        state_agg.alias("carried"),
    ).first()
    if batch_stats.first is not None:
        last_line_id = store.notes.get("last_line_id")
        if last_line_id is not None and batch_stats.first <= last_line_id:
            raise ValueError(
                f"Line {batch_stats.first} arrived after line {last_line_id} was posted."
            )
        store.notes["last_line_id"] = batch_stats.last
    return batch_stats


def post_card_detail_stream(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Append card postings to ``details``; lines must arrive in ascending ``line_id`` ranges.

    The activity carried forward between micro-batches is committed together with the postings.
    """

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        details_df = card_detail(batch_df, carried=store.notes.get("activity")).drop(
            "leg"
        )
        batch_stats, _ = run_concurrently(
            store.spark,
            lambda: _advance_high_water_mark(batch_df, store, last_travel_mode()),
            lambda: store.append("details", details_df),
        )
        if batch_stats.carried is not None:
            store.notes["activity"] = batch_stats.carried

    return build_store_writer(lines, folder, write_batch)


def divert_late_stream(
    lines: DataFrame, feed: Feed, folder: str, open_days: int = 30
) -> DataStreamWriter:
    """Route lines to ``late`` or ``on_time``; they must arrive in ascending ``line_id`` ranges.

    A line is late if a preceding line is dated more than ``open_days`` after it. A watermark only
    advances between micro-batches, so using one would make the result depend on batch boundaries.
    """

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        previous_max_date = F.date_from_unix_date(F.lit(store.notes.get("newest_day")))
        lateness_df = (
            with_preceding_aggregates(batch_df, LINE_ORDER, posting_date=MAX)
            .withColumn(
                "newest_date", F.greatest("posting_date_before", previous_max_date)
            )
            .selectExpr(
                "feed",
                "line_id",
                "posting_date",
                "newest_date",
                "datediff(newest_date, posting_date) AS days_late",
                "net",
            )
        )
        is_late = f"(days_late > {open_days}) IS TRUE"
        max_epoch_day = F.unix_date(
            F.greatest(F.max("posting_date"), previous_max_date)
        )
        with cached(lateness_df):
            batch_stats, *_ = run_concurrently(
                store.spark,
                lambda: _advance_high_water_mark(batch_df, store, max_epoch_day),
                lambda: store.append("late", lateness_df.filter(is_late)),
                lambda: store.append("on_time", lateness_df.filter(f"NOT {is_late}")),
            )
        store.notes["newest_day"] = batch_stats.carried

    typed_df = typed_lines({feed: lines}, "feed", "line_id", "posting_date", "net")
    return build_store_writer(typed_df, folder, write_batch)
