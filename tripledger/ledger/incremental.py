"""Incrementally update a stored card journal with each batch of lines.

An increment neither rereads earlier lines nor scans their stored output. Its details need only the
activity carried forward. Its items are processed by a stateful stream that tracks the items already
counted and each invoice's unrounded totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger import filesystem
from tripledger.journals.activity import last_travel_mode
from tripledger.journals.card import (
    roll_up_items,
    card_detail,
    aggregate_card_items,
    post_card_invoices,
)
from tripledger.journals.postings import union_legs
from tripledger.operators.rows import union_by_name
from tripledger.runtime import run_concurrently
from tripledger.sinks.store import Store
from tripledger.streaming.portions import build_store_writer, start_stream

_ITEM_KEY = ["invoice_key", "item_no"]
# Counted towards the invoice once per item, in the increment that contains the item's first line.
_ITEM_LEVEL_COLUMNS = ["item_count", "gross", "payable_date", "payable_date_at"]


def post_increment(lines: DataFrame, store: Store) -> None:
    """Post new card lines to ``store``, skipping those already posted.

    Details and totals are committed separately, but `read_journal` exposes an increment only once
    both are committed. If a run is interrupted, the next call completes the increment.

    Raises:
        ValueError: if an unposted line precedes the last posted line.
    """
    item_schema = aggregate_card_items(lines).schema
    _update_totals(store, item_schema)
    if (last_line_id := store.notes.get("last_line_id")) is not None:
        _require_posted(lines.filter(F.col("line_id") <= last_line_id), store)
        lines = lines.filter(F.col("line_id") > last_line_id)

    increment_id = uuid.uuid4().hex
    details = card_detail(lines, carried=store.notes.get("activity"))
    progress = lines.agg(
        F.max("line_id").alias("last_line_id"), last_travel_mode().alias("activity")
    )
    progress_row, *_ = run_concurrently(
        store.spark,
        progress.first,
        lambda: store.append("details", details),
        lambda: aggregate_card_items(lines).write.parquet(
            f"{store.folder}/waiting/{increment_id}"
        ),
    )
    metadata = {
        name: value
        for name, value in progress_row.asDict().items()
        if value is not None
    }
    store.commit(increment=increment_id, **metadata)
    _update_totals(store, item_schema)


def read_journal(store: Store) -> DataFrame:
    """Return the card journal for all fully posted increments."""
    totals_store = _get_totals_store(store)
    is_totalled = F.col("line_id") <= F.lit(totals_store.notes.get("last_line_id"))
    return union_legs(
        totals_store.read("totals"), store.read("details").filter(is_totalled)
    )


def _get_totals_store(store: Store) -> Store:
    return Store(store.spark, f"{store.folder}/totals")


def _require_posted(lines: DataFrame, store: Store) -> None:
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if min_id is None:
        return
    posted = store.read("details").filter(F.col("line_id").between(min_id, max_id))
    (unposted_id,) = (
        lines.join(posted, "line_id", "left_anti").agg(F.min("line_id")).first()
    )
    if unposted_id is not None:
        raise ValueError(
            f"Line {unposted_id} arrived after line {store.notes['last_line_id']}."
        )


def _update_totals(store: Store, item_schema: StructType) -> None:
    """Add the last committed increment's items to the totals, unless already applied."""
    spark = store.spark
    totals_store = _get_totals_store(store)
    increment_id = store.notes.get("increment")
    if totals_store.notes.get("increment") == increment_id:
        return
    staging_dir = f"{store.folder}/waiting/{increment_id}"
    source_dir = f"{store.folder}/arrived"
    if filesystem.exists(spark, staging_dir):
        filesystem.rename(spark, staging_dir, f"{source_dir}/{increment_id}")

    def upsert_totals(postings: DataFrame, target: Store) -> None:
        target.upsert("totals", postings, ["invoice_key", "leg"])
        target.notes.update(store.notes)

    items = spark.readStream.schema(item_schema).parquet(f"{source_dir}/*")
    new_items = items.select(*_ITEM_KEY, *_ITEM_LEVEL_COLUMNS).dropDuplicates(_ITEM_KEY)
    postings = post_card_invoices(
        roll_up_items(union_by_name([items.drop(*_ITEM_LEVEL_COLUMNS), new_items]))
    )
    writer = build_store_writer(postings, totals_store.folder, upsert_totals, "update")
    start_stream(spark, writer.trigger(availableNow=True)).awaitTermination()
