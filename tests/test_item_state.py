"""Tests for stateful streaming deduplication of card items."""

from __future__ import annotations

from decimal import Decimal

from tests import making
from tests.comparing import assert_same_rows
from tripledger.feeds import CARD
from tripledger.sinks.store import Store
from tripledger.streaming.journals import total_card_stream
from tripledger.streaming.portions import start_stream


def test_state_is_bucketed_and_late_line_updates_only_its_invoice(spark, tmp_path):
    input_dir = f"{tmp_path}/arrivals"
    output_dir = f"{tmp_path}/out"
    max_amount = "99999999999999.99"
    initial_rows = [
        {"invoice_no": str(number), "gross_amount": "2,5"} for number in range(200)
    ]
    late_rows = [{"line_id": -1, "invoice_no": "0", "gross_amount": max_amount}]
    update_counts = []
    for micro_batch in (initial_rows, late_rows):
        lines = making.lines(spark, CARD, *micro_batch)
        lines.write.parquet(input_dir, mode="append")
        writer = total_card_stream(
            spark.readStream.schema(lines.schema).parquet(input_dir),
            output_dir,
            buckets=4,
        )
        query = start_stream(spark, writer.trigger(availableNow=True))
        query.awaitTermination()
        update_counts.append(
            sorted(op.numRowsUpdated for op in query.lastProgress.stateOperators)
        )
    assert update_counts == [[4, 200], [1, 1]]
    unchanged = [
        (str(number), 1, 1, Decimal("-2.5"), Decimal(0)) for number in range(1, 200)
    ]
    corrected = ("0", 2, 1, -Decimal(max_amount), Decimal(0))
    assert_same_rows(Store(spark, output_dir).read("invoices"), [corrected, *unchanged])
