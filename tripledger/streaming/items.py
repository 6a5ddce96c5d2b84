"""Deduplicate card items on an out-of-order stream so each item's gross is counted once.

Each item's first line is stored in keyed state. Items whose numbers differ only in the last two
characters form a group, so a typical invoice is one small group, and even the largest is split into
groups of about a hundred items.

Transferring a key's state to Python costs far more than processing a group, so groups are hashed
into buckets, with one state key per bucket. A micro-batch loads only the buckets containing its
groups and deserializes only those groups; the rest of each bucket stays serialized as JSON.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripledger.functions.reading import TOTAL_TYPE, UNITS_PER_EURO
from tripledger.task_files import register_pickle_by_value

# At 100 million items, each bucket holds about 12,000.
NUM_BUCKETS = 8192

# Input columns for the state update: the two-column group key, followed by the item fields.
_LINE_COLUMNS = ("invoice_key", "item_group", "item_no", "line_id", "units")
_STATE_SCHEMA = (
    "groups array<struct<invoice_key: string, item_group: string, items: string>>"
)


def compute_item_deltas(lines: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Compute invoice deltas for each micro-batch of ``invoice_key, item_no, line_id, gross`` rows.

    Returns:
        Rows of ``invoice_key``, the ``item_count`` of new items, and the change in ``gross``. If an
        item's first line arrives late, the delta corrects the previously counted gross.
    """
    units_expr = f"bigint(coalesce(gross, 0) * {UNITS_PER_EURO}) AS units"
    lines = lines.selectExpr("invoice_key", "item_no", "line_id", units_expr)
    return (
        lines.mapInArrow(_pre_deduplicate_lines, lines.schema)
        .selectExpr("*", "left(item_no, length(item_no) - 2) AS item_group")
        .selectExpr(
            "*", f"pmod(xxhash64(invoice_key, item_group), {num_buckets}) AS bucket"
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_item_state,
            outputStructType=f"invoice_key string, item_count long, gross {TOTAL_TYPE}",
            stateStructType=_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def _pre_deduplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each item's first line per Arrow batch, reducing shuffle skew from hot keys."""
    for batch in batches:
        items = pa.table(batch).group_by(["invoice_key", "item_no"], use_threads=False)
        first_line_ids = items.aggregate([("line_id", "min")])["line_id_min"]
        yield batch.filter(pc.is_in(batch["line_id"], first_line_ids.combine_chunks()))


def _update_item_state(
    _bucket: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    lines_by_group = defaultdict(list)
    for pdf in parts:
        for line in zip(*(pdf[name].tolist() for name in _LINE_COLUMNS)):
            lines_by_group[line[:2]].append(line[2:])
    groups = {tuple(key): items for *key, items in state.get[0]} if state.exists else {}
    deltas = []
    for key, lines in lines_by_group.items():
        previous = {item[0]: tuple(item) for item in json.loads(groups.get(key, "[]"))}
        updated = dict(previous)
        for line in lines:
            updated[line[0]] = min(line, updated.get(line[0], line))
        if updated != previous:
            groups[key] = json.dumps(list(updated.values()), separators=(",", ":"))
            deltas.append(
                (
                    key[0],
                    len(updated) - len(previous),
                    _gross(updated) - _gross(previous),
                )
            )
    if deltas:
        state.update(([(*key, items) for key, items in groups.items()],))
        yield pd.DataFrame(deltas, columns=["invoice_key", "item_count", "gross"])


def _gross(items: dict) -> Decimal:
    return Decimal(sum(units for _, _, units in items.values())) / UNITS_PER_EURO


register_pickle_by_value(__name__)
