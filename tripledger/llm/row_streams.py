"""Apply a generator to each partition, for tasks that read or write files record by record."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripledger.task_files import register_pickle_by_value

_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, mapping its row tuples to tuples that match ``schema``.

    Input and output are transferred as Arrow batches, and output batches are bounded in size.
    """
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in _iter_bounded_batches(func(_iter_tuples(batches))):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_partition, schema)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _iter_bounded_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(batch) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


register_pickle_by_value(__name__)
