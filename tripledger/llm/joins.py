"""Join a full corpus to a narrow lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from tripledger.operators.rows import lookup_join

BROADCAST_BYTES = 32 << 20
# Estimated hash table size per field, excluding string and binary content.
_FIELD_BYTES = 16


def lookup_narrow(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialised ``lookup_df`` that has no array or map columns.

    The lookup table is broadcast if its estimated size is small enough, to avoid shuffling the
    texts. Otherwise both sides are shuffled in a way that lets Spark split skewed keys.
    """
    (size_bytes,) = lookup_df.agg(F.sum(_size(F.struct("*"), lookup_df.schema))).first()
    can_broadcast = (size_bytes or 0) <= BROADCAST_BYTES
    return lookup_join(
        rows, F.broadcast(lookup_df) if can_broadcast else lookup_df, join_keys, how
    )


def _size(value: Column, kind: DataType) -> Column:
    base_size = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_size(value[field.name], field.dataType) for field in kind), base_size
        )
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(base_size + F.octet_length(value), base_size)
    return base_size
