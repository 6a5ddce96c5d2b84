"""Row numbering and positional selection for arbitrary sort keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.runtime import checkpoint_reliably, staged


def number_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive 1-based row numbers within each ``partition_by`` group.

    Use this for sort keys, such as strings, that cannot be split into blocks arithmetically. The
    rows are range-partitioned, which spreads a large group over many tasks, and checkpointed to
    keep the partition boundaries stable. Row numbers in each partition are then offset by the
    group's row count in preceding partitions.
    """
    partitioned = checkpoint_reliably(
        df.orderBy(*partition_by, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _seat",
        )
    ).withColumn("_group", F.struct(*partition_by))
    cumulative_count = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_range")
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.count("*").alias("_size"), F.max("_seat").alias("_last_seat"))
        .select(
            "_group",
            "_range",
            (cumulative_count - F.col("_last_seat")).alias("_offset"),
        )
    )
    return partitioned.join(staged(offsets), ["_group", "_range"]).select(
        *df.columns, F.expr(f"_seat + _offset AS {output_col}")
    )


def head_rows(df: DataFrame, count: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``count`` rows, using a per-partition top-N rather than a full sort."""
    return df.orderBy(*order_by).limit(count)


def slice_rows(
    df: DataFrame, start: int, stop: int, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows from 0-based position ``start`` (inclusive) to ``stop`` (exclusive)."""
    return head_rows(df, stop, order_by).offset(start)


def tail_rows(df: DataFrame, count: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last ``count`` rows in ascending order."""
    return df.orderBy(*map(F.desc, order_by)).limit(count).orderBy(*order_by)
