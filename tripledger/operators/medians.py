"""Exact medians that, unlike Spark's ``median``, never collect a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.aggregates import row_count
from tripledger.operators.ordering import SUM, by_id, with_preceding_aggregates
from tripledger.operators.rows import lookup_join
from tripledger.runtime import checkpoint_reliably


def doubled_median(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and twice the median of the integer column ``value_col``.

    Doubling keeps the result an integer. The median is located using cumulative counts over the
    distinct values. Keys and values must be non-null.
    """
    value_counts = checkpoint_reliably(
        df.groupBy(*key_cols, value_col).agg(row_count("copies"))
    )
    group_sizes = value_counts.groupBy(*key_cols).agg(F.sum("copies").alias("size"))
    cumulative_counts = with_preceding_aggregates(
        value_counts, by_id(value_col, key_cols), copies=SUM
    ).selectExpr(*key_cols, value_col, "coalesce(copies_before, 0) + copies AS up_to")
    lower_median = f"min(IF(2 * up_to >= size, {value_col}, NULL))"
    upper_median = f"min(IF(2 * up_to > size, {value_col}, NULL))"
    return (
        lookup_join(cumulative_counts, group_sizes, key_cols)
        .groupBy(*key_cols, "size")
        .agg(F.expr(f"{lower_median} + {upper_median} AS doubled_median"))
    )
