"""DataFrame operators for unions, joins, deduplication and range splits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import quoted
from tripledger.operators.ordering import LINE_ORDER, RowOrder


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. That rules out the common cases where
    ``lookup_df`` is aggregated by ``keys`` or the result is grouped by them. Adding a hash of the
    keys as an extra join key gives the join a distinct partitioning, so Spark can always split it.
    """
    key_hash = F.xxhash64(*keys)
    return (
        df.withColumn("_digest", key_hash)
        .join(lookup_df.withColumn("_digest", key_hash), ["_digest", *keys], how)
        .drop("_digest")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    condition = F.expr(" AND ".join(predicates or ["true"]))
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def dedup_first(
    df: DataFrame, keys: Sequence[str], order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null keys compare equal.

    Uses an aggregate rather than a window so partial aggregation drops duplicates before the shuffle.
    """
    keys = [*order.within, *keys]
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    return (
        df.groupBy(*map(quoted, keys))
        .agg(
            F.expr(
                f"min_by(struct({', '.join(value_columns)}), {order.position}) AS _first"
            )
        )
        .selectExpr(
            *[
                quoted(name) if name in keys else f"_first.{quoted(name)}"
                for name in df.columns
            ]
        )
    )


def split_by_id_range(
    df: DataFrame, id_column: str = "line_id", count: int = 3
) -> list[DataFrame]:
    """Split ``df`` into ``count`` consecutive ID ranges with roughly equal row counts."""
    percentiles = ", ".join(f"{i / count}D" for i in range(count + 1))
    id_quantiles = df.selectExpr(
        f"percentile_approx({id_column}, array({percentiles}), 100)"
    ).first()[0]
    boundaries = (id_quantiles or [0] * (count + 1))[1:-1]
    lower_bounds = ["true", *[f"{id_column} > {boundary}" for boundary in boundaries]]
    upper_bounds = [*[f"{id_column} <= {boundary}" for boundary in boundaries], "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
