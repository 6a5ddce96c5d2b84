"""Bloom filter pre-filtering for joins of wide rows to a key table too large to broadcast.

A Bloom filter of the keys is broadcast instead. It resolves most rows map-side, so only the rest
need the exact join and its shuffle. The filter has a fixed maximum size: more keys raise the false
positive rate, but there are never false negatives.

Join keys must have the same types on both sides. Matching is null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.bloom import bit_mask_sql, word_index_sql

# A 4 MiB bit array. Setting few bits per key keeps the filter effective up to about 10 million keys.
_WORDS = 1 << 19
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``lookup_df``."""
    word_index = word_index_sql(keys, _WORDS)
    bit_mask = bit_mask_sql(keys, _BITS_PER_KEY)
    bloom_df = lookup_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND ({bit_mask} & ~_bits) = 0")
    return (
        rows.join(F.broadcast(bloom_df), might_contain, "left_semi"),
        rows.join(F.broadcast(bloom_df), might_contain, "left_anti"),
    )


def candidates(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all ``rows`` whose key is in ``lookup_df``, plus any Bloom filter false positives."""
    return split_by_bloom_filter(rows, lookup_df, keys)[0]


def with_unambiguous_label(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    label_column: str,
    labels: Sequence[str],
) -> DataFrame:
    """Add ``label_column`` from ``lookup_df`` by key, leaving it null where an exact join is needed.

    Every row's key must be in ``lookup_df``, with one of a small set of ``labels``. One Bloom filter
    is built per label, so a key that matches exactly one filter must have that label.
    """
    word_index = word_index_sql(keys, _WORDS)
    bit_mask = F.expr(bit_mask_sql(keys, _BITS_PER_KEY))
    bit_columns = {label: f"_bits{i}" for i, label in enumerate(labels)}
    bloom_df = lookup_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        *[
            F.bit_or(F.when(F.col(label_column) == label, bit_mask)).alias(
                bit_columns[label]
            )
            for label in labels
        ]
    )
    matches = [
        F.when(F.expr(f"(_key_bits & ~{bit_columns[label]}) = 0"), label)
        for label in labels
    ]
    first_match = F.coalesce(*matches)
    last_match = F.coalesce(*reversed(matches))
    return (
        rows.withColumn("_key_bits", bit_mask)
        .join(F.broadcast(bloom_df), F.expr(f"{word_index} = _word"), "left")
        .withColumn(label_column, F.when(first_match == last_match, first_match))
        .drop("_key_bits", *bloom_df.columns)
    )
