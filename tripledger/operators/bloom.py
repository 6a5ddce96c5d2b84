"""A Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

All bits of a key lie in one 64-bit word (a blocked Bloom filter). Building the filter is an
aggregation by word index, and probing it is a join on that index. With three keys per word, the
false positive rate is about 1 in 670. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7

# Oversize small filters, because the false positive rate varies more with few keys.
_MIN_WORDS = 1024


def word_index_sql(key_cols: Sequence[str], num_words: int) -> str:
    """Build SQL for the index of the word that a key hashes to."""
    return f"pmod(xxhash64('word', {', '.join(key_cols)}), {num_words}L)"


def bit_mask_sql(key_cols: Sequence[str], num_hashes: int = _BITS_PER_KEY) -> str:
    """Build SQL for a key's bit mask within its word."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64('bits', {', '.join(key_cols)}), {6 * i}) & 63))"
        for i in range(num_hashes)
    )
    return f"({mask})"


def _with_bit_mask(df: DataFrame, key_cols: Sequence[str], num_words: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{word_index_sql(key_cols, num_words)} AS word_no",
        f"{bit_mask_sql(key_cols)} AS key_bits",
    )


def estimate_filter_words(key_count: int) -> int:
    """Return the filter size, in 64-bit words, for about ``key_count`` distinct keys."""
    return max(key_count // _KEYS_PER_WORD, _MIN_WORDS)


def build_filter(df: DataFrame, key_cols: Sequence[str], num_words: int) -> DataFrame:
    """Build a Bloom filter of the keys in ``df`` as ``word_no, bits``, omitting empty words."""
    return (
        _with_bit_mask(df, key_cols, num_words)
        .groupBy("word_no")
        .agg(F.expr("bit_or(key_bits) AS bits"))
    )


def probe_filter(
    df: DataFrame,
    key_cols: Sequence[str],
    bloom_filter: DataFrame,
    num_words: int,
    output_col: str,
) -> DataFrame:
    """Add a boolean ``output_col`` that is false if a row's key is definitely not in the filter."""
    return (
        _with_bit_mask(df, key_cols, num_words)
        .join(bloom_filter, "word_no", "left")
        .selectExpr(*df.columns, f"(bits & key_bits) <=> key_bits AS {output_col}")
    )
