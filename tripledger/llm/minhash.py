"""Task-local word shingling, MinHash signatures, and approximate and exact similarity checks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from tripledger.llm.texts import (
    RaggedArray,
    lengths_to_offsets,
    split_words,
    spread,
    utf8_bytes,
)
from tripledger.task_files import register_pickle_by_value

# Takes a row index and candidate row indices, and returns a mask of the similar candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

SKETCH_TYPE = "n_shingles long, digest binary, signature binary, bands array<long>"

_WHITE_SPACE = b" \t\n\v\f\r"
# 2^64 divided by the golden ratio: an odd number that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
    """
    words, vocabulary = split_words(texts, _WHITE_SPACE)
    vocab_words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_words), np.uint64)
    padded = np.insert(
        word_hashes[words.values], np.repeat(words.bounds[1:], size - 1), 0
    )
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    starts = spread(words.bounds[:-1] + (size - 1) * np.arange(len(texts)), counts)

    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        hashes += padded[starts + offset]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    shingles = RaggedArray(hashes, lengths_to_offsets(counts))
    for row in range(len(texts)):
        shingles.row(row).sort()
    is_first = np.ones(len(hashes) + 1, np.bool_)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[shingles.bounds] = True
    return RaggedArray(
        hashes[is_first[:-1]], lengths_to_offsets(is_first)[shingles.bounds]
    )


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection settings, which determine the LSH bands and the signature filter.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        hashes: Number of hash functions per signature.
        miss_chance: Maximum false negative probability for a pair exactly at the threshold,
            applied separately to banding and to the signature filter. More similar pairs are
            missed far less often.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 192
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )
        if self._band_miss_chance(rows=1) > self.miss_chance:
            raise ValueError(f"{self.hashes} hashes are too few for this threshold.")

    @cached_property
    def band_rows(self) -> int:
        """Largest number of hashes per band that meets the recall target, minimising collisions."""
        band_sizes = range(1, self.hashes + 1)
        return max(
            rows
            for rows in band_sizes
            if self._band_miss_chance(rows) <= self.miss_chance
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching hashes for two signatures to pass the signature filter."""
        n, p = self.hashes, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def _band_miss_chance(self, rows: int) -> float:
        return (1 - self.threshold**rows) ** (self.hashes // rows)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a `SKETCH_TYPE` struct for each text.

        ``digest`` identifies the shingle set, ``signature`` holds one byte of each MinHash value,
        and ``bands`` holds one LSH bucket key per band.
        """
        shingles = compute_shingle_sets(texts, self.shingle_words)
        rng = np.random.default_rng(self.seed)
        multipliers, weights = (
            rng.integers(2**64, size=(2, self.hashes), dtype=np.uint64) | 1
        )
        minhashes = _compute_minhashes(shingles, multipliers)

        n_texts = len(texts)
        n_bands = self.hashes // self.band_rows
        banded = (minhashes * weights)[:, : n_bands * self.band_rows].reshape(
            -1, self.band_rows
        )
        indices = np.arange(n_texts + 1)
        fields = {
            "n_shingles": shingles.lengths,
            "digest": [
                xxhash.xxh3_128_digest(shingles.row(row)) for row in range(n_texts)
            ],
            "signature": RaggedArray(
                minhashes.astype(np.uint8).ravel(), indices * self.hashes
            ).to_binary(),
            "bands": pa.ListArray.from_arrays(
                indices * n_bands, banded.sum(axis=1).view(np.int64)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def compare_signatures(self, signatures: pa.Array) -> SimilarityPredicate:
        """Build a high-recall signature filter that accepts pairs which may reach the threshold."""
        matrix = utf8_bytes(signatures).values.reshape(-1, self.hashes)
        min_matches = self.least_agreement
        return (
            lambda row, other_rows: (matrix[other_rows] == matrix[row]).sum(axis=1)
            >= min_matches
        )

    def compare_texts(self, texts: pa.Array) -> SimilarityPredicate:
        """Build an exact Jaccard similarity predicate. All shingle sets must be non-empty."""
        shingles = compute_shingle_sets(texts, self.shingle_words)
        unique_hashes, codes = np.unique(shingles.values, return_inverse=True)
        encoded_sets = RaggedArray(codes, shingles.bounds)
        sizes = shingles.lengths
        threshold = Fraction(self.threshold).limit_denominator()
        in_row = np.zeros(len(unique_hashes), np.bool_)

        def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
            others = encoded_sets.take(other_rows)
            in_row[encoded_sets.row(row)] = True
            intersection = np.add.reduceat(
                in_row[others.values], others.bounds[:-1], dtype=np.int64
            )
            in_row[encoded_sets.row(row)] = False
            union = sizes[row] + sizes[other_rows] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return is_similar


def _compute_minhashes(shingles: RaggedArray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum multiply-shift universal hash of each set for each odd multiplier."""
    nonempty_rows = np.flatnonzero(shingles.lengths)
    starts = shingles.bounds[nonempty_rows]
    products = np.empty_like(shingles.values)
    minhashes = np.zeros((len(shingles.lengths), len(multipliers)), np.uint64)
    for column, multiplier in enumerate(multipliers):
        np.multiply(shingles.values, multiplier, out=products)
        minhashes[nonempty_rows, column] = np.minimum.reduceat(products, starts)
    return minhashes >> 32


register_pickle_by_value(__name__)
