"""An FM-index over one shard of integer symbols, with batched pattern search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

from __future__ import annotations

import numpy as np

from tripledger.llm.texts import lengths_to_offsets
from tripledger.task_files import register_pickle_by_value


class _BitVector:
    """A bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before_word[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_indices = positions >> 6
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class _WaveletTree:
    """A wavelet tree in wavelet matrix layout, with one bit vector per level.

    It branches on the least significant bit first, so the leaves are in symbol order.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self._levels = []
        for level in range((alphabet - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's count before its position plus the total count of smaller symbols.

        If ``symbols`` is omitted, use the symbols stored at ``positions`` (the LF mapping).
        """
        for level, vector in enumerate(self._levels):
            bits = (
                vector.get(positions)
                if symbols is None
                else symbols & (1 << level) != 0
            )
            ones = vector.ones_before(positions)
            positions = np.where(bits, vector.zeros + ones, positions - ones)
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each round doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    order = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    tied, prefix_length = order.copy(), 1
    while len(tied):
        starts = order[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        starts = starts[sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length = 2 * prefix_length
    return order


class FmIndex:
    """A full-text index over symbols less than ``alphabet``. The last symbol must be unique.

    Stores the Burrows-Wheeler transform as a wavelet tree, and a suffix array sampled at text
    positions that are multiples of ``sample_every``.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet: int, sample_every: int = 16
    ) -> None:
        starts = suffix_array(symbols)
        is_sampled = starts % sample_every == 0
        self._size = len(symbols)
        self._transform = _WaveletTree(symbols[starts - 1], alphabet)
        self._is_sampled = _BitVector(is_sampled)
        self._samples = starts[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count of each ``symbols[start:start + length]``."""
        ranges = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for matched_length in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > matched_length)
                & (ranges[0, active] < ranges[1, active])
            ]
            prev_symbols = symbols[
                starts[active] + lengths[active] - matched_length - 1
            ]
            ranges[:, active] = self._transform.rank(ranges[:, active], prev_symbols)
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._is_sampled.get(rows)
            samples = self._samples[self._is_sampled.ones_before(rows[is_sampled])]
            positions[active[is_sampled]] += samples
            active = active[~is_sampled]
            rows = self._transform.rank(rows[~is_sampled])
            positions[active] += 1
        return positions


register_pickle_by_value(__name__)
