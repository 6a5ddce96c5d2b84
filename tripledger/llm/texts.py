"""Text batches as flat NumPy arrays, for byte- and word-level processing on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripledger.task_files import register_pickle_by_value

_LOWER_CASE = bytes(range(256)).lower()


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return RaggedArray(
            self.values[spread(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return rows.cast(pa.binary())


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges ``[start, start + length)`` into one concatenated index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each string or binary value, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values; a longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches with about ``batch_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            utf8_bytes(batch["text"]).bounds, batch_bytes
        ):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str, batch_bytes: int
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts, about ``batch_bytes`` at a time."""

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(utf8_bytes(texts).bounds, batch_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_in_batches, return_type)


def split_words(texts: pa.Array, separators: bytes) -> tuple[RaggedArray, pa.Array]:
    """Split texts into dictionary-encoded words, returning per-text indices and the vocabulary.

    A word is a run of bytes other than the ASCII ``separators``, with A-Z lowercased.
    """
    data, offsets = utf8_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(_word_byte_flags(separators)), np.bool_)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = np.frombuffer(raw.translate(_LOWER_CASE, separators), np.uint8)
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = RaggedArray(word_bytes, word_offsets).to_binary().dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return RaggedArray(words.indices.to_numpy(), text_offsets), words.dictionary


def _word_byte_flags(separators: bytes) -> bytes:
    flags = np.ones(256, np.uint8)
    flags[list(separators)] = 0
    return flags.tobytes()


register_pickle_by_value(__name__)
