"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenises and packs its own partition in a streaming pass, so no shuffle is needed and a
task holds at most a fixed number of unfinished sequences in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripledger.llm.texts import iter_text_batches
from tripledger.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, DocumentTokenizer
from tripledger.task_files import register_pickle_by_value

_PACKED_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PACKED_PIECE_TYPE),
    }
)

# Target number of tokens per output batch.
_BATCH_TOKENS = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of a document's tokens that is never split across sequences."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


class _OpenBins:
    """Open bins indexed by free space. Bit f of the bitset is set if a bin has f tokens free."""

    def __init__(self) -> None:
        self._by_free: dict[int, list[list[Piece]]] = defaultdict(list)
        self._bitset = 0
        self.count = 0

    def put(self, pieces: list[Piece], free_space: int) -> None:
        self._by_free[free_space].append(pieces)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_fullest(self, min_free: int = 0) -> tuple[list[Piece], int] | None:
        """Pop the fullest bin that fits ``min_free`` more tokens; return it and its free space."""
        candidate_bits = self._bitset >> min_free
        if not candidate_bits:
            return None
        free_space = min_free + (candidate_bits & -candidate_bits).bit_length() - 1
        pieces = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return pieces, free_space


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Put each piece into the fullest open bin that has room for it, and yield bins as they close.

    A bin closes when it is full. If a new bin would exceed the ``open_bins`` limit, the fullest
    open bin is closed first.
    """
    bins = _OpenBins()
    for piece in pieces:
        bin_pieces, free_space = bins.take_fullest(piece.length) or ([], capacity)
        bin_pieces.append(piece)
        if free_space == piece.length:
            yield bin_pieces
            continue
        if bins.count == open_bins:
            yield bins.take_fullest()[0]
        bins.put(bin_pieces, free_space - piece.length)
    while bins.count:
        yield bins.take_fullest()[0]


def pack_sequences(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int, open_bins: int = 1024
) -> DataFrame:
    """Pack the ``doc_id, text`` rows into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds any remainder and the
    rest are full-length. Rows with null or duplicate ids are packed too, and a null or empty text
    encodes to just the end-of-document token. Other columns are ignored, and empty input produces
    no sequences.

    Returns:
        ``sequence_id`` (unique but not consecutive), ``ids`` (unpadded little-endian uint32 token
        ids) and ``pieces``. Each piece has a ``doc_id``, a 0-based ``piece`` index, its ``start``
        in the document, its ``length`` and its ``offset`` in the sequence.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        pieces = _split_documents(chain([first_batch], batches), tokenizer, capacity)
        sequence_ids = count(first_batch["part"][0].as_py() << 32)
        sequences = map(
            _build_sequence_row,
            sequence_ids,
            pack_best_fit(pieces, capacity, open_bins),
        )
        for rows in batched(sequences, max(_BATCH_TOKENS // capacity, 1)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SEQUENCE_SCHEMA))
            )

    # Sort within partitions so that task retries produce identical sequences.
    return (
        docs.select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part")
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, each with its slice of ``ids``."""
    id_bytes = TOKEN_ID_DTYPE.itemsize
    ids_expr = (
        f"substring(ids, int(p.offset * {id_bytes} + 1), int(p.length * {id_bytes}))"
    )
    fields = f"p.doc_id, p.piece, p.start, p.length, {ids_expr} AS ids, sequence_id, p.offset"
    return sequences.selectExpr(f"inline(transform(pieces, p -> struct({fields})))")


def _split_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: DocumentTokenizer, capacity: int
) -> Iterator[Piece]:
    for batch in iter_text_batches(batches, ENCODE_BYTES):
        encoded = tokenizer.encode(batch["text"])
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            token_ids, start = encoded.row(row), 0
            stops = range(
                len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
            )
            for index, stop in enumerate(stops):
                yield Piece(
                    doc_id, index, start, stop - start, token_ids[start:stop].tobytes()
                )
                start = stop


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
        )
        offset += piece.length
    return sequence_id, b"".join(piece.ids for piece in pieces), piece_metadata


register_pickle_by_value(__name__)
