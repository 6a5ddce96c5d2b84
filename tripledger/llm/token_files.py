"""Store a tokenised corpus in binary files, bit-packing ids to the width the vocabulary needs.

A folder holds the ``.tok`` files and a Parquet ``manifest`` that lists them in order. Each file has
these sections, all little-endian:

- fixed-size blocks of bit-packed ids, of which the last may be shorter;
- the byte offset of each block and the end offset of the last, as 64-bit integers;
- a document table with each document's id, token count and id validity flag;
- a fixed-size footer that describes the other sections.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripledger.filesystem import qualify_path
from tripledger.llm.bitpacking import pack_bits, unpack_bits
from tripledger.llm.folders import create_file, create_output_folder, open_file
from tripledger.llm.texts import (
    RaggedArray,
    lengths_to_offsets,
    iter_batch_slices,
    iter_text_batches,
)
from tripledger.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, DocumentTokenizer
from tripledger.operators.ordering import SUM, RowOrder, with_preceding_aggregates
from tripledger.runtime import staged
from tripledger.task_files import register_pickle_by_value

_MAGIC = b"TOKBITS1"
# Bit width, tokens per block, token count, document count, magic bytes.
_FOOTER_FORMAT = "<IIQQ8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])

_MANIFEST_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file_no": pa.int32(),
        "file": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_FILE_ORDER = RowOrder(columns=("part", "file_no"), blocks=("shiftright(part, 10)",))

# Number of token ids that a read task unpacks per batch.
_READ_TOKENS = 1 << 21

EncodedBatch = tuple[pa.Array, RaggedArray]


class TokenFile:
    """Random-access reader for an open token file that reads only the requested blocks."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        footer_offset = source.seek(0, 2) - _FOOTER_SIZE
        footer = self._bytes(footer_offset, _FOOTER_SIZE) if footer_offset >= 0 else b""
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        self.width, self._block_tokens, self.n_tokens, n_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )

        n_offsets = -(-self.n_tokens // self._block_tokens) + 1
        metadata_size = (
            n_offsets * _OFFSET_DTYPE.itemsize + n_docs * _DOCUMENT_DTYPE.itemsize
        )
        metadata = self._bytes(footer_offset - metadata_size, metadata_size)
        self._offsets = np.frombuffer(metadata, _OFFSET_DTYPE, n_offsets).tolist()
        documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, offset=n_offsets * _OFFSET_DTYPE.itemsize
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.doc_bounds = lengths_to_offsets(documents["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is outside the file's {self.n_tokens} ids."
            )
        block_tokens = self._block_tokens
        blocks = [np.empty(0, TOKEN_ID_DTYPE)]
        for block_index in range(start // block_tokens, -(-stop // block_tokens)):
            byte_start, byte_end = self._offsets[block_index : block_index + 2]
            count = min(block_tokens, stop - block_index * block_tokens)
            blocks.append(
                unpack_bits(
                    self._bytes(byte_start, byte_end - byte_start), self.width, count
                )
            )
        return np.concatenate(blocks)[start % block_tokens :]

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at ``index`` within this file."""
        return self.read(*self.doc_bounds[index : index + 2].tolist())

    def _bytes(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    block_tokens: int = 1 << 16,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenise ``doc_id, text`` rows and write them to a new ``folder`` in ascending id order.

    Every row is written. Null ids sort last, and ties are broken by a hash of the text. Null or
    empty text produces only the end-of-document token, and a document is never split across files.
    Other columns are ignored. Empty input produces an empty manifest.

    Args:
        docs: the documents to tokenise.
        tokenizer: encodes the text; its largest token id determines the bit width.
        folder: an output path that is shared by the executors and does not exist yet.
        block_tokens: the number of tokens per block, the smallest unit of random access.
        file_tokens: the token count at which a task rolls over to a new file.
    """
    folder = create_output_folder(docs.sparkSession, folder)
    bit_width = max(tokenizer.largest_id.bit_length(), 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (batch["doc_id"], tokenizer.encode(batch["text"]))
            for batch in iter_text_batches(batches, min(ENCODE_BYTES, file_tokens))
        )
        for file_no, first_batch in enumerate(encoded):
            file_name = f"tokens-{partition_id:07d}-{file_no:05d}.tok"
            with create_file(folder, file_name) as stream:
                file_batches = _take_batches(chain([first_batch], encoded), file_tokens)
                counts = _write_file(stream, file_batches, bit_width, block_tokens)
            row = [partition_id, file_no, file_name, *counts]
            yield pa.record_batch([[value] for value in row], schema=_MANIFEST_SCHEMA)

    # The last two sort keys let a heavily skewed doc_id span multiple range partitions.
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
        )
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin")
        .drop("origin")
    )
    files = staged(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest = with_preceding_aggregates(files, _FILE_ORDER, n_tokens=SUM).selectExpr(
        "file", "coalesce(n_tokens_before, 0) AS start", "n_tokens", "n_docs"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    Returns:
        ``doc_id``; ``start``, the total token count of all preceding documents; ``n_tokens``; and
        the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(folder, entry["file"]) as source:
                yield from _read_document_batches(TokenFile(source), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _take_batches(
    batches: Iterable[EncodedBatch], token_budget: int
) -> Iterator[EncodedBatch]:
    """Yield batches up to and including the one that exhausts ``token_budget``."""
    for doc_ids, token_ids in batches:
        yield doc_ids, token_ids
        token_budget -= len(token_ids.values)
        if token_budget <= 0:
            return


def _write_file(
    stream: BinaryIO, batches: Iterable[EncodedBatch], bit_width: int, block_tokens: int
) -> tuple[int, int]:
    """Write one token file and return its document and token counts."""
    offsets = [0]
    doc_tables = []
    pending = np.empty(0, TOKEN_ID_DTYPE)

    def write_block(token_ids: np.ndarray) -> None:
        offsets.append(offsets[-1] + stream.write(pack_bits(token_ids, bit_width)))

    for doc_ids, token_ids in batches:
        columns = [doc_ids.fill_null(0), token_ids.lengths, doc_ids.is_valid()]
        doc_tables.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        pending = np.concatenate([pending, token_ids.values])
        while len(pending) >= block_tokens:
            write_block(pending[:block_tokens])
            pending = pending[block_tokens:]
    if len(pending):
        write_block(pending)

    documents = np.concatenate(doc_tables)
    n_tokens = int(documents["n_tokens"].sum())
    stream.write(np.array(offsets, _OFFSET_DTYPE).tobytes())
    stream.write(documents.tobytes())
    stream.write(
        struct.pack(
            _FOOTER_FORMAT, bit_width, block_tokens, n_tokens, len(documents), _MAGIC
        )
    )
    return len(documents), n_tokens


def _read_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for row_slice in iter_batch_slices(file.doc_bounds, _READ_TOKENS):
        offsets = file.doc_bounds[row_slice.start : row_slice.stop + 1]
        token_ids = RaggedArray(
            file.read(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[row_slice],
                "start": file_start + offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
        )


register_pickle_by_value(__name__)
