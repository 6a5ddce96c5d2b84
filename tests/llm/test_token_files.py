"""Tests for token file round trips, ordering and random access."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tripledger.llm import queries
from tripledger.llm.bitpacking import pack_bits, unpack_bits
from tripledger.llm.token_files import TokenFile, read_token_files, write_token_files
from tripledger.llm.tokenizing import TOKEN_ID_DTYPE, DocumentTokenizer


@pytest.fixture(scope="module")
def tokenizer(spark) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )


@pytest.fixture(scope="module")
def ids_of():
    reference = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(width):
    for count in (0, 1, 7, 8, 9, 100):
        values = np.random.default_rng(count).integers(
            0, 2**width, count, dtype=np.uint32
        )
        expected = sum(int(value) << (width * i) for i, value in enumerate(values))
        packed = pack_bits(values, width)
        assert packed == expected.to_bytes((count * width + 7) // 8, "little")
        assert unpack_bits(packed, width, count).tolist() == values.tolist()


def test_bit_packing_rejects_overflow_and_short_buffers():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)
    with pytest.raises(ValueError, match="cannot hold"):
        unpack_bits(b"\x00", 3, 3)


def test_edge_case_documents_round_trip_in_order_without_gaps(
    spark, tokenizer, ids_of, tmp_path
):
    docs = [
        *[(seed * 7 % 101, generate_text(seed, seed)) for seed in range(100)],
        *EDGE_CASE_DOCS,
    ]
    docs_df = with_conflicting_columns(documents(spark, docs), "origin", "start", "ids")
    write_token_files(
        docs_df, tokenizer, f"{tmp_path}/out", block_tokens=100, file_tokens=2000
    )
    rows = read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()

    actual = [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, ids_of(text)) for doc_id, text in docs
    )
    non_null_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(list(tmp_path.glob("out/*.tok"))) > 3


def test_token_file_uses_minimal_bit_width_and_supports_range_reads(spark, tmp_path):
    small_tokenizer = Tokenizer(
        models.WordLevel({"a": 0, "b": 1, "c": 2, "d": 3}, unk_token="d")
    )
    small_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    small_tokenizer.save(f"{tmp_path}/small.json")
    tokenizer = DocumentTokenizer.from_file(spark, f"{tmp_path}/small.json", end_id=4)
    docs_df = documents(spark, [(2, "d c " * 6), (1, "a b c " * 4)], partitions=1)
    write_token_files(docs_df, tokenizer, f"{tmp_path}/out", block_tokens=5)

    expected = [0, 1, 2] * 4 + [4] + [3, 2] * 6 + [4]
    (path,) = tmp_path.glob("out/*.tok")
    with path.open("rb") as source:
        token_file = TokenFile(source)
        assert (token_file.width, token_file.doc_ids.to_pylist()) == (3, [1, 2])
        assert token_file.document(1).tolist() == expected[13:]
        for stop in range(len(expected) + 1):
            for start in range(stop + 1):
                assert token_file.read(start, stop).tolist() == expected[start:stop]
        with pytest.raises(IndexError):
            token_file.read(0, len(expected) + 1)

    path.write_bytes(path.read_bytes()[:-1])
    with path.open("rb") as source, pytest.raises(ValueError, match="not a complete"):
        TokenFile(source)


def test_duplicate_rows_are_distributed_across_write_tasks(spark, tokenizer, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = documents(session, [(7, "the same")] * 400, partitions=4)
    write_token_files(duplicates_df, tokenizer, f"{tmp_path}/out")
    manifest_df = spark.read.parquet(f"{tmp_path}/out/manifest").orderBy("file")
    assert manifest_df.select("start", "n_docs").collect() == [
        (300 * n, 100) for n in range(4)
    ]


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, []), tokenizer, f"{tmp_path}/out")
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), tokenizer, f"{tmp_path}/out")


def test_sample_corpus_round_trips(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(ids_of(doc["text"]), "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.bit_packed_tokens(spark, sample_dir).collect()))
        == expected
    )
