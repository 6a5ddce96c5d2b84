"""Tests that sequence packing preserves all tokens, splits only long documents and uses best fit."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_sorted,
    documents,
    get_executed_plan,
    sort_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tripledger.llm import queries
from tripledger.llm.packing import Piece, pack_best_fit, pack_sequences, unpack_pieces
from tripledger.llm.tokenizing import DocumentTokenizer


@pytest.fixture(scope="module")
def tokenizer(spark) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(
        spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )


def expected_pieces(docs, capacity):
    reference = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in docs:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        stops = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece_index, start, stop - start, zlib.crc32(
                ids[start:stop].tobytes()
            )


def validate_and_count_tokens(pieces) -> Counter:
    """Assert that each sequence's pieces are contiguous, then return token counts per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


def pack_lengths(lengths, capacity, open_bins):
    pieces = [Piece(0, 0, 0, length, b"") for length in lengths]
    return [
        [piece.length for piece in closed_bin]
        for closed_bin in pack_best_fit(pieces, capacity, open_bins)
    ]


def test_best_fit_selects_tightest_bin_and_closes_fullest_first():
    assert pack_lengths([6, 7, 2, 5, 10, 4], capacity=10, open_bins=2) == [
        [7, 2],
        [10],
        [6, 4],
        [5],
    ]


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_bin_selection_matches_linear_scan(lengths, open_bins):
    open_sizes, closed_sizes = [], []
    for length in lengths:
        best_size = max((size for size in open_sizes if size + length <= 20), default=0)
        if best_size:
            open_sizes.remove(best_size)
        if best_size + length == 20:
            closed_sizes.append(20)
            continue
        if len(open_sizes) == open_bins:
            closed_sizes.append(open_sizes.pop())
        open_sizes = sorted([*open_sizes, best_size + length])
    assert (
        list(map(sum, pack_lengths(lengths, 20, open_bins)))
        == closed_sizes + open_sizes[::-1]
    )


def test_packs_edge_case_documents_without_losing_tokens(spark, tokenizer):
    docs = [
        *EDGE_CASE_DOCS,
        *[(n_tokens, " a" * (n_tokens - 1)) for n_tokens in (63, 64, 65, 128, 129)],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs), "ids", "pieces", "sequence_id"
    )
    pieces_df = unpack_pieces(
        pack_sequences(docs_df, tokenizer, capacity=64, open_bins=3)
    )

    actual_df = pieces_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
    assert collect_sorted(actual_df) == sort_rows(expected_pieces(docs, 64))
    assert max(validate_and_count_tokens(pieces_df.collect()).values()) == 64


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    docs = [(doc_id, " a" * (doc_id * 7 % 30)) for doc_id in range(50)]
    forward_result, reversed_result = (
        collect_sorted(
            pack_sequences(documents(spark, rows, partitions=1), tokenizer, capacity=32)
        )
        for rows in (docs, docs[::-1])
    )
    assert forward_result == reversed_result


def test_sequence_ids_are_unique_after_coalesce(spark, tokenizer):
    sequences_df = pack_sequences(
        documents(spark, [(n, "a") for n in range(30)]), tokenizer, 2
    )
    assert len({row.sequence_id for row in sequences_df.coalesce(1).collect()}) == 30


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        unpack_pieces(pack_sequences(documents(spark, []), tokenizer, 64)).collect()
        == []
    )


def test_packs_sample_corpus_densely_without_shuffle(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result_df = queries.packed_sequences(spark, sample_dir)
    pieces = result_df.collect()

    expected = expected_pieces(zip(docs["doc_id"], docs["text"]), 1024)
    assert sorted(tuple(row)[:5] for row in pieces) == sorted(expected)
    token_counts = validate_and_count_tokens(pieces)
    assert max(token_counts.values()) == 1024
    assert token_counts.total() > 0.98 * 1024 * len(token_counts)
    assert "Exchange" not in get_executed_plan(result_df)
