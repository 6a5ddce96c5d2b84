"""Test FM-index search and benchmark decontamination against a brute-force scan."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_sorted,
    documents,
    get_executed_plan,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tripledger.llm import decontamination, queries
from tripledger.llm.decontamination import drop_contaminated, find_contamination
from tripledger.llm.fm_index import FmIndex, suffix_array

SYMBOLS = st.lists(st.integers(0, 2), max_size=150)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(docs, items, window: int):
    for doc_id, text in docs:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item = tokenize_words(item_text)
            size = min(len(item), window)
            ngrams = {
                tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
            }
            for start in range(len(tokens)):
                if tuple(tokens[start : start + size]) in ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def benchmark(spark, items):
    return with_conflicting_columns(
        documents(spark, items).toDF("item_id", "text"), "doc_id"
    )


@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 3]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected


@settings(deadline=None)
@given(SYMBOLS, st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 20))
def test_fm_index_locates_all_phrase_occurrences(symbols, phrase, sample_every):
    index = FmIndex(np.array([*symbols, 3]), alphabet=4, sample_every=sample_every)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        pos for pos in range(len(symbols)) if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_contamination_matches_brute_force_on_edge_cases(spark, shard_bytes):
    item = words(1, 30)
    items = [
        *[(10, " ".join(item)), (9, " ".join(item[5:20])), (9, " ".join(item[5:20]))],
        *[
            (3, "Short, one!"),
            (4, None),
            (5, "?!"),
            (None, generate_text(9005, 12)),
            (6, "la " * 12),
        ],
        (7, " ".join(words(9008, 60_000)[-11:])),
    ]
    docs = [
        *[(1, " ".join(item[:9])), (2, " ".join(item[9:18])), (3, " ".join(item[:10]))],
        *[
            (4, f"{generate_text(2, 20)} {', '.join(item).title()} and SHORT_ONE"),
            (5, "la " * 500),
        ],
        *EDGE_CASE_DOCS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs, partitions=1), "overlap", "items", "n_hit"
    )
    actual_df = find_contamination(
        docs_df, benchmark(spark, items), shard_bytes=shard_bytes
    )

    expected = list(brute_force_contamination(docs, items, 10))
    assert collect_sorted(
        actual_df.select("doc_id", "n_words", "n_hit", "items")
    ) == sort_rows(expected)
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == sort_rows(
        doc for doc, (_, _, n_hit, _) in zip(docs, expected) if not n_hit
    )


def test_overlapping_and_adjacent_matches_are_merged_and_removed(spark):
    docs_df = documents(
        spark, [(1, "😀 é: a b c d; x y! keep A-B-C."), (2, "a b"), (3, None)]
    )
    actual_df = find_contamination(
        docs_df, benchmark(spark, [(1, "a b c d"), (2, "x y")]), window=3
    )
    assert collect_sorted(actual_df.select("doc_id", "spans", "clean_text")) == [
        (1, [(5, 17), (24, 29)], "😀 é: ! keep ."),
        (2, [], "a b"),
        (3, [], None),
    ]


@pytest.mark.parametrize(("kept_bytes", "reads"), [(1 << 20, 1), (0, 6)])
def test_task_rereads_benchmark_only_when_too_large_to_cache(
    spark, monkeypatch, kept_bytes, reads
):
    open_count = spark.sparkContext.accumulator(0)
    original_open = decontamination.open_file

    def open_and_count(folder, name):
        open_count.add(1)
        return original_open(folder, name)

    monkeypatch.setattr(decontamination, "open_file", open_and_count)
    monkeypatch.setattr(decontamination, "KEPT_BENCHMARK_BYTES", kept_bytes)
    docs_df = documents(
        spark, [(n, generate_text(n, 40)) for n in range(6)], partitions=1
    )
    benchmark_df = benchmark(spark, [(n, generate_text(n, 12)) for n in (0, 2, 5)])
    actual_df = find_contamination(docs_df, benchmark_df, shard_bytes=1).select(
        "doc_id", "n_hit"
    )

    assert collect_sorted(actual_df) == [
        (0, 12),
        (1, 0),
        (2, 12),
        (3, 0),
        (4, 0),
        (5, 12),
    ]
    assert open_count.value == reads


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "")]), benchmark(spark, [(1, "")])
        ).count()
        == 1
    )


def test_documents_are_indexed_once_and_not_shuffled(spark, sample_dir):
    plan = get_executed_plan(queries.benchmark_contamination(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
