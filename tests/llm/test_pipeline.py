"""Tests that each corpus pipeline stage filters out exactly the expected documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_sorted,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tripledger.runtime import staged

CLEAN_DOCS = [(n, generate_text(n, 100)) for n in range(30)]
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 100).upper().replace(" ", "!! ")) for n in range(100, 115)
]
DUPLICATE_DOCS = [
    (200, generate_text(1, 100)),
    (201, generate_text(2, 95)),
    (3, generate_text(3, 100)),
    (None, generate_text(4, 100)),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(300, 50)} {generate_text(777, 12)} {generate_text(301, 50)}")
]


def write_tables(spark, folder, docs, labels, items) -> str:
    docs_df = with_conflicting_columns(documents(spark, docs), "score", "row", "ids")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    documents(spark, items).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [
        *[(n, 1) for n, _ in CLEAN_DOCS[5:]],
        *[(n, 0) for n, _ in LOW_QUALITY_DOCS[5:]],
    ]
    all_docs = CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    input_dir = write_tables(
        spark, tmp_path, all_docs, labels, [(1, generate_text(777, 30))]
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes

    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_by_stage = [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected in zip(filters, expected_by_stage, strict=True):
        docs_df = staged(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == expected_dtypes
        assert collect_sorted(docs_df.select("doc_id", "text")) == sort_rows(expected)
    assert sorted(
        row.doc_id for row in pack(spark, docs_df, input_dir).collect()
    ) == list(range(30))


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_only_removes_duplicates_when_labels_and_benchmark_are_empty(
    spark, tmp_path, docs
):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [], []))
    packed_ids_df = pieces_df.filter("piece = 0").select("doc_id")
    assert collect_sorted(packed_ids_df) == sort_rows(
        (doc_id,) for doc_id, _ in set(docs)
    )
