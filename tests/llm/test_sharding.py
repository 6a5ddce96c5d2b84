"""Tests for sharding against a reference that splits hash buckets one bit at a time."""

from __future__ import annotations

from collections import defaultdict

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_sorted,
    documents,
    get_executed_plan,
    sort_rows,
    with_conflicting_columns,
)
from tripledger.llm import queries
from tripledger.llm.sharding import assign_shards, build_directory, write_shards


def reference_prefix_split(rows, max_bytes: int, prefix: str = ""):
    if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
        yield from ((doc_id, f"h{prefix}") for doc_id, _, _ in rows)
        return
    for child_prefix in (prefix + "0", prefix + "1"):
        child_rows = [row for row in rows if row[1].startswith(child_prefix)]
        yield from reference_prefix_split(child_rows, max_bytes, child_prefix)


def get_shard_assignments(docs_df, max_bytes: int):
    sharded_df = assign_shards(docs_df, build_directory(docs_df, max_bytes), max_bytes)
    return sharded_df.select("doc_id", "shard")


def test_only_oversized_buckets_split(spark):
    docs_df = documents(spark, [(n, "é" * (n % 55)) for n in range(600)])
    hash_bits_expr = "lpad(bin(xxhash64(doc_id)), 64, '0')"
    hashed_df = docs_df.selectExpr("doc_id", hash_bits_expr, "octet_length(text)")
    expected = dict(reference_prefix_split(collect_sorted(hashed_df), 100))
    sharded_df = get_shard_assignments(docs_df, 100)

    assert max(map(len, expected.values())) > 15
    assert collect_sorted(sharded_df) == sort_rows(expected.items())
    assert "Python" not in get_executed_plan(sharded_df)
    subset_assignments = get_shard_assignments(
        docs_df.filter("doc_id < 40"), 100
    ).collect()
    assert all(
        expected[doc_id].startswith(shard) for doc_id, shard in subset_assignments
    )


def test_bucket_at_size_limit_is_not_split(spark):
    assert collect_sorted(
        get_shard_assignments(documents(spark, [(1, "ab"), (2, "c")]), 3)
    ) == [(1, "h"), (2, "h")]


def test_shards_respect_size_limit_with_edge_cases_and_skewed_ids(spark, tmp_path):
    docs = [
        *EDGE_CASE_DOCS,
        *[(7, "x" * (n % 90)) for n in range(300)],
        *[(None, "y" * 1500)] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs), "shard", "bucket", "row", "n_bytes"
    )
    written_df = write_shards(docs_df, str(tmp_path), max_bytes=1000)

    assert collect_sorted(written_df.drop("shard")) == collect_sorted(
        docs_df.drop("shard")
    )
    sizes_by_shard = defaultdict(list)
    for row in written_df.collect():
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(sizes_by_shard) == len(list(tmp_path.glob("shards/*/*.parquet"))) < 40


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path)).collect() == []


def test_every_sample_document_is_in_one_shard(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    sharded_df = queries.document_shards(spark, sample_dir).select("doc_id", "n_bytes")
    assert collect_sorted(sharded_df) == collect_sorted(
        docs_df.selectExpr("doc_id", "octet_length(text)")
    )
