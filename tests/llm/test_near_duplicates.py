"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_sorted,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tripledger.llm.components import find_connected_components
from tripledger.llm.group_links import link_within_groups
from tripledger.llm.minhash import MinHash
from tripledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(
    docs, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0]))
    shingle_sets = [shingles(text, shingle_size) for _, text in docs]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    canonical_ids = [
        docs[root][0]
        for root in reference_connected_components(range(len(docs)), edges).values()
    ]
    return sort_rows(
        (doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), doc_shingles, canonical_id in zip(
            docs, shingle_sets, canonical_ids
        )
    )


def apply_random_edits(tokens: list[str], num_edits: int, seed: int) -> str:
    edited_tokens = list(tokens)
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        edited_tokens[index] = f"edit{seed % 7}"
    return " ".join(edited_tokens)


def test_groups_match_brute_force_on_duplicates_chains_large_clusters_and_edge_cases(
    spark,
):
    base = words(1, 100)
    chain = words(2, 400)
    borderline = words(3, 102)
    docs = [
        *[(1000 - n, apply_random_edits(base, n % 6, n)) for n in range(150)],
        *[(n * 37 % 60, " ".join(chain[5 * n : 5 * n + 100])) for n in range(60)],
        *[
            (100, " ".join(borderline)),
            (101, " ".join(borderline[:87])),
            (102, " ".join(borderline[16:])),
        ],
        *[
            (200, "Two  WORDS"),
            (201, "two\nwords"),
            (202, "two"),
            (203, "É"),
            (204, "é"),
        ],
        *EDGE_CASE_DOCS,
        *[
            (9100, generate_text(9004, 40)),
            (5, generate_text(9006, 40)),
            (9101, generate_text(9008, 59_000)),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs), "row_key", "node", "kept", "sketch"
    )
    groups_df = find_near_duplicate_groups(
        docs_df, MinHash(3, 0.85), block_bytes=100_000
    )

    expected = brute_force_deduplicate(docs, 3, Fraction(85, 100))
    assert {(101, 85, 100, False), (102, 84, 102, True), (201, 1, 200, False)} <= set(
        expected
    )
    assert collect_sorted(groups_df) == expected


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = [
        (3, generate_text(1, 200)),
        (2, generate_text(1, 195)),
        (4, generate_text(1, 100)),
        *EDGE_CASE_DOCS,
        (9001, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs), "row", "row_key", "stays"
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        set(docs[1:])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_links_large_cluster_with_linear_comparisons_and_bounded_blocks(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(contents):
        assert len(contents) < 200

        def is_similar(row, candidates):
            comparisons.add(len(candidates))
            return np.ones(len(candidates), bool)

        return is_similar

    members_df = spark.range(5000).selectExpr(
        "7L AS group", "id AS node", "'x' AS content", "-id AS typicality"
    )
    edges_df = link_within_groups(members_df, make_comparator, block_bytes=400_000)
    assert collect_sorted(edges_df) == sort_rows((node, 0) for node in range(1, 5000))
    assert comparisons.value == 4999


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(2000, leaf) for leaf in range(1000, 1500)],
        *[(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-1, -1)],
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_sorted(components_df) == sort_rows(expected.items())


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    tokens = [[f"w{pair}x{n}" for n in range(100)] for pair in range(500)]
    left, right = (
        minhash.sketch(
            pa.array([" ".join(row[token_slice]) for row in tokens])
        ).to_pylist()
        for token_slice in (slice(90), slice(10, None))
    )
    match_counts = [
        sum(map(int.__eq__, a["signature"], b["signature"]))
        for a, b in zip(left, right)
    ]

    assert np.mean(match_counts) / minhash.hashes == pytest.approx(0.8, abs=0.01)
    assert min(match_counts) >= minhash.least_agreement
    assert all(set(a["bands"]) & set(b["bands"]) for a, b in zip(left, right))


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"shingle_words": 0}, {"hashes": 4}]
)
def test_minhash_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
