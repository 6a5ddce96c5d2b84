"""Tests for nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tripledger.llm import queries
from tripledger.llm.kdtree import KdTree
from tripledger.llm.neighbours import find_nearest_neighbours
from tripledger.llm.projected_search import ProjectedSearch


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df, "vector", "cell", "score", "rank")


def validate_and_compute_recall(neighbours, matrix: np.ndarray, query_ids) -> float:
    """Assert that all scores and ranks are correct, then return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(distances[ids], rel=1e-12)
        assert ids == sorted(set(ids), key=lambda vec_id: (distances[vec_id], vec_id))
        hits += len(set(ids) & set(distances.argsort(kind="stable")[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 500])
def test_kdtree_yields_all_points_in_distance_order(count):
    points = np.random.default_rng(count).integers(0, 6, (count, 3)).astype(float)
    query = np.array([2.0, 9.0, 2.5])
    tree = KdTree(points, leaf_size=2)
    distances = ((points - query) ** 2).sum(axis=1)
    indices, actual_distances = map(
        np.concatenate, zip(*tree.nearest_first(query, step=7))
    )

    assert sorted(indices) == list(range(count))
    assert actual_distances.tolist() == distances[indices].tolist() == sorted(distances)
    assert set(tree.leaf_of(points[distances <= 30])) <= set(
        tree.leaves_within(query, 30)
    )


@pytest.mark.parametrize(
    ("degrees", "confidence", "quantile"),
    [(1, 0.95, 3.841), (8, 0.99, 20.090), (15, 0.9, 22.307)],
)
def test_critical_ratio_matches_chi_square_quantile(degrees, confidence, quantile):
    search = ProjectedSearch(projections=degrees, confidence=confidence)
    assert search.critical_ratio == pytest.approx(quantile, abs=1e-3)


def test_search_stops_early_when_neighbours_are_close(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.05, (10_000, 32)
    )
    shard = pa.table({"vec_id": np.arange(len(matrix)), "vector": list(matrix)})
    candidates = []
    nearest_first = KdTree.nearest_first

    def nearest_first_spy(tree, point, step):
        for indices, distances in nearest_first(tree, point, step):
            candidates.extend(indices)
            yield indices, distances

    monkeypatch.setattr(KdTree, "nearest_first", nearest_first_spy)
    neighbours = ProjectedSearch().search_shard(
        shard[:1].append_column("radius", [[np.inf]]), shard
    )
    assert set(neighbours["vec_id"].to_pylist()) < set(range(1, 50))
    assert len(candidates) < 1000


def test_recall_across_shards_with_clustered_and_skewed_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    matrix[1::3] = rng.normal(size=(10, 24)).repeat(100, axis=0) + matrix[1::3] / 20
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    rows = find_nearest_neighbours(
        vectors_df, queries_df, shard_rows=150, sample_rows=999
    ).collect()
    assert validate_and_compute_recall(rows, matrix, range(0, 3000, 10)) >= 0.97
    assert validate_and_compute_recall(rows, matrix, range(0, 3000, 30)) == 1


def test_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (3, [9.0, 9.0]),
        (2, [3.0]),
    ]
    df = make_vectors_df(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 0.1]), *valid_rows]
    )
    result_df = find_nearest_neighbours(
        df, df.filter("NOT vec_id <=> 2 AND NOT vec_id <=> 3")
    )
    assert collect_sorted(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert find_nearest_neighbours(vectors_df, empty_df).collect() == []
    assert find_nearest_neighbours(empty_df, vectors_df).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    neighbours = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        validate_and_compute_recall(neighbours, matrix, range(0, len(matrix), 100))
        >= 0.9
    )
