"""Nearest neighbour search within a shard, using Gaussian random projections and a chi-square test.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). The Gaussian distribution is 2-stable, so under m
projections the ratio of projected to true squared distance is chi-square distributed with m degrees
of freedom. Candidates are verified in order of projected distance. The search terminates early once
any row closer than the current k-th neighbour would have been found with high probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tripledger.llm.kdtree import KdTree
from tripledger.task_files import register_pickle_by_value

_LEAF_ROWS = 128
# Number of candidates verified between early-termination checks.
_VERIFIED_ROWS = 256
# Projections of equal vectors can differ by floating-point error. Relative to the squared norm.
_ROUNDING_TOLERANCE = 1e-20


def chi_square_cdf(x: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF at ``x``, which must be positive."""
    half_x, shape = x / 2, degrees_of_freedom / 2
    terms = range(int(x) + 50)
    return sum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in terms
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack lists of doubles into a matrix, zero-padded to the longest and at least ``min_width``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class ProjectedSearch:
    """Approximate k-nearest-neighbour search using random projections.

    Attributes:
        k: Number of neighbours per query.
        projections: Number of projected dimensions indexed by the kd-trees.
        confidence: Minimum probability of finding each true neighbour, and therefore a lower
            bound on expected recall.
        seed: Random seed for the projection matrix.
    """

    k: int = 10
    projections: int = 8
    confidence: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if self.k < 1 or self.projections < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "k and projections must be positive, and confidence lie in (0, 1)."
            )

    @cached_property
    def critical_ratio(self) -> float:
        """The chi-square quantile at ``confidence``, found by bisection."""
        low, high = 0.0, 100.0 + 10 * self.projections
        while high - low > 1e-9:
            mid = (low + high) / 2
            is_below = chi_square_cdf(mid, self.projections) < self.confidence
            low, high = (mid, high) if is_below else (low, mid)
        return high

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the random projection. Zero-padding the vectors does not change the result."""
        shape = (vectors.shape[1], self.projections)
        return vectors @ np.random.default_rng(self.seed).standard_normal(shape)

    def reach(self, query: np.ndarray, radius: float) -> float:
        """Return the projected squared distance cutoff for a k-th neighbour at ``radius``."""
        return self.critical_ratio * radius**2 + _ROUNDING_TOLERANCE * (query @ query)

    def search_shard(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's k nearest rows within its ``radius`` as ``query_id, vec_id, score``."""
        matrix = as_matrix(
            pa.chunked_array(queries["vector"].chunks + shard["vector"].chunks)
        )
        query_vectors, vectors = matrix[: len(queries)], matrix[len(queries) :]
        # Sort by id so that task retries build the same tree and return the same rows.
        order = shard["vec_id"].to_numpy().argsort()
        ids, vectors = shard["vec_id"].to_numpy()[order], vectors[order]
        tree = KdTree(self.project(vectors), _LEAF_ROWS)

        def find_top_k(
            query_id: int, query: np.ndarray, point: np.ndarray, radius: float
        ) -> tuple:
            best_ids = np.empty(0, np.int64)
            best_distances = np.empty(0)
            for rows, projected_distances in tree.nearest_first(point, _VERIFIED_ROWS):
                if projected_distances[0] > self.reach(query, radius):
                    break
                diffs = vectors[rows] - query
                distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
                is_candidate = (distances <= radius) & (ids[rows] != query_id)
                if is_candidate.any():
                    best_ids = np.concatenate([best_ids, ids[rows[is_candidate]]])
                    best_distances = np.concatenate(
                        [best_distances, distances[is_candidate]]
                    )
                    top_k = np.lexsort([best_ids, best_distances])[: self.k]
                    best_ids = best_ids[top_k]
                    best_distances = best_distances[top_k]
                    radius = (
                        best_distances[-1] if len(best_distances) == self.k else radius
                    )
            return np.full(len(best_distances), query_id), best_ids, best_distances

        query_ids = queries["vec_id"].to_numpy()
        radii = queries["radius"].to_numpy()
        results = map(
            find_top_k, query_ids, query_vectors, self.project(query_vectors), radii
        )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


register_pickle_by_value(__name__)
