"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
aggregation with a map-side combine, followed by a join that Spark can split, so no task collects
all neighbours of a high-degree node. Every iteration is materialised to shared storage, so losing
an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.rows import lookup_join
from tripledger.runtime import staged


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each ``node`` linked to another, with the smallest reachable id as its ``component``.

    Args:
        raw_edges: two columns of non-null node ids; direction and duplicates are ignored.
    """
    edges = staged(
        raw_edges.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.toDF("node", "component").unionByName(roots)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).toDF("low", "smallest")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["high"])
        .selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    is_unconverged = F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    return (
        endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").count() == 0
    )
