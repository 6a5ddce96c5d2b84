"""Connected components and parent chain traversal in a logarithmic number of iterations.

Each iteration is materialised as a table. A checkpoint would preserve Spark's size estimate, which
every join squares, until computing the estimate takes longer than the iteration itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.rows import lookup_join
from tripledger.runtime import checkpoint_reliably, staged


def find_linked_groups(memberships: DataFrame) -> DataFrame:
    """Group the nodes that are transitively connected by shared links.

    Each node is connected only to its link's minimum node, so a link shared by many nodes does not
    generate a quadratic number of edges.

    Args:
        memberships: rows of ``node`` (string, binary or integer) and ``link``, both non-null.

    Returns:
        ``node`` and its ``component``, the minimum node of its group. Nodes that share no link
        are omitted.
    """
    memberships = checkpoint_reliably(memberships.select("node", "link"))
    hubs = (
        memberships.groupBy("link")
        .agg(F.expr("min(node) AS hub"), F.expr("max(node) AS other"))
        .filter("hub <> other")
    )
    edges = lookup_join(memberships, hubs, ["link"]).selectExpr(
        "hub AS low", "node AS high"
    )
    return connected_components(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its connected component.

    Edges are ``low``, ``high`` pairs; self-loops are ignored. Each iteration hooks every node to
    its minimum neighbour and contracts the resulting trees to their roots, until no edges remain.
    Any two iterations eliminate at least half of the nodes.
    """
    edges = _distinct_edges(edges)
    node_components = roots = _hook_to_min_neighbours(edges)
    while not (
        edges := _distinct_edges(_replace_with_roots(edges, roots, "low", "high"))
    ).isEmpty():
        roots = _hook_to_min_neighbours(edges)
        node_components = staged(
            _replace_with_roots(node_components, roots, "component").unionByName(roots)
        )
    return (
        node_components.selectExpr("component AS node", "component")
        .distinct()
        .unionByName(node_components)
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )
    return staged(canonical_edges.filter("low <> high").distinct())


def _hook_to_min_neighbours(edges: DataFrame) -> DataFrame:
    """Trace each ``node`` with a smaller neighbour to its ``component`` via minimum neighbours."""
    parents = edges.groupBy(F.expr("high AS node")).agg(F.expr("min(low) AS parent"))
    return trace_to_roots(parents).selectExpr("node", "root AS component")


def _replace_with_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots, leaving unmatched nodes unchanged."""
    for name in columns:
        joined = lookup_join(df, roots.toDF(name, "_root"), [name], "left")
        df = joined.withColumn(name, F.coalesce("_root", name)).drop("_root")
    return df


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``node``, ``parent`` rows to ``node, root, depth`` by pointer jumping.

    A root is a node with no row of its own. Each jump doubles the distance covered. Nodes whose
    path leads to a cycle are omitted.
    """
    paths = staged(
        parents.selectExpr("node", "parent AS root", "1L AS depth", "false AS done")
    )
    unresolved_count = paths.count()
    while unresolved_count:
        paths = staged(_jump_pointers(_jump_pointers(paths)).hint("rebalance"))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT done").count()
        # Depths are contiguous, so if an iteration resolves no path, the rest all lead to cycles.
        if unresolved_count == previous_count:
            break
    return paths.filter("done").drop("done")


def _jump_pointers(paths: DataFrame) -> DataFrame:
    next_hops = paths.toDF("root", "next_root", "next_depth", "next_done")
    extended_paths = lookup_join(
        paths.filter("NOT done"), next_hops, ["root"], "left"
    ).selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_done, true) AS done",
    )
    return paths.filter("done").unionByName(extended_paths)
