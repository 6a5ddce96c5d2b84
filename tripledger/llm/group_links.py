"""Link similar members within groups of any size without materialising all pairs.

Each task finds the connected components of a bounded-size block by graph traversal and emits one
edge per member reached. A larger group is hash-partitioned into several blocks, and its most typical
member, the pivot, is replicated to each. Members connected to the pivot are thus connected across
all blocks, so a large cluster of near-duplicates takes linear work. Only the unresolved members,
those not connected to the pivot, are then compared with the other blocks, making the result exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.joins import lookup_narrow
from tripledger.llm.minhash import SimilarityPredicate
from tripledger.runtime import staged
from tripledger.task_files import register_pickle_by_value

ComparatorFactory = Callable[[pa.Array], SimilarityPredicate]

BLOCK_BYTES = 4 << 20
# Minimum size counted per member, which also bounds the number of members in a block.
_MIN_BYTES = 4 << 10

# Assigns each member to a block by hashing its node ID.
_BLOCK_ID_EXPR = "pmod(xxhash64(node), coalesce(blocks, 1))"


def link_within_groups(
    members_df: DataFrame,
    make_comparator: ComparatorFactory,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``node, leader`` edges with the same connectivity as all similar pairs in each group.

    Args:
        members_df: distinct rows of ``group``, ``node``, the ``content`` to compare, and a
            ``typicality`` score used only for pivot selection.
        make_comparator: builds a symmetric similarity predicate for the contents of one block.
        block_bytes: average content size per block. A task holds at most two blocks.
    """
    members_df = staged(members_df.select("group", "node", "content", "typicality"))
    num_blocks_expr = (
        f"ceil(sum(greatest(octet_length(content), {_MIN_BYTES})) / {block_bytes})"
    )
    large_groups_df = staged(
        members_df.groupBy("group")
        .agg(
            F.expr(f"{num_blocks_expr} AS blocks"),
            F.expr("max_by(node, typicality) AS pivot"),
        )
        .filter("blocks > 1")
    )
    blocks_df = lookup_narrow(
        members_df, large_groups_df, ["group"], "left"
    ).selectExpr(
        "group",
        f"explode(IF(node <=> pivot, sequence(0, blocks - 1), array({_BLOCK_ID_EXPR}))) AS block",
        *("node", "content", "pivot", "node AS side"),
    )
    edges_df = staged(_assign_block_leaders(blocks_df, ["block"], make_comparator))
    unresolved_keys_df = edges_df.filter("leader <> pivot").select("group", "node")
    if unresolved_keys_df.count():
        unresolved_df = staged(
            lookup_narrow(
                members_df, unresolved_keys_df, ["group", "node"], "left_semi"
            )
        )
        block_counts_df = unresolved_df.groupBy("group").agg(
            F.expr(f"{num_blocks_expr} AS stray_blocks")
        )
        block_pairs_df = _build_block_pairs(
            unresolved_df,
            members_df,
            staged(block_counts_df.join(large_groups_df, "group")),
        )
        edges_df = edges_df.unionByName(
            _assign_block_leaders(
                block_pairs_df, ["block", "stray_block"], make_comparator
            )
        )
    return edges_df.filter("node <> leader").select("node", "leader")


def _build_block_pairs(
    unresolved_df: DataFrame, members_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Pair each block of unresolved members with each block of its group."""
    left_df = lookup_narrow(unresolved_df, groups_df, ["group"]).selectExpr(
        "group",
        f"explode(array_remove(sequence(0, blocks - 1), {_BLOCK_ID_EXPR})) AS block",
        "pmod(xxhash64(group, node), stray_blocks) AS stray_block",
        *("node", "content", "pivot", "0L AS side"),
    )
    right_df = lookup_narrow(members_df, groups_df, ["group"]).selectExpr(
        "group",
        f"{_BLOCK_ID_EXPR} AS block",
        "explode(sequence(0, stray_blocks - 1)) AS stray_block",
        *("node", "content", "pivot", "1L AS side"),
    )
    return left_df.unionByName(right_df)


def _assign_block_leaders(
    df: DataFrame, block_keys: list[str], make_comparator: ComparatorFactory
) -> DataFrame:
    """Assign each row the ``leader`` of its component in the block: the pivot, else the smallest node."""

    def label_components(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        order = np.lexsort([nodes, nodes != block["pivot"][0].as_py()])
        is_similar = make_comparator(block["content"].combine_chunks())
        leaders = nodes[
            _find_component_leaders(order, block["side"].to_numpy(), is_similar)
        ]
        return block.select(["group", "node", "pivot"]).append_column(
            "leader", pa.array(leaders)
        )

    return df.groupBy("group", *block_keys).applyInArrow(
        label_components, "group long, node long, pivot long, leader long"
    )


def _find_component_leaders(
    order: np.ndarray, sides: np.ndarray, is_similar: SimilarityPredicate
) -> np.ndarray:
    """Map each row to its component's first row in ``order``, using only edges between different sides."""
    leaders, unvisited = np.arange(len(order)), order
    while len(unvisited) > 1:
        leader, unvisited = unvisited[0], unvisited[1:]
        frontier = [leader]
        while frontier and len(unvisited):
            row = frontier.pop()
            candidates = unvisited[sides[unvisited] != sides[row]]
            neighbours = candidates[is_similar(row, candidates)]
            if len(neighbours):
                leaders[neighbours] = leader
                unvisited = unvisited[leaders[unvisited] != leader]
                frontier.extend(neighbours)
    return leaders


register_pickle_by_value(__name__)
