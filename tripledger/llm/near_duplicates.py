"""Near-duplicate detection using MinHash LSH, verified by exact Jaccard similarity.

1. Sketch the texts in one pass. Documents with identical shingle sets collapse into one node.
2. Compare the signatures of nodes that share an LSH bucket, and merge matches into candidate groups.
3. Re-read only the candidates' texts and compare their full shingle sets within each group.
4. Compute the connected components of the verified edges to get the final groups.

Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are compared by their
64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.components import find_connected_components
from tripledger.llm.group_links import BLOCK_BYTES, link_within_groups
from tripledger.llm.joins import lookup_narrow
from tripledger.llm.minhash import SKETCH_TYPE, MinHash
from tripledger.llm.texts import make_text_udf
from tripledger.operators.rows import lookup_join
from tripledger.runtime import staged

# Composite key that distinguishes rows with duplicate ids by text and sorts by id, nulls last.
_ROW_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS row_key"
)

# Bytes of text per sketch batch, sized so that the shingles should fit in the CPU cache.
_SKETCH_BYTES = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Label each ``doc_id, text`` row with the smallest id in its component of near duplicates.

    Each input row is matched on its own text and produces one output row, even if its id is null
    or duplicated. A component id is null only if the component has no non-null id. Null texts and
    texts with no words never match. Texts are compared without truncation, and the threshold is
    inclusive. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true if the two ids are equal).
    """
    return _assign_canonical_keys(docs, minhash, block_bytes).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row_key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate each group from `find_near_duplicate_groups` to the row with the smallest id.

    Ties on id are broken by text hash. If both id and text are equal, an arbitrary row is kept.
    All other columns pass through unchanged, regardless of their names and values.
    """
    duplicate_keys = staged(
        _assign_canonical_keys(docs, minhash, block_bytes)
        .groupBy("row_key")
        .agg(F.expr("count(*) AS copies"), F.expr("any(row_key = keeper) AS stays"))
        .filter("copies > 1 OR NOT stays")
    )
    keyed_rows = docs.selectExpr("struct(*) AS row", _ROW_KEY)
    unique_rows = lookup_narrow(keyed_rows, duplicate_keys, ["row_key"], "left_anti")
    tied_rows = lookup_narrow(
        keyed_rows, duplicate_keys.filter("stays"), ["row_key"], "left_semi"
    )
    return unique_rows.unionByName(tied_rows.dropDuplicates(["row_key"])).select(
        "row.*"
    )


def _assign_canonical_keys(
    docs: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and ``keeper`` (its group's smallest key)."""
    texts = docs.selectExpr(_ROW_KEY, "text")
    sketch_udf = make_text_udf(minhash.sketch, SKETCH_TYPE, _SKETCH_BYTES)
    sketches = staged(
        texts.withColumn("sketch", sketch_udf("text")).select("row_key", "sketch.*")
    )
    nodes = staged(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.expr("min(row_key) AS row_key"),
            F.expr("count(*) AS copies"),
            F.expr("first(signature) AS signature"),
            F.expr("first(bands) AS bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    candidate_groups = staged(_build_candidate_groups(nodes, minhash, block_bytes))
    candidate_texts = lookup_narrow(
        texts.toDF("row_key", "content"), candidate_groups, ["row_key"]
    )
    edges = link_within_groups(
        candidate_texts.dropDuplicates(["node"]), minhash.compare_texts, block_bytes
    )
    canonical_keys = staged(
        _select_canonical_keys(nodes, find_connected_components(edges))
    )
    return lookup_narrow(sketches, canonical_keys, ["digest"], "left").selectExpr(
        "row_key", "n_shingles", "coalesce(keeper, row_key) AS keeper"
    )


def _build_candidate_groups(
    nodes: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return ``node, row_key, typicality, group`` for nodes that pass the signature filter."""
    node_bands = nodes.selectExpr("node", "explode(bands) AS group")
    # Very similar texts collide in most bands, so search buckets with identical members only once.
    buckets = staged(
        node_bands.groupBy("group")
        .agg(F.expr("count(*) AS size"), F.expr("bit_xor(xxhash64(node)) AS members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.expr("min(group) AS group"), F.expr("sum(size) AS company"))
        .select("group", "company")
    )
    bucketed = staged(lookup_narrow(node_bands, buckets, ["group"]))
    # Score nodes by total bucket size: the source of the copies is in each band's largest bucket.
    centrality = bucketed.groupBy("node").agg(F.expr("sum(company) AS typicality"))
    candidates = staged(
        nodes.select("node", "row_key", "signature").join(centrality, "node")
    )

    members = lookup_join(bucketed, candidates, ["node"]).withColumnRenamed(
        "signature", "content"
    )
    edges = link_within_groups(members, minhash.compare_signatures, block_bytes)
    return candidates.drop("signature").join(
        find_connected_components(edges).toDF("node", "group"), "node"
    )


def _select_canonical_keys(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-row group to the group's canonical row key, ``keeper``."""
    duplicate_nodes = staged(
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "row_key", "coalesce(component, node) AS component")
    )
    canonical_keys = duplicate_nodes.groupBy("component").agg(
        F.expr("min(row_key) AS keeper")
    )
    return lookup_join(duplicate_nodes, canonical_keys, ["component"]).select(
        "digest", "keeper"
    )
