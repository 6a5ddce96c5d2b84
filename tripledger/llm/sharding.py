"""Partition a corpus into size-bounded shards using extendible hashing.

A document's bucket is determined by the leading bits of its id hash. All documents start in one
bucket, and a bucket splits on the next bit only if it exceeds the byte limit. As the corpus grows,
a document therefore stays in its shard or moves to one whose prefix extends the old one.

A bucket id is the hash prefix with a 1 bit prepended: 1 is the root, and 2n and 2n + 1 are the
children of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.joins import lookup_narrow
from tripledger.operators.positions import number_rows
from tripledger.operators.rows import union_by_name
from tripledger.runtime import staged

_HASH_BITS = 60
# Number of additional prefix bits resolved by each pass over the document sizes.
_BITS_PER_PASS = 12

# A document's bucket id at the maximum depth.
_HASH_ADDRESS_EXPR = f"shiftrightunsigned(xxhash64(doc_id), {64 - _HASH_BITS}) | {1 << _HASH_BITS} AS address"
_TEXT_SIZE_EXPR = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"


def _bucket_at(depth: int | str) -> str:
    return f"shiftright(address, {_HASH_BITS} - {depth})"


def build_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Build the directory (``bucket, depth, n_docs, bucket_bytes``) for ``doc_id, text`` rows.

    Each bucket holds at most ``max_bytes`` of UTF-8 text, unless all its rows share the same hash
    and it cannot be split.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    pending_docs = staged(docs.selectExpr(_HASH_ADDRESS_EXPR, _TEXT_SIZE_EXPR))
    leaf_dfs = []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        buckets = staged(
            _compute_bucket_sizes(pending_docs, min_depth, max_depth, max_bytes)
        )
        children = buckets.filter("splits").selectExpr(
            "explode(array(2 * bucket, 2 * bucket + 1))"
        )
        reachable = children.union(buckets.filter("depth = 0").select("bucket")).toDF(
            "bucket"
        )
        leaf_dfs.append(
            buckets.filter("NOT splits").join(reachable, "bucket", "left_semi")
        )

        oversized = buckets.filter(f"splits AND depth = {max_depth}").select("bucket")
        if oversized.isEmpty():
            break
        bucketed = pending_docs.withColumn("bucket", F.expr(_bucket_at(max_depth)))
        pending_docs = staged(
            lookup_narrow(bucketed, oversized, ["bucket"], "left_semi")
        )
    return staged(union_by_name(leaf_dfs).drop("splits"))


def _compute_bucket_sizes(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the size and ``splits`` flag of each non-empty bucket in the inclusive depth range."""
    deepest_buckets = doc_sizes.groupBy(F.expr(_bucket_at(max_depth))).agg(
        F.expr("count(*) AS n_docs"),
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("min(address) AS address"),
        F.expr("max(address) AS last_address"),
    )
    return (
        deepest_buckets.withColumn(
            "depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
        )
        .groupBy(F.expr(f"{_bucket_at('depth')} AS bucket"), "depth")
        .agg(
            F.expr("sum(n_docs) AS n_docs"),
            F.expr("sum(n_bytes) AS bucket_bytes"),
            F.expr(
                f"sum(n_bytes) > {max_bytes} AND min(address) < max(last_address) AS splits"
            ),
        )
    )


def assign_shards(docs: DataFrame, directory: DataFrame, max_bytes: int) -> DataFrame:
    """Add a ``shard`` column to ``docs`` by looking up each row's bucket in ``directory``.

    A shard is named ``h`` plus its prefix bits. Rows with the same id, including null, share a
    bucket; if it is oversized, they are split into suffixed overflow shards. Only a single-document
    shard can therefore exceed ``max_bytes``. Null text counts as zero bytes, and an existing
    ``shard`` column is replaced.
    """
    # Slots are indexed by a fixed-length prefix. A shallower bucket spans several slots, and the
    # rare deeper buckets share a slot to avoid doubling the whole directory.
    slot_depth = directory.count().bit_length()
    pad_bits = f"greatest({slot_depth} - depth, 0)"
    excess_bits = f"greatest(depth - {slot_depth}, 0)"
    first_slot = f"shiftleft(shiftright(bucket, {excess_bits}), {pad_bits})"
    slots = directory.selectExpr(
        f"explode(sequence({first_slot}, {first_slot} + shiftleft(1L, {pad_bits}) - 1)) AS slot",
        *("bucket", "depth", f"bucket_bytes > {max_bytes} AND n_docs > 1 AS overflows"),
    )
    hashed = docs.selectExpr(
        "struct(*) AS row",
        _HASH_ADDRESS_EXPR,
        _TEXT_SIZE_EXPR,
        "spark_partition_id() AS origin",
    )
    sharded = (
        lookup_narrow(
            hashed.withColumn("slot", F.expr(_bucket_at(slot_depth))), slots, ["slot"]
        )
        .filter(f"{_bucket_at('depth')} = bucket")
        .withColumn("shard", F.expr("'h' || substring(bin(bucket), 2)"))
    )
    if not slots.filter("overflows").isEmpty():
        overflow = _split_overflow_buckets(sharded.filter("overflows"), max_bytes)
        sharded = sharded.filter("NOT overflows").unionByName(overflow)
    return sharded.withColumn(
        "row", F.col("row").withField("shard", F.col("shard"))
    ).select("row.*")


def _split_overflow_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Group rows by power-of-two size class, assigning each shard as many as are sure to fit."""
    classified = df.withColumn(
        "size_class", F.expr("length(bin(greatest(n_bytes - 1, 0)))")
    )
    numbered = number_rows(classified, ["bucket", "size_class"], ["origin"], "number")
    overflow_index = (
        f"(number - 1) div greatest(shiftright({max_bytes}L, size_class), 1)"
    )
    shard_name = F.expr(f"concat_ws('-', shard, size_class, {overflow_index})")
    return numbered.withColumn("shard", shard_name).select(df.columns)


def write_shards(docs: DataFrame, folder: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Write ``docs`` to ``folder/shards/shard=<name>`` and the directory to ``folder/directory``.

    Returns:
        The written rows with their ``shard`` column. Empty input produces no shards.
    """
    directory = build_directory(docs, max_bytes)
    sharded = assign_shards(docs, directory, max_bytes)
    repartitioned = _repartition_by_shard(sharded, directory.count())
    repartitioned.write.parquet(f"{folder}/shards", partitionBy="shard")
    directory.write.parquet(f"{folder}/directory")
    return docs.sparkSession.read.schema(sharded.schema).parquet(f"{folder}/shards")


def _repartition_by_shard(sharded: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition by shard prefix bits, since hash partitioning on the name would cause skew."""
    depth = n_buckets.bit_length()
    prefix = (
        f"conv('0' || rpad(regexp_extract(shard, 'h([01]*)', 1), {depth}, '0'), 2, 10)"
    )
    overflow_hash = "hash(regexp_extract(shard, '-.*', 0))"
    partition_id = F.expr(
        f"int(pmod(bigint({prefix}) + {overflow_hash}, {1 << depth}))"
    )
    return sharded.repartitionById(1 << depth, partition_id)
