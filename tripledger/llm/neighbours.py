"""Approximate nearest neighbour search by Euclidean distance, using a distributed kd-tree.

The top-level tree is fitted on a sample of the projected vectors and partitions the space into
cells. Each row is assigned to a cell, oversized cells are hash-partitioned into shards, and each
shard gets a local kd-tree. A query first probes one shard of its own cell. The resulting search
radius determines which other cells to probe, using the same chi-square test as the local search.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.joins import lookup_narrow
from tripledger.llm.kdtree import KdTree
from tripledger.llm.projected_search import ProjectedSearch, as_matrix
from tripledger.runtime import staged

_SHARD_KEY = ["cell", "part"]
# Fewer samples per cell would give unreliable split points.
_MIN_SAMPLES_PER_CELL = 32


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: ProjectedSearch = ProjectedSearch(),
    shard_rows: int = 1 << 14,
    sample_rows: int = 1 << 16,
) -> DataFrame:
    """Find the approximate k nearest ``vectors`` for each row of ``queries``.

    A query never matches its own id, and returns all other rows if there are at most k. Rows are
    dropped if the id is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either
    input is empty.

    Args:
        vectors: The ``vec_id, embedding`` rows to index.
        queries: The ``vec_id, embedding`` rows to find neighbours for.
        search: Search settings, including the number of neighbours and the confidence level.
        shard_rows: Approximate maximum number of vectors, and of queries, per task.
        sample_rows: Maximum number of projected points used to fit the top-level tree.

    Returns:
        ``query_id``, ``rank`` (1-based, ties broken by ascending id), ``vec_id`` and ``score``
        (the exact distance).
    """
    vectors = staged(_select_valid_vectors(vectors))
    cell_tree = _fit_cells(vectors, search, shard_rows, sample_rows)

    @F.arrow_udf("long")
    def assign_cell(vector: pa.Array) -> pa.Array:
        return pa.array(cell_tree.leaf_of(search.project(as_matrix(vector))))

    @F.arrow_udf("array<long>")
    def find_candidate_cells(vector: pa.Array, radius: pa.Array) -> pa.Array:
        matrix = as_matrix(vector)
        distance_bounds = map(search.reach, matrix, radius.to_numpy())
        return pa.array(
            map(cell_tree.leaves_within, search.project(matrix), distance_bounds)
        )

    vectors = staged(vectors.withColumn("cell", assign_cell("vector")))
    shard_counts = staged(
        vectors.groupBy("cell").agg(F.expr(f"ceil(count(*) / {shard_rows}) AS parts"))
    )
    shard_index = F.expr("pmod(xxhash64(vec_id), parts)")
    shards = lookup_narrow(vectors, shard_counts, ["cell"]).withColumn(
        "part", shard_index
    )

    # Both search passes must use the same cell for a query that lies exactly on a split boundary.
    queries = staged(
        _select_valid_vectors(queries).withColumn("home", assign_cell("vector"))
    )
    initial_probes = lookup_narrow(
        queries.withColumnRenamed("home", "cell"), shard_counts, ["cell"]
    )
    initial_probes = initial_probes.withColumns(
        {"part": shard_index, "radius": F.lit(float("inf"))}
    )
    initial_matches = staged(_search_shards(shards, initial_probes, search, shard_rows))

    radii = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.expr(f"IF(count(*) = {search.k}, max(score), NULL) AS radius")
    )
    query_cells = staged(
        queries.join(radii, "vec_id", "left")
        .fillna({"radius": float("inf")})
        .withColumn("cells", find_candidate_cells("vector", "radius"))
    ).withColumn("cell", F.explode("cells"))
    extra_probes = (
        lookup_narrow(query_cells, shard_counts, ["cell"])
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .filter((F.col("cell") != F.col("home")) | (F.col("part") != shard_index))
    )
    matches = initial_matches.unionByName(
        _search_shards(shards, extra_probes, search, shard_rows)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= search.k)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("bigint(vec_id)", "CAST(embedding AS array<double>) AS vector")
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x <> 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _fit_cells(
    vectors: DataFrame, search: ProjectedSearch, shard_rows: int, sample_rows: int
) -> KdTree:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = search.project(as_matrix(batch["vector"]))
            yield pa.record_batch({"draw": batch["draw"], "point": list(points)})

    sample_fraction = min(sample_rows / max(vectors.count(), 1), 1)
    sample = (
        vectors.selectExpr(
            "shiftrightunsigned(xxhash64(vec_id), 1) / pow(2, 63) AS draw", "vector"
        )
        .filter(F.col("draw") <= sample_fraction)
        .mapInArrow(project_batches, "draw double, point array<double>")
        .orderBy("draw")
        .limit(sample_rows)
    )
    points = as_matrix(sample.toArrow()["point"], search.projections)
    return KdTree(
        points, leaf_size=max(shard_rows * sample_fraction, _MIN_SAMPLES_PER_CELL)
    )


def _search_shards(
    shards: DataFrame, probes: DataFrame, search: ProjectedSearch, block_rows: int
) -> DataFrame:
    """Search each shard for the queries routed to it, replicating the shard per query block."""
    block_counts = staged(
        probes.groupBy(_SHARD_KEY).agg(
            F.expr(f"ceil(count(*) / {block_rows}) AS blocks")
        )
    )
    query_blocks = lookup_narrow(probes, block_counts, _SHARD_KEY).selectExpr(
        "array(cell, part, pmod(xxhash64(part, vec_id), blocks)) AS task",
        *("vec_id", "vector", "radius"),
    )
    shard_replicas = lookup_narrow(shards, block_counts, _SHARD_KEY).selectExpr(
        "explode(transform(sequence(0, blocks - 1), block -> array(cell, part, block))) AS task",
        *("vec_id", "vector"),
    )
    return (
        query_blocks.groupBy("task")
        .cogroup(shard_replicas.groupBy("task"))
        .applyInArrow(
            lambda queries, shard: search.search_shard(queries, shard),
            "query_id long, vec_id long, score double",
        )
    )
