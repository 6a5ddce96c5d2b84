"""Union the files of each batch into one table, preserving unrecognised columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import case_by_feed
from tripledger.intake.checks import loader_names, unreadable_files
from tripledger.operators.rows import lookup_join, union_by_name
from tripledger.runtime import staged
from tripledger.sources.records import numbered_cells, null_if_missing

_BATCH_KEY = ["batch_id", "feed"]


def union_batch_files(parsed: DataFrame) -> DataFrame:
    """Union each batch's records by column name, rejecting batches that contain a corrupt file.

    Duplicate column names are matched across files by occurrence index. ``parsed`` is read more
    than once, so it should be cached.

    Returns:
        ``batch_id, feed, file_id, record_no, cells, error``. Record 0 of a batch's first file is
        the header, with columns in order of first appearance. A rejected batch has only a record 0
        for each corrupt file, with ``error`` set.
    """
    corrupt_files = unreadable_files(parsed)
    occurrence_index = "size(filter(slice(names, 1, place), other -> other = name))"
    files = parsed.withColumn("names", case_by_feed(loader_names)).withColumn(
        "own",
        F.expr(
            f"transform(names, (name, place) -> struct(name, {occurrence_index} AS k))"
        ),
    )
    batch_schemas = staged(
        files.selectExpr(*_BATCH_KEY, "file_id", "posexplode(own) AS (place, column)")
        .groupBy(*_BATCH_KEY, "column")
        .agg(F.expr("min(struct(file_id, place)) AS first"))
        .groupBy(*_BATCH_KEY)
        .agg(
            F.expr("min(first.file_id) AS first_file_id"),
            F.expr("sort_array(collect_list(struct(first, column))).column AS columns"),
        )
        .join(corrupt_files.select(*_BATCH_KEY).distinct(), _BATCH_KEY, "left_anti")
    )
    mapped_files = lookup_join(files, batch_schemas, _BATCH_KEY).withColumn(
        "places", F.expr("transform(columns, one -> int(array_position(own, one)) - 1)")
    )
    aligned_cells = (
        f"transform(places, place -> {null_if_missing('get(cells, place)')}) AS cells"
    )
    file_key = [*_BATCH_KEY, "file_id"]
    return union_by_name(
        [
            numbered_cells(mapped_files, [*file_key, "places"]).selectExpr(
                *file_key, "record_no", aligned_cells
            ),
            batch_schemas.selectExpr(
                *_BATCH_KEY,
                "first_file_id AS file_id",
                "0 AS record_no",
                "columns.name AS cells",
            ),
            corrupt_files.selectExpr(*file_key, "0 AS record_no", "reason AS error"),
        ]
    )
