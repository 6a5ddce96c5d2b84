"""XLSX export: one workbook per shard of a table, written by the executors.

Spark assigns rows to workbooks, sorts them and renders their cells. Each task only streams the
rendered rows into a zip file. A shard that exceeds the sheet row limit is split across multiple
workbooks, and therefore multiple tasks.

A workbook's path is derived from its shard, so re-exporting to a folder overwrites it. Every export
first records its paths in the ``_exports`` subfolder. This lets later exports distinguish
superseded workbooks, including those from interrupted runs, from unrelated files in the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger import filesystem
from tripledger.functions.spreadsheet import row_size_upper_bound, row_xml
from tripledger.operators.positions import number_rows
from tripledger.operators.rows import join_null_safe, union_by_name
from tripledger.sinks import xlsx
from tripledger.sinks.tables import write_table

# A sheet has 1,048,576 rows, one of which is the header.
MAX_SHEET_ENTRIES = 1_048_575

# Older spreadsheet programs cannot open ZIP64, so only sheets that might exceed this size use it.
_ZIP64_THRESHOLD_BYTES = 2_000_000_000

_EXPORTS = "_exports"


@dataclass(frozen=True)
class SheetSpec:
    """The name and contents of a workbook's sheet.

    Attributes:
        name: the sheet name, as an expression over the shard's columns.
        labels: the header row, as a string array expression over the shard's columns.
        columns: the columns to export; see `row_xml`.
        file_stem: the workbook's relative path without ``.xlsx``, as an expression over the
            shard's columns. Defaults to the shard key values. Additional workbooks for a shard
            are suffixed with ``~2`` and so on.
    """

    name: Column
    labels: Column
    columns: Sequence[str]
    file_stem: Column | None = None


def write_workbooks(
    rows: DataFrame,
    folder: str,
    sheet: SheetSpec,
    *,
    shard_by: Sequence[str],
    order_by: Sequence[str],
    shards: DataFrame | None = None,
    figures: Mapping[str, Column] | None = None,
    max_entries: int = MAX_SHEET_ENTRIES,
    keep_others: bool = False,
) -> DataFrame:
    """Write the rows as workbooks and return the manifest.

    Args:
        rows: the data to export. It is scanned more than once, so pass a materialized table.
        folder: the output folder, which must be accessible to all executors.
        sheet: the content of each workbook.
        shard_by: the shard key columns used to split rows into workbooks.
        order_by: the columns to sort by within a shard.
        shards: one row per shard with any additional columns that ``sheet`` needs. An empty shard
            gets a header-only workbook and null ``figures``.
        figures: additional aggregates to report per workbook.
        max_entries: the maximum number of data rows per workbook.
        keep_others: keep earlier exports in ``folder`` instead of superseding them.

    Returns:
        One row per workbook: ``shard_by``, ``book_no``, ``sheet``, ``entries``, ``figures`` and
        ``path``.
    """
    spark, figures = rows.sparkSession, figures or {}
    workbook_key = [*shard_by, "book_no"]
    export_schema = StructType([rows.schema[name] for name in sheet.columns])
    should_supersede = not keep_others and filesystem.exists(
        spark, f"{folder}/{_EXPORTS}"
    )

    def aggregate_by_workbook(df: DataFrame) -> DataFrame:
        return df.groupBy(*workbook_key).agg(
            F.count("*").alias("entries"),
            F.sum(row_size_upper_bound(export_schema)).alias("most_bytes"),
            *[aggregate.alias(name) for name, aggregate in figures.items()],
        )

    def record_export(workbooks: DataFrame) -> DataFrame:
        file = F.expr("file_stem || IF(book_no = 1, '', '~' || book_no) || '.xlsx'")
        return write_table(
            workbooks.withColumn("file", file), f"{folder}/{_EXPORTS}/{uuid.uuid4()}"
        )

    assigned_rows = rows.withColumn("book_no", F.lit(1))
    workbooks = record_export(
        _add_sheet_metadata(
            aggregate_by_workbook(assigned_rows), sheet, shard_by, shards
        )
    )
    oversized = workbooks.filter(f"entries > {max_entries}").drop(
        "book_no", "entries", "most_bytes"
    )
    if not oversized.isEmpty():
        # Only oversized shards need row numbers to assign their rows to workbooks.
        rows_to_split = join_null_safe(rows, oversized, shard_by, "left_semi")
        numbered_rows = number_rows(
            rows_to_split, shard_by, order_by, "_entry"
        ).withColumn(
            "book_no", F.expr(f"CAST((_entry - 1) DIV {max_entries} + 1 AS int)")
        )
        split_workbooks = join_null_safe(
            aggregate_by_workbook(numbered_rows), oversized.drop(*figures), shard_by
        )
        assigned_rows = union_by_name(
            [
                join_null_safe(assigned_rows, oversized, shard_by, "left_anti"),
                numbered_rows,
            ]
        )
        workbooks = record_export(
            workbooks.filter(f"entries <= {max_entries}").unionByName(split_workbooks)
        )

    write = partial(xlsx.write_partition, filesystem.qualify_path(spark, folder))
    rendered = _render_rows(
        workbooks, assigned_rows, export_schema, workbook_key, order_by
    )
    rendered.mapInArrow(write, "file string").write.save(format="noop", mode="append")
    manifest = workbooks.select(
        *workbook_key, "sheet", "entries", *figures, _path_column(folder)
    )
    if should_supersede:
        empty_superseded(folder, manifest)
    return manifest


def find_superseded_workbooks(folder: str, manifest: DataFrame) -> DataFrame:
    """Return the ``file`` and ``path`` of previously exported workbooks not in ``manifest``."""
    reader = manifest.sparkSession.read.schema("file string").option(
        "recursiveFileLookup", True
    )
    exported = reader.parquet(f"{folder}/{_EXPORTS}/*").select(
        "file", _path_column(folder)
    )
    return exported.join(manifest, "path", "left_anti").distinct()


def empty_superseded(folder: str, manifest: DataFrame) -> None:
    """Overwrite superseded workbooks with empty ones, so importing them creates no postings."""
    write = partial(
        xlsx.empty_partition, filesystem.qualify_path(manifest.sparkSession, folder)
    )
    emptied = find_superseded_workbooks(folder, manifest).mapInArrow(
        write, "file string"
    )
    emptied.write.save(format="noop", mode="append")


def _path_column(folder: str) -> Column:
    return F.concat(F.lit(f"{folder}/"), "file").alias("path")


def _add_sheet_metadata(
    workbooks: DataFrame,
    sheet: SheetSpec,
    shard_by: Sequence[str],
    shards: DataFrame | None,
) -> DataFrame:
    """Include empty shards and add each workbook's sheet name, header labels and file stem."""
    if shards is not None:
        workbooks = join_null_safe(shards, workbooks, shard_by, "left")
        workbooks = workbooks.fillna({"book_no": 1, "entries": 0, "most_bytes": 0})
    # URL-encoded values contain no tildes or parentheses, so shard file names cannot collide.
    values = [
        F.expr(f"coalesce(url_encode(string({name})), '(none)')") for name in shard_by
    ]
    default_stem = F.concat_ws("~", *values) if values else F.lit("Workbook")
    file_stem = default_stem if sheet.file_stem is None else sheet.file_stem
    return workbooks.withColumns(
        {"sheet": sheet.name, "labels": sheet.labels, "file_stem": file_stem}
    )


def _render_rows(
    workbooks: DataFrame,
    rows: DataFrame,
    export_schema: StructType,
    workbook_key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Render rows as ``xml``, grouped by workbook. Header rows carry metadata in ``book``."""
    headers = workbooks.selectExpr(
        *workbook_key,
        f"struct(file, sheet, entries, most_bytes > {_ZIP64_THRESHOLD_BYTES} AS zip64) AS _book",
        "labels AS _labels",
    )
    # Using a hash of the workbook key as the leading sort key makes the sort several times cheaper.
    workbook_window = Window.partitionBy(
        F.xxhash64(*workbook_key), *workbook_key
    ).orderBy(F.isnull("_book"), *order_by)
    header_xml = row_xml(headers.select("_labels").schema, "_row_no")
    xml = F.when(F.isnull("_book"), row_xml(export_schema, "_row_no")).otherwise(
        header_xml
    )
    return (
        union_by_name([headers, rows])
        .withColumn("_row_no", F.row_number().over(workbook_window).cast("string"))
        .select(F.col("_book").alias("book"), xml.alias("xml"))
    )
