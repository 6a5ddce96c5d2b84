"""Hotel statement cleaning: translate headers to English and drop empty columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.headers import ENGLISH_NAMES
from tripledger.intake.checks import english_headers_sql
from tripledger.operators.rows import lookup_join
from tripledger.sinks.workbooks import SheetSpec, write_workbooks
from tripledger.sources.records import numbered_cells, null_if_missing

CLEAN_SHEET = "Sheet1"


def _with_english_names(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr("*", f"{english_headers_sql(ENGLISH_NAMES)} AS names")


def clean_statements(parsed: DataFrame) -> DataFrame:
    """Clean each file independently and return ``file_id, record_no, cells``.

    Record 0 holds the names of the retained columns. Files without records produce no rows.
    ``parsed`` is read more than once, so it should be cached.
    """
    records = numbered_cells(parsed, ["file_id"])
    # Explode the cells so the check uses codegen; a lambda over the array would be interpreted.
    non_empty_cols = (
        records.selectExpr("file_id", "posexplode_outer(cells) AS (place, cell)")
        .selectExpr(
            "file_id", f"IF({null_if_missing('cell')} IS NULL, NULL, place) AS place"
        )
        .distinct()
        .groupBy("file_id")
        .agg(F.expr("sort_array(collect_list(place)) AS kept"))
    )
    header_rows = _with_english_names(parsed.filter("size(records) > 0")).selectExpr(
        "file_id", "0 AS record_no", "names AS cells"
    )
    cell = "get(cells, place)"
    cells_expr = f"transform(kept, place -> IF(record_no = 0, {cell}, {null_if_missing(cell)})) AS cells"
    # Keep the records on the left of a left outer join so that Spark never broadcasts them.
    return lookup_join(
        header_rows.unionByName(records), non_empty_cols, ["file_id"], "left"
    ).selectExpr("file_id", "record_no", cells_expr)


def name_collisions(parsed: DataFrame) -> DataFrame:
    """Find headers in a file that map to the same English name; return ``file_id, name, headers``."""
    header_groups = """transform(array_remove(array_distinct(names), ''), name -> named_struct(
        'name', name, 'headers', filter(headers, (header, place) -> names[place] = name)))"""
    return _with_english_names(parsed).selectExpr(
        "file_id",
        f"""inline(IF(size(array_distinct(names)) < size(names),
                      filter({header_groups}, one -> size(one.headers) > 1), NULL))""",
    )


def write_clean_workbooks(cleaned: DataFrame, folder: str) -> DataFrame:
    """Write each statement from `clean_statements` as a workbook and return the manifest."""
    return write_workbooks(
        cleaned.filter("record_no > 0"),
        folder,
        SheetSpec(F.lit(CLEAN_SHEET), F.col("names"), ["cells"]),
        shard_by=["file_id"],
        order_by=["record_no"],
        shards=cleaned.filter("record_no = 0").selectExpr("file_id", "cells AS names"),
    )
