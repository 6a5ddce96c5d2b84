"""Read statement files by path.

Use this module for an explicit list of files, or for files too large to fit in a single row. To
read entire upload directories with a status for each file, see `tripledger.sources.inbox`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_INVOICE, Feed
from tripledger.functions.aggregates import row_count
from tripledger.headers import CARD_NUMERIC_COLUMNS, ENGLISH_NAMES
from tripledger.operators.columns import (
    parse_comma_amounts,
    drop_blank_columns,
    drop_null_columns,
    profile_columns,
    replace_in_headers,
    translate_headers,
)
from tripledger.operators.ordering import RowOrder
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.record_runs import match_files, read_record_chunks
from tripledger.sources.records import (
    cell_count,
    detect_parse_error,
    split_cells,
    null_if_missing,
)

# Rows are ordered by the file's position in the input, then by split, then by position in the split.
STATEMENT_ORDER = RowOrder(
    columns=("file_no", "split_start", "row_no"), blocks=("file_no", "split_start")
)


def read_statements(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    multi_line: bool = True,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read statement files in the given order and union them by header, with all cells as strings.

    The `STATEMENT_ORDER` columns come first. If a file has duplicate column names, the first is
    used, and unnamed columns are dropped. A name that differs from an earlier one only in case
    would be ambiguous to Spark, so it gets a trailing ``_``.

    Args:
        spark: the Spark session.
        paths: file paths, or glob patterns that are expanded in name order. A file listed twice is
            read twice.
        multi_line: allow line breaks inside quotes. Disable this to split a large file across
            multiple tasks.
        column_names: a mapping from header to column name; unmapped headers are unchanged.

    Raises:
        ValueError: if a file has no header, an unclosed quote or a record with too many cells. The
            message includes the file's path.
    """
    chunks_df = checkpoint_reliably(
        read_record_chunks(match_files(spark, paths), splittable=not multi_line)
    )
    _require_readable(chunks_df)
    headers = F.expr(split_cells("header"))
    if column_names:
        name_map = F.map_from_arrays(
            F.lit(list(column_names)), F.lit(list(column_names.values()))
        )
        headers = F.transform(
            headers, lambda header: F.coalesce(name_map[header], header)
        )
    chunks_df = chunks_df.withColumn("names", headers)

    names = _collect_column_names(chunks_df)
    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in names]
    )
    values_expr = (
        f"transform(places, place -> {null_if_missing('get(cells, place)')}) AS values"
    )
    return (
        chunks_df.withColumn("places", positions.cast("array<int>"))
        .selectExpr(
            "file_no",
            "split_start",
            "places",
            "posexplode(records) AS (row_no, record)",
        )
        .selectExpr("*", f"{split_cells('record')} AS cells")
        .selectExpr("*", values_expr)
        .selectExpr(
            *STATEMENT_ORDER.columns,
            *[f"values[{index}]" for index in range(len(names))],
        )
        .toDF(
            *_disambiguate_names(
                [*STATEMENT_ORDER.columns, *names], (column_names or {}).values()
            )
        )
    )


def _require_readable(chunks_df: DataFrame) -> None:
    error_expr = detect_parse_error(
        "array_prepend(records, header)", cell_count("header")
    )
    (first_error,) = chunks_df.selectExpr(f"min(path || ': ' || {error_expr})").first()
    if first_error:
        raise ValueError(f"Cannot read {first_error}")


def _collect_column_names(chunks_df: DataFrame) -> list[str]:
    """Return the column names of all files in first-seen order, collecting one row per name."""
    positions_df = (
        chunks_df.selectExpr("file_no", "posexplode(names) AS (place, name)")
        .filter("name <> ''")
        .groupBy("name")
        .agg(F.expr("min(struct(file_no, place)) AS first"))
    )
    return [
        row.name for row in sorted(positions_df.collect(), key=lambda row: row.first)
    ]


def _disambiguate_names(names: Sequence[str], preferred: Collection[str]) -> list[str]:
    """Append ``_`` to resolve case-insensitive collisions, never changing ``preferred`` names."""
    seen = {name.lower() for name in preferred}
    unique_names = []
    for name in names:
        while name not in preferred and name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def read_statement(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Read a single statement file with its original headers; see `read_statements`."""
    return read_statements(spark, [path], multi_line=multi_line)


def load_feed(
    feed: Feed, spark: SparkSession, paths: Sequence[str], *, multi_line: bool = True
) -> DataFrame:
    """Load statement files as input lines for the feed's journal, in `STATEMENT_ORDER`.

    Columns the feed doesn't define keep their original headers, with the feed's synonyms applied.
    """
    name_map = {
        header: column for column in feed.headers for header in feed.headers_of(column)
    }
    lines = read_statements(spark, paths, multi_line=multi_line, column_names=name_map)
    return replace_in_headers(lines, feed.synonyms)


def load_card(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load card statements, parsing amounts and the VAT rate as numbers."""
    return parse_comma_amounts(load_feed(CARD, spark, paths), CARD_NUMERIC_COLUMNS)


def load_hotel_invoice(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load hotel invoice statements as string columns with English names."""
    return load_feed(HOTEL_INVOICE, spark, paths)


def load_hotel_expense(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load hotel expense statements as string columns with English names."""
    return load_feed(HOTEL_EXPENSE, spark, paths)


def statement_columns(statement: DataFrame) -> list[str]:
    """Return the source column names, excluding the ordering columns."""
    return [name for name in statement.columns if name not in STATEMENT_ORDER.columns]


def compute_load_stats(statements: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row counting ``files`` (including header-only ones), ``columns`` and ``lines``."""
    return statements.agg(
        F.lit(match_files(statements.sparkSession, paths).count()).alias("files"),
        F.lit(len(statement_columns(statements))).alias("columns"),
        row_count("lines"),
    )


def clean_statement(statement: DataFrame) -> DataFrame:
    """Drop a hotel statement's all-null and all-``''`` columns and translate headers to English.

    Raises:
        ValueError: if two of the remaining headers have the same English name.
    """
    profile = checkpoint_reliably(
        profile_columns(statement, statement_columns(statement))
    )
    cleaned_df = drop_blank_columns(drop_null_columns(statement, profile), profile)
    return translate_headers(cleaned_df, ENGLISH_NAMES)
