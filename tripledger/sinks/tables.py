"""Plain Parquet tables and lossless CSV exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger import filesystem
from tripledger.functions.text import quoted

# Exports are UTF-8 with a header. An empty field is null, and "" is the empty string.
_CSV_DIALECT = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame that reads it back.

    Sort order is preserved across CSV files read in file name order. Fails if ``path`` exists;
    use a `Store` for tables that are written more than once.
    """
    options = _CSV_DIALECT if file_format == "csv" else {}
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        path
    )
    if file_format == "csv":
        make_names_sortable(df.sparkSession, path)
    return read_table(df.sparkSession, [path], df.schema, file_format)


def make_names_sortable(spark: SparkSession, folder: str) -> None:
    """Rename part files whose number exceeds five digits so that they sort after the others."""
    for path in filesystem.expand_glob(spark, f"{folder}/part-{'[0-9]' * 6}*"):
        parent, _, name = path.rpartition("/")
        _, part_number, suffix = name.split("-", 2)
        filesystem.rename(
            spark, path, f"{parent}/part-x{int(part_number):010d}-{suffix}"
        )


def read_table(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by `write_table`, with columns in ``schema`` order."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        # Spark reads "" as null by default, so set nullValue to a sentinel that no field contains.
        reader = reader.options(
            **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
        )
    df = reader.load(list(paths))
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def cluster_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` for a write, merging small partitions and splitting large ones."""
    return df.hint("rebalance", *columns)
