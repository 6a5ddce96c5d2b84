"""Helpers for building small input tables in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_INVOICE, Feed

_HOTEL_COLUMNS = ["provider", "provider_tax_no", "destination", "hotel_country"]
_STAY_COLUMNS = ["personal_id", *_HOTEL_COLUMNS, "travel_date"]
_CENTRAL_BILLING_COLUMNS = [
    "due_date",
    "zero_invoice_no",
    "travel_class",
    "fee_mark",
    "dom_mark",
]
FEED_COLUMNS = {
    CARD: list(CARD.headers),
    HOTEL_INVOICE: [
        *HOTEL_INVOICE.headers,
        *_STAY_COLUMNS,
        "service_code",
        *_CENTRAL_BILLING_COLUMNS,
    ],
    HOTEL_EXPENSE: [*HOTEL_EXPENSE.headers, *_STAY_COLUMNS, "sales_currency"],
}

_POSITION_FIELDS = [
    ("line_id", pa.int64()),
    ("file_id", pa.int64()),
    ("line_no", pa.int32()),
]
_UPLOAD_FIELDS = [
    ("feed", pa.string()),
    ("file_name", pa.string()),
    ("received_at", pa.timestamp("us")),
]
SCHEMAS = {
    **{
        f"{feed.name}_lines": pa.schema(
            _POSITION_FIELDS + [(name, pa.string()) for name in columns]
        )
        for feed, columns in FEED_COLUMNS.items()
    },
    "statement_uploads": pa.schema([("file_id", pa.int64()), *_UPLOAD_FIELDS]),
    "statement_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("batch_id", pa.int64()),
            *_UPLOAD_FIELDS,
            ("file_bytes", pa.binary()),
        ]
    ),
}


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame from the given columns."""
    return spark.createDataFrame(pa.table(columns))


def lines(spark: SparkSession, feed: Feed, *rows: Mapping[str, object]) -> DataFrame:
    """Create a DataFrame of feed lines numbered in input order. Omitted columns are null."""
    numbered_rows = [
        {"line_id": line_no, "file_id": 1, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(numbered_rows, SCHEMAS[f"{feed.name}_lines"])
    )


def file(
    file_id: int, content: str | bytes, feed: str = "card", batch_id: int = 1
) -> dict:
    """Build a `statement_files` row, encoding text as ISO-8859-15 to match supplier files."""
    return {
        "file_id": file_id,
        "batch_id": batch_id,
        "feed": feed,
        "file_name": f"statement {file_id}.csv",
        "received_at": datetime(2025, 1, 1 + file_id % 3),
        "file_bytes": (
            content if isinstance(content, bytes) else content.encode("iso-8859-15")
        ),
    }


def files(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Create a `statement_files` DataFrame from the given rows."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS["statement_files"])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
