"""Naive reference implementations of the file jobs, processing one character or batch at a time."""

from __future__ import annotations

import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import duckdb
import pyarrow as pa

from tests import making
from tripledger.feeds import FEEDS_BY_NAME, Feed
from tripledger.plans import journals_sql
from tripledger.sources.records import NULL_MARKERS


def parse_csv_text(text: str) -> list[list[str]] | None:
    """Parse CSV text into rows, skipping empty lines. Return None on an unterminated quote."""
    rows = []
    cells = []
    cell = ""
    state = "start"
    pos = 0
    text += "\n"
    last_pos = len(text) - 1
    while pos <= last_pos:
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        pos += 1
        if state == "quoted":
            if char != '"':
                cell += char
            elif next_char == '"':
                cell, pos = cell + '"', pos + 1
            else:
                state = "plain"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ";":
            cells, cell, state = [*cells, cell], "", "start"
        elif char == "\n":
            if cells or state != "start":
                rows.append([*cells, cell])
            cells, cell, state = [], "", "start"
        elif not (char == "\r" and next_char == "\n" and pos < last_pos):
            cell, state = cell + char, "plain"
    return None if state == "quoted" else rows


@dataclass
class Statement:
    """An uploaded statement file, parsed into headers and records."""

    file_id: int
    batch_id: int
    feed: str
    content: bytes
    status: str
    headers: list[str]
    records: list[list[str | None]]

    def place(self, column: str) -> int | None:
        aliases = FEEDS_BY_NAME[self.feed].headers_of(column)
        return next(
            (index for index, header in enumerate(self.headers) if header in aliases),
            None,
        )

    def lines(self) -> list[dict]:
        indices = {
            column: self.place(column) for column in FEEDS_BY_NAME[self.feed].headers
        }
        metadata = {
            "file_id": self.file_id,
            "batch_id": self.batch_id,
            "feed": self.feed,
        }
        return [
            {**metadata, "record_no": record_no}
            | {
                column: None if index is None else cells[index]
                for column, index in indices.items()
            }
            for record_no, cells in enumerate(self.records, start=1)
        ]


def statement(file: dict) -> Statement:
    """Parse one ``statement_files`` row into a `Statement`."""
    file_fields = (file["file_id"], file["batch_id"], file["feed"], file["file_bytes"])
    rows = parse_csv_text(file["file_bytes"].decode("iso-8859-15"))
    if not rows:
        return Statement(
            *file_fields, "open_quote" if rows is None else "no_header", [], []
        )
    headers, *records = rows
    if any(len(cells) > len(headers) for cells in records):
        return Statement(*file_fields, "long_record", [], [])
    padded = [cells + [""] * (len(headers) - len(cells)) for cells in records]
    values = [
        [None if cell in NULL_MARKERS else cell for cell in cells] for cells in padded
    ]
    return Statement(*file_fields, "ok", headers, values)


def load_statements(data_dir: str) -> list[Statement]:
    """Load and parse all statement files in ``data_dir``, ordered by file ID."""
    files = sorted(
        making.read_rows(data_dir, "statement_files"), key=lambda file: file["file_id"]
    )
    return [statement(file) for file in files]


def batches(data_dir: str) -> dict[tuple[int, str], list[Statement]]:
    """Group the statement files in ``data_dir`` by batch ID and feed."""
    grouped = defaultdict(list)
    for file in load_statements(data_dir):
        grouped[file.batch_id, file.feed].append(file)
    return grouped


def absent_columns(batch: list[Statement]) -> set[str]:
    """Return the feed columns missing from every file in the batch."""
    columns = FEEDS_BY_NAME[batch[0].feed].headers
    return {name for name in columns if all(file.place(name) is None for file in batch)}


def parse_comma_decimal(text: str | None) -> Decimal | None:
    """Parse a number with a decimal comma or point to four places, or return None if invalid."""
    if not re.fullmatch(
        r" *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    return Decimal(text.replace(",", ".")).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _is_date(text: str) -> bool:
    match = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", text)
    try:
        return bool(match and date(*map(int, reversed(match.groups()))))
    except ValueError:
        return False


def expected_batch_error(batch: list[Statement]) -> str | None:
    """Return the expected error code for a batch, or None if it is valid."""
    feed = FEEDS_BY_NAME.get(batch[0].feed)
    if feed is None:
        return "unknown_feed"
    if any(file.status != "ok" for file in batch):
        return "unreadable_file"
    if absent_columns(batch) & set(feed.required):
        return "missing_header"
    lines = [line for file in batch for line in file.lines() if feed.name == "card"]
    for error, column, is_valid in [
        (
            "bad_account",
            "action_no",
            re.compile(r" *[+-]?[0-9]{1,14}(\.0*)? *").fullmatch,
        ),
        ("bad_date", "invoice_date", _is_date),
    ]:
        if any(
            line[column] is not None and not is_valid(line[column]) for line in lines
        ):
            return error
    return None


def expected_batch_journal(feed: Feed, batch: list[Statement]) -> list[dict]:
    """Compute the expected journal by running the reference SQL on this batch's lines only."""
    sentinel = "<absent>"
    missing = absent_columns(batch) & {
        "position_no",
        "traveller_name",
        "service_description",
    }
    records = [
        line | dict.fromkeys(missing, sentinel)
        for file in batch
        for line in file.lines()
    ]
    lines = [{**line, "line_id": line_id} for line_id, line in enumerate(records)]
    with duckdb.connect(config={"threads": "1"}) as connection:
        for name, schema in making.SCHEMAS.items():
            rows = lines if name == f"{feed.name}_lines" else []
            connection.register(name, pa.Table.from_pylist(rows, schema))
        journal = connection.sql(getattr(journals_sql, f"{feed.name.upper()}_JOURNAL"))
        postings = [dict(zip(journal.columns, row)) for row in journal.fetchall()]
    for posting in postings:
        line = lines[posting.pop("line_id")]
        posting.update(
            {name: line[name] for name in ("batch_id", "file_id", "record_no")}
        )
        prefix = " POS | " if "position_no" in missing else " "
        posting["description"] = re.sub(
            f"({prefix}){sentinel}", "", posting["description"]
        )
    return postings


def _cell_value(cell: ElementTree.Element) -> object:
    text = "".join(cell.itertext())
    if cell.get("t") == "inlineStr":
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
    if cell.get("t") == "d":
        return date.fromisoformat(text)
    return date(1899, 12, 30) + timedelta(int(text)) if cell.get("s") else Decimal(text)


def read_workbook(path: str) -> tuple[str, list[tuple]]:
    """Return the sheet name and rows of a single-sheet workbook."""
    with zipfile.ZipFile(path) as workbook:
        parts = {
            name: ElementTree.fromstring(workbook.read(name))
            for name in workbook.namelist()
        }
    (sheet,) = parts["xl/workbook.xml"].iterfind(".//{*}sheet")
    rows = []
    for row_no, row in enumerate(
        parts["xl/worksheets/sheet1.xml"].iterfind(".//{*}row"), start=1
    ):
        assert row.get("r") == str(row_no)
        rows.append(
            {cell.get("r").removesuffix(str(row_no)): _cell_value(cell) for cell in row}
        )
    assert all(row.keys() <= rows[0].keys() for row in rows)
    return sheet.get("name"), [
        tuple(row.get(column) for column in rows[0]) for row in rows
    ]
