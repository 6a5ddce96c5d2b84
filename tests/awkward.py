"""Generate random test tables from small pools of edge-case values.

All names, amounts and corrupted files here are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.making import FEED_COLUMNS
from tripledger.feeds import FEEDS, Feed

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\xa0",
    "nan",
    'a;"b"\r\nc\rd\n',
    " 007 ",
    "Œuf €",
    "<&>",
    "\\",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12,5 ",
    "1.234,56",
    "12,5-",
    "offen",
    "1e2",
    ",5",
    "+3.",
    "0,00005",
]
_NUMBERS = ["10,00", "-10,00", "0,125", "0"] * 4 + [
    "9000",
    "11,00",
    "25000,01",
    *_EDGE_CASE_NUMBERS,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "30.02.2025",
    "2025-02-01",
    " 1.2.2025",
    "01.01.0000",
    "15.10.1582",
]
_DATES = ["1.2.2025", "02.02.2025", "05.02.2025"] * 4 + [
    "29.02.2024",
    "1.11.2025",
    *_EDGE_CASE_DATES,
]
_INVOICES = [
    None,
    "",
    "A 1",
    "A1",
    "A 1 ",
    "a1",
    "Ａ",
    "\U0001d400",
    *map("R{}".format, range(40)),
]
_PROJECTS = [
    *[
        None,
        "",
        "   ",
        "NO",
        "no",
        " No\t",
        "\xa0NO",
        "NO".ljust(16),
        " " * 17,
        "P650",
        "P650 ",
    ],
    *["PRJ0000000011650", "PRJ00000000201100", "prj0000000011650 ", "PRJ0000000011651"],
    *["PRJ00000", "PRJ000000001165", "PRJ000000011650", "\U0001d400" * 16, "X" * 18],
]
_VALUE_POOLS = {
    "invoice_no": _INVOICES + ["A 1"] * 20,
    "zero_invoice_no": [None] * 90 + ["unknown", *_INVOICES],
    "item_no": [
        None,
        "",
        "0",
        "1",
        "01",
        "2",
        "5",
        "x",
        "1\n",
        "9" * 18,
        "9" * 19,
        "70000",
    ],
    "line_type": [None, "SO", "FL", "DO"] * 3 + ["", "fl", "HO"],
    "service_line2": [None, "Entgelt", "SE Flug", "Bahn", "Bahn+Flug", "flug"],
    "traveller_name": [
        None,
        " ",
        "Roe, Ann",
        " ROE,\t ann\xa0",
        "Öz, Ëd",
        "öz, ëd",
        "Poe",
        "Doe",
    ],
    "routing": ["A/B"] * 6 + [None, "", "a/ b ", "A/B/A/B", "A//A/", "/", "A"],
    "project_no": _PROJECTS,
    "action_no": [None] * 6
    + ["1910", "4400.0", " +12 ", "-7.", "4300.5", "", "1" * 15],
    "vat_rate": [None, "19", "19,00", "7", "7.00", "0", "19 %", "1,9e1"],
    "cost_centre": [None, "", " ", "K1", "K1 ", "K2", "007"],
    "personal_id": [None] * 40 + [" ", "1", " 1", *map(str, range(100))],
    "provider": [
        None,
        "Hotel Ö",
        "HOTEL O",
        "hotel",
        "hotel öl",
        "ab",
        "ba",
        "b",
        "x" * 300,
    ],
    "provider_tax_no": [None] * 200 + [" ", "U1", " U1", "U2"],
    "destination": [None, "Ulm", " ulm", "Bonn"],
    "service_code": [None, "LOG", "LOG", "FRS"],
    "receipt_no": [None, "", *map("B{}".format, range(90))],
    "payment_receipts": [None] * 200
    + [" , ", "p1", *[f"P{n}, P{n + 1}," for n in range(60)]],
    "sales_currency": [None, " ", "EUR", "USD", "USD", "usd"],
}
_VALUE_POOLS["position_no"] = _VALUE_POOLS["item_no"]


def _get_value_pool(column: str) -> list:
    if column in _VALUE_POOLS:
        return _VALUE_POOLS[column]
    if column.endswith("_date"):
        return _DATES
    is_amount = any(keyword in column for keyword in ("gross", "net_", "vat_", "tax"))
    return _NUMBERS if is_amount else _EDGE_CASE_TEXTS


def _ids(rng: Random, count: int) -> list[int]:
    """Generate sorted unique IDs in dense clusters spread across the 64-bit range."""
    ids: set[int] = set()
    while len(ids) < count:
        base_id = rng.choice([0, 1 << 16, 1 << 40, rng.randrange(-(1 << 62), 1 << 62)])
        ids.update(base_id + rng.randrange(-20, 20) for _ in range(8))
    return sorted(rng.sample(sorted(ids), count))


def _generate_feed_tables(
    rng: Random, feed: Feed, file_ids: list[int]
) -> tuple[list, list]:
    contents: list[list[dict]] = []
    for _ in file_ids:
        new_lines = [
            {
                column: rng.choice(_get_value_pool(column))
                for column in FEED_COLUMNS[feed]
            }
            for _ in range(rng.choice([0, 2, 30, 30]))
        ]
        prior = rng.choice(contents or [new_lines])
        edited = [{**line, "cost_centre": None} for line in prior[:3]] + prior[5:]
        contents.append(
            rng.choice([new_lines, new_lines, new_lines, prior, prior[::-1], edited])
        )
    lines = [
        {**cells, "file_id": file_id, "line_no": line_no}
        for file_id, content in zip(file_ids, contents)
        for line_no, cells in enumerate(content, start=1)
    ]
    lines = [
        {**line, "line_id": line_id}
        for line, line_id in zip(lines, _ids(rng, len(lines)))
    ]
    rng.shuffle(lines)

    uploads = []
    for file_id in file_ids:
        upload = {
            "file_id": file_id,
            "feed": rng.choice([feed.name] * 9 + ["ferry", "card"]),
            "file_name": rng.choice(["a.csv", "A.csv", "b.csv", "", str(file_id)]),
            "received_at": datetime(2025, 7, 1)
            + rng.randrange(-3, 3) * timedelta(days=40),
        }
        uploads += [upload] * rng.choice([0, 1, 1, 1, 2])
    return lines, uploads


def format_csv_cell(rng: Random, text: str | None) -> str:
    """Format a CSV cell, quoting it when required and occasionally at random."""
    text = text or ""
    should_quote = any(char in text for char in ';"\n') or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if should_quote else text


def _generate_statement(rng: Random, feed: Feed, omitted: list[str]) -> bytes:
    columns = [
        name for name in feed.headers if name not in omitted and rng.random() < 0.99
    ]
    columns += rng.sample(columns, 2)
    rng.shuffle(columns)
    pools = {name: _get_value_pool(name) for name in columns}
    for name, valid_values in [
        ("invoice_date", [None, "1.2.2025"]),
        ("action_no", [None, "1910"]),
    ]:
        if rng.random() < 0.85:
            pools[name] = valid_values
    extra_headers = rng.choice(
        [[], [""], ["Airline Code", "AirlineCode", "My Order No"]]
    )
    rows = [[rng.choice(feed.headers_of(name)) for name in columns] + extra_headers]
    for _ in range(rng.choice([0, 1, 9, 9])):
        cells = [rng.choice(pools[name]) for name in columns] + ["x"] * len(
            extra_headers
        )
        rows.append(cells[: rng.choice([0, 1, 8, *[len(cells)] * 12])])
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(
        ";".join(format_csv_cell(rng, cell) for cell in row) for row in rows
    )
    text += rng.choice([""] * 9 + [line_ending] * 9 + ['\n"cut off', "\n" + ";" * 40])
    return text.encode(rng.choice(["iso-8859-15"] * 9 + ["utf-8"]), errors="replace")


def random_csv_bytes(rng: Random) -> bytes:
    """Generate a short byte string of delimiters, quotes and other tokens to fuzz a CSV parser."""
    tokens = [
        b";",
        b";",
        b'"',
        b'"',
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        b" ",
        b"NA",
        b"\xa4",
    ]
    header = rng.choice([b"", b"a;b;c;d\n"])
    return header + b"".join(
        rng.choices([*tokens, b"\0", b"\x85"], k=rng.randrange(14))
    )


def _files(rng: Random) -> list[dict]:
    contents = []
    for batch_id in range(-1, 15):
        for feed in FEEDS:
            optional = [
                "position_no",
                "service_description",
                "project_no",
                "traveller_name",
            ]
            omitted = rng.choice([[], [], optional[:1], optional[:2], optional])
            for _ in range(rng.choice([1, 2, 3])):
                contents.append(
                    (batch_id, feed.name, _generate_statement(rng, feed, omitted))
                )
    contents += rng.sample(contents, 8) + [
        (20, "card", b""),
        (21, "hotel_invoice", b"\r\n\n"),
    ]
    contents += [
        (1, feed, random_csv_bytes(rng)) for feed in ["", "..", "a/b%20 ö:", "Card"]
    ]
    rng.shuffle(contents)
    return [
        {
            "file_id": file_id,
            "batch_id": batch_id,
            "feed": feed,
            "file_name": rng.choice(["", "../x.csv", "a b:c.csv.gz", "ü" * 300]),
            "received_at": datetime(2025, 1, rng.choice([1, 2]), 23, 59),
            "file_bytes": content,
        }
        for file_id, (batch_id, feed, content) in zip(
            _ids(rng, len(contents)), contents
        )
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = Random(seed)
    file_ids = _ids(rng, 24 * len(FEEDS))
    rows_by_table = {"statement_uploads": [], "statement_files": _files(rng)}
    for feed_index, feed in enumerate(FEEDS):
        lines, uploads = _generate_feed_tables(
            rng, feed, file_ids[feed_index :: len(FEEDS)]
        )
        rows_by_table[f"{feed.name}_lines"] = lines
        rows_by_table["statement_uploads"] += uploads
    return rows_by_table
