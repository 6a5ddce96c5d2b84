"""Parse the bytes of statement files into records and cells in the JVM.

Files are ISO-8859-15 text with ``;`` as the delimiter and LF or CRLF line endings. A double quote
at the start of a cell opens a quoted section, in which ``;`` and line breaks are literal and quotes
are escaped by doubling; any other quote is literal. Empty lines are skipped, and the first record
is the header.

Spark's CSV reader is unsuitable because it maps the columns of all files by position and does not
distinguish malformed files from valid ones. Here each file is validated and aligned independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import Feed, filter_by_feed
from tripledger.functions.text import sql_string_array

# File parse statuses. Only `OK` files produce records.
OK = "ok"
NO_HEADER = "no_header"
OPEN_QUOTE = "open_quote"
LONG_RECORD = "long_record"

# Optional input column holding an error detected before the file's contents are parsed.
FAULT = "fault"

# Cell values treated as null on an exact match, in code point order.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark decodes ISO-8859-1 but not ISO-8859-15, so map the characters that differ between them.
LATIN1_TO_LATIN9 = dict(zip("¤¦¨´¸¼½¾", "€ŠšŽžŒœŸ"))

# SQL expression for a file's decoded text, before that mapping is applied.
LATIN1_TEXT = "decode(file_bytes, 'ISO-8859-1')"

# Large files are distributed across tasks in chunks of this many records.
_RECORDS_PER_CHUNK = 5_000

# All quantifiers are possessive, so matching is linear and needs no stack, even for long cells.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
RECORD = rf'(?:[^"\r\n]++|(?<![^;\n])"{QUOTED_TEXT}"?|"|\r(?!\n))++'
_OPENING_QUOTE = r'(?<![^;])"'
_QUOTED_PART = rf'{_OPENING_QUOTE}{QUOTED_TEXT}"'
_CELL = rf'((?:"{QUOTED_TEXT}")?+[^;]*+);'
_QUOTED_CELL = rf'(?s)\A"({QUOTED_TEXT})"(.*)'


def as_latin9(latin1: str) -> str:
    """Return SQL that converts text decoded as ISO-8859-1 to its ISO-8859-15 decoding."""
    latin9 = latin1
    for latin1_char, latin9_char in LATIN1_TO_LATIN9.items():
        latin9 = f"replace({latin9}, '{latin1_char}', '{latin9_char}')"
    return f"IF({latin1} RLIKE '[{''.join(LATIN1_TO_LATIN9)}]', {latin9}, {latin1})"


def null_if_missing(cell: str) -> str:
    """Return SQL that replaces a cell with null if it is one of `NULL_MARKERS`."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"IF({cell} IN ({markers}), NULL, {cell})"


def _mask_quoted_text(record: str) -> str:
    return f"regexp_replace({record}, r'{_QUOTED_PART}', 'q')"


def _has_unclosed_quote(record: str) -> str:
    """Return SQL that checks whether a record has an unclosed quote."""
    return f"{_mask_quoted_text(record)} RLIKE r'{_OPENING_QUOTE}'"


def _strip_empty_quotes(record: str) -> str:
    """Return SQL that strips the quotes many CSV writers put around empty cells.

    If no quotes remain, the record has the same cells and can be split on every delimiter.
    """
    return f"""replace({record}, ';""', ';')"""


def cell_count(record: str) -> str:
    """Return SQL that counts the cells in a record, which is cheaper than splitting it."""
    return f"""1 + IF(contains({_strip_empty_quotes(record)}, '"'),
                      regexp_count({_mask_quoted_text(record)}, ';'),
                      octet_length({record}) - octet_length(replace({record}, ';')))"""


def split_cells(record: str) -> str:
    """Return SQL that splits a record into an array of unquoted cells."""
    unquoted = f"""IF(startswith(raw, '"'),
        concat(replace(regexp_extract(raw, r'{_QUOTED_CELL}', 1), '""', '"'),
               regexp_extract(raw, r'{_QUOTED_CELL}', 2)), raw)"""
    return f"""IF(contains({_strip_empty_quotes(record)}, '"'),
        transform(regexp_extract_all(concat({record}, ';'), r'{_CELL}', 1), raw -> {unquoted}),
        split({_strip_empty_quotes(record)}, ';'))"""


def split_records(text: str) -> str:
    """Return SQL that splits text into records, including the header and preserving quotes."""
    return f"regexp_extract_all({text}, r'{RECORD}', 0)"


def detect_parse_error(records: str, num_columns: str) -> str:
    """Return SQL for the parse error, if any, in raw records with a ``num_columns``-cell header."""
    return f"""CASE WHEN {num_columns} IS NULL THEN '{NO_HEADER}'
        WHEN {_has_unclosed_quote(f"try_element_at({records}, -1)")} THEN '{OPEN_QUOTE}'
        WHEN array_max(transform({records}, one -> {cell_count("one")})) > {num_columns}
            THEN '{LONG_RECORD}' END"""


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding its ``status``, ``headers`` and raw ``records`` as columns.

    The last two are null unless the status is `OK`. A file's `FAULT`, if set, becomes its status.
    """
    header_expr = "get(_rows, 0)"
    fault_expr = FAULT if FAULT in files.columns else "NULL"
    return (
        files.selectExpr("*", f"{split_records(LATIN1_TEXT)} AS _rows")
        .selectExpr(
            "*",
            f"coalesce({fault_expr}, {detect_parse_error('_rows', cell_count(header_expr))}, '{OK}') AS status",
            f"transform({split_cells(header_expr)}, one -> {as_latin9('one')}) AS headers",
            f"transform(slice(_rows, 2, size(_rows)), one -> {as_latin9('one')}) AS records",
        )
        .selectExpr(
            *[name for name in files.columns if name != FAULT],
            "status",
            f"IF(status = '{OK}', headers, NULL) AS headers",
            f"IF(status = '{OK}', records, NULL) AS records",
        )
    )


def numbered_cells(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode `parse_files` output into rows of the ``keep`` columns, ``record_no`` and ``cells``.

    Only record boundary detection runs in one task per file; cell splitting is distributed.
    """
    chunks_expr = f"""transform(sequence(0, array_size(records), {_RECORDS_PER_CHUNK}), before -> struct(
        before AS _before, slice(records, before + 1, {_RECORDS_PER_CHUNK}) AS _run))"""
    return (
        parsed.selectExpr(*keep, f"inline({chunks_expr})")
        .repartition("file_id", "_before")
        .selectExpr(*keep, "_before", "posexplode(_run) AS (_index, _record)")
        .selectExpr(
            *keep,
            "_before + _index + 1 AS record_no",
            f"{split_cells('_record')} AS cells",
        )
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode `parse_files` output into rows of ``file_id``, 1-based ``record_no`` and ``cells``.

    Null markers become null, and short records are padded with nulls to the header's length.
    """
    records = numbered_cells(
        parsed.withColumn("_width", F.size("headers")), ["file_id", "_width"]
    )
    return records.selectExpr(
        "file_id",
        "record_no",
        f"""concat(transform(cells, cell -> {null_if_missing("cell")}),
                   array_repeat(CAST(NULL AS string), _width - size(cells))) AS cells""",
    )


def header_positions(feed: Feed) -> str:
    """Return SQL for an array of each column's first 0-based header index, or null if absent."""
    aliases = ", ".join(
        sql_string_array(feed.headers_of(column)) for column in feed.headers
    )
    positions = (
        "array_remove(transform(names, name -> array_position(headers, name)), 0L)"
    )
    return f"transform(array({aliases}), names -> int(array_min({positions}) - 1))"


def extract_feed_lines(
    parsed: DataFrame,
    feed: Feed,
    keep: Sequence[str] = ("batch_id",),
    split: Callable[[DataFrame, Sequence[str]], DataFrame] = numbered_cells,
) -> DataFrame:
    """Extract a feed's records as lines, with one string column per header, matched by name.

    Headers missing from a file produce nulls, and headers the feed doesn't define are ignored.
    Pass ``split`` to use an alternative to `numbered_cells`.
    """
    files = filter_by_feed(parsed, feed).selectExpr(
        "*", f"{header_positions(feed)} AS _places"
    )
    values_expr = f"transform(_places, place -> {null_if_missing('get(cells, place)')}) AS _values"
    column_exprs = [
        f"_values[{index}] AS {name}" for index, name in enumerate(feed.headers)
    ]
    return (
        split(files, ["file_id", *keep, "_places"])
        .selectExpr("*", values_expr)
        .selectExpr("file_id", "record_no", *keep, *column_exprs)
    )
