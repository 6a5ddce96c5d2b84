"""Expressions that serialize DataFrame rows to spreadsheet XML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, NumericType, StringType, StructType

from tripledger.functions.text import quoted

# Must match the index of the date format in the workbook's stylesheet.
DATE_STYLE = 1

# Maximum size of a cell's markup, and of one byte of its text after escaping.
_CELL_BYTES = 75
_ESCAPE_BYTES = 7

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Characters that are invalid in XML; workbooks encode them as _xHHHH_.
_UNSAFE_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"

# Fast path: most strings match this pattern and need no escaping.
_SAFE_TEXT_PATTERN = r"\A[\x20-\x25\x27-\x3B\x3D\x3F-\x5E\x60-\x{D7FF}]*+\z"


def _escape_xml(text: str) -> str:
    escaped = f"regexp_replace({text}, '_(?=x[0-9A-Fa-f]{{4}})', '_x005F_')"
    for character, entity in _ENTITIES.items():
        escaped = f"replace({escaped}, char({ord(character)}), '{entity}')"
    tokens = (
        f"regexp_extract_all({escaped}, r'[{_UNSAFE_CHARS}]|[^{_UNSAFE_CHARS}]++', 0)"
    )
    encoded_token = f"IF(piece RLIKE r'[{_UNSAFE_CHARS}]', format_string('_x%04X_', ascii(piece)), piece)"
    return f"""IF({text} RLIKE r'{_SAFE_TEXT_PATTERN}', {text},
                  array_join(transform({tokens}, piece -> {encoded_token}), ''))"""


def _cell_xml(index: str | int, row_no: str, *content: str) -> str:
    """Build SQL for the cell at a 0-based column index (A-Z, AA, ...); null if its content is null."""
    tag_prefix = f"""concat_ws('', '<c r="',
        IF({index} < 702, '', char(65 + ({index} - 702) DIV 676)),
        IF({index} < 26, '', char(65 + pmod(({index} - 26) DIV 26, 26))),
        char(65 + pmod({index}, 26)))"""
    return f"concat({tag_prefix}, {row_no}, {', '.join(content)})"


def _text_cell_parts(value: str) -> tuple[str, ...]:
    return (
        """'" t="inlineStr"><is><t xml:space="preserve">'""",
        _escape_xml(value),
        "'</t></is></c>'",
    )


def _number_cell_parts(value: str) -> tuple[str, ...]:
    return """'"><v>'""", f"string({value})", "'</v></c>'"


def _date(value: str) -> tuple[str, ...]:
    # Serial dates are only reliable from March 1900; earlier dates are written as ISO strings.
    date_sql = f"""IF({value} < DATE'1900-03-01', ' t="d"><v>' || string({value}),
                 '><v>' || string(datediff({value}, DATE'1899-12-30')))"""
    return f"""'" s="{DATE_STYLE}"'""", date_sql, "'</v></c>'"


def row_xml(schema: StructType, row_no: str) -> Column:
    """Build the XML for a worksheet row, numbered by the string column ``row_no``.

    Numbers and dates keep their types, and nulls become empty cells. The last field of ``schema``
    may be an array of strings, which expands to one cell per element.
    """
    cells = []
    for index, field in enumerate(schema):
        value = quoted(field.name)
        if isinstance(field.dataType, NumericType):
            cells.append(_cell_xml(index, row_no, *_number_cell_parts(value)))
        elif isinstance(field.dataType, DateType):
            cells.append(_cell_xml(index, row_no, *_date(value)))
        elif isinstance(field.dataType, ArrayType):
            cell = _cell_xml(f"({index} + place)", row_no, *_text_cell_parts("element"))
            cells.append(f"transform({value}, (element, place) -> {cell})")
        else:
            cells.append(
                _cell_xml(index, row_no, *_text_cell_parts(f"string({value})"))
            )
    return F.expr(
        f"""concat_ws('', '<row r="', {row_no}, '">', {", ".join(cells)}, '</row>')"""
    )


def row_size_upper_bound(schema: StructType) -> Column:
    """Return a cheap upper bound on the size of `row_xml` in bytes."""
    array_cols = [
        quoted(field.name) for field in schema if isinstance(field.dataType, ArrayType)
    ]
    string_cols = [
        quoted(field.name) for field in schema if isinstance(field.dataType, StringType)
    ]
    cell_count = " + ".join(
        [str(len(schema) + 1), *[f"size({column})" for column in array_cols]]
    )
    content = f"concat_ws({', '.join([repr(''), *string_cols, *array_cols])})"
    return F.expr(
        f"{_CELL_BYTES}L * ({cell_count}) + {_ESCAPE_BYTES}L * octet_length({content})"
    )
