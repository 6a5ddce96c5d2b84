"""Record recovery for malformed statement files.

Three types of error are repaired:

- ``utf8``: the file is valid UTF-8 with non-ASCII characters, which is almost never true of Latin-9
  text. It is decoded as UTF-8.
- ``open_quote``: a quote that is not closed at the end of a cell is removed, so that subsequent
  records are no longer parsed as part of that cell.
- ``long_record``: extra cells are either trailing or caused by an unquoted ``;`` in a text field.
  The candidate repair that best matches the file's inferred column types is selected.

Short records are valid and are padded as usual. The only exception is a *fragment*: a short final
record that ends inside quotes because the upload was truncated. Fragments must not be posted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.sources.records import (
    LATIN1_TEXT,
    LONG_RECORD,
    OK,
    OPEN_QUOTE,
    QUOTED_TEXT,
    as_latin9,
    cell_count,
    numbered_cells,
    parse_files,
    split_cells,
    split_records,
    null_if_missing,
)

WRONG_ENCODING = "utf8"

# Values of a record's ``repair`` column.
INTACT = "intact"
MERGED = "merged"
TRUNCATED = "cut"
FRAGMENT = "fragment"

# At the start of a cell: either a properly quoted cell, which is captured, or stray quotes.
_QUOTED_FIELD_OR_STRAY_QUOTE = rf'(?<![^;\n])(?:("{QUOTED_TEXT}"(?=;|\r?\n|\z))|"++)'

# A quote that opens a cell on the last line and is never closed.
_UNTERMINATED_QUOTE = r'(?<![^;\n])"(?:[^"\n]++|"")*+\s*+\z'

# Patterns for cell type inference. The first match applies; anything else is text.
_CELL_TYPE_PATTERNS = {
    "date": r"\A\d+\.\d+\.\d+\z",
    "amount": r"\A-?[\d.]*,\d+\z",
    "digits": r"\A\d+\z",
    "code": r"\d",
}


def _infer_cell_types(cells: str) -> str:
    """Build SQL that infers the type of each cell, or null for blank cells."""
    cases = " ".join(
        f"WHEN cell RLIKE r'{pattern}' THEN '{cell_type}'"
        for cell_type, pattern in _CELL_TYPE_PATTERNS.items()
    )
    return f"transform({cells}, cell -> CASE {cases} WHEN trim(cell) <> '' THEN 'text' END)"


def _repair_candidate(
    repair: str, cells: str, surplus: str = "CAST(array() AS array<string>)"
) -> str:
    """Build SQL for a struct describing one way to align a record with its header."""
    return f"struct({cells} AS cells, {surplus} AS surplus, '{repair}' AS repair)"


def _repair_candidates(cells: str) -> str:
    """Build SQL for a long record's candidate repairs: truncate it, or merge at any text column."""
    num_extra = f"(size({cells}) - width)"
    truncated = _repair_candidate(
        TRUNCATED,
        f"slice({cells}, 1, width)",
        f"slice({cells}, width + 1, {num_extra})",
    )
    merged = f"""concat(slice({cells}, 1, place - 1),
                        array(array_join(slice({cells}, place, {num_extra} + 1), ';')),
                        slice({cells}, place + {num_extra} + 1, width - place))"""
    may_be_text = "coalesce(try_element_at(usual, place), 'text') = 'text'"
    text_positions = f"filter(sequence(1, width), place -> {may_be_text})"
    return f"array_prepend(transform({text_positions}, place -> {_repair_candidate(MERGED, merged)}), {truncated})"


def _select_best_candidate(candidates: str) -> str:
    """Build SQL that selects the candidate with the fewest mismatches against the types in ``usual``.

    Ties prefer truncation, then a merge that leaves ``;`` followed by a space, as in free text.
    """
    mismatches = f"zip_with({_infer_cell_types('reading.cells')}, usual, (own, other) -> own <> other)"
    return f"""array_max(transform({candidates}, reading -> struct(
        -size(filter({mismatches}, clash -> clash)) AS fit,
        reading.repair = '{TRUNCATED}' AS is_cut,
        size(filter(reading.cells, cell -> contains(cell, '; '))) AS prose,
        reading AS reading))).reading"""


def _repair_record(cells: str) -> str:
    """Build SQL for a record's repaired ``cells``, its ``surplus`` and the ``repair`` applied."""
    return f"""CASE WHEN size({cells}) > width THEN {_select_best_candidate(_repair_candidates(cells))}
                    WHEN size({cells}) < width AND record_no = breaks_off_in
                        THEN {_repair_candidate(FRAGMENT, cells)}
                    ELSE {_repair_candidate(INTACT, cells)} END"""


def _with_repaired_text(parsed: DataFrame) -> DataFrame:
    """Add each file's ``problems`` and, if it has any, its ``text`` with encoding and quotes fixed."""
    as_utf8 = "CAST(file_bytes AS string)"
    decoded = parsed.selectExpr(
        "*",
        f"is_valid_utf8({as_utf8}) AND length({as_utf8}) < length(file_bytes) AS utf8",
        f"status IN ('{OPEN_QUOTE}', '{LONG_RECORD}') AS broken",
    ).selectExpr(
        "*",
        rf"""CASE WHEN utf8 THEN regexp_replace({as_utf8}, r'\A\x{{FEFF}}', '')
                  WHEN broken THEN {as_latin9(LATIN1_TEXT)} END AS text""",
    )
    problems = f"array(IF(utf8, '{WRONG_ENCODING}', NULL), IF(broken, status, NULL))"
    return decoded.selectExpr(
        *parsed.columns,
        f"array_compact({problems}) AS problems",
        f"status = '{OPEN_QUOTE}' AND text RLIKE r'{_UNTERMINATED_QUOTE}' AS breaks_off",
        f"IF(broken, regexp_replace(text, r'{_QUOTED_FIELD_OR_STRAY_QUOTE}', '$1'), text) AS text",
    )


def parse_and_salvage(files: DataFrame) -> DataFrame:
    """Parse like `parse_files`, but mark recoverable files as `OK` and list their ``problems``.

    Records may still have extra cells, so split them with `get_repaired_cells` or `postable_cells`.
    """
    first_complete_record = (
        f"get(filter(records, one -> {cell_count('one')} = width), 0)"
    )
    parsed = parse_files(files)
    return (
        _with_repaired_text(parsed)
        .selectExpr("*", f"{split_records('text')} AS _rows")
        .selectExpr("*", "array_size(_rows) > 0 AS is_mended")
        .selectExpr(
            *parsed.drop("status", "headers", "records").columns,
            f"IF(is_mended, '{OK}', status) AS status",
            f"IF(is_mended, {split_cells('get(_rows, 0)')}, headers) AS headers",
            "IF(is_mended, slice(_rows, 2, size(_rows)), records) AS records",
            "IF(breaks_off, size(_rows) - 1, NULL) AS breaks_off_in",
            "problems",
        )
        .selectExpr("*", "array_size(headers) AS width")
        .selectExpr(
            "*", f"IF(size(problems) > 0, {first_complete_record}, NULL) AS usual"
        )
        .withColumn("usual", F.expr(_infer_cell_types(split_cells("usual"))))
    )


def get_repaired_cells(salvaged: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Split and repair the records from `parse_and_salvage`.

    Like `numbered_cells`, but also returns each record's ``repair`` and ``surplus``.
    """
    return (
        numbered_cells(salvaged, [*keep, "width", "usual", "breaks_off_in"])
        .selectExpr(*keep, "record_no", f"{_repair_record('cells')} AS record")
        .selectExpr(*keep, "record_no", "record.*")
    )


def postable_cells(salvaged: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the output of `get_repaired_cells`, excluding fragments."""
    return get_repaired_cells(salvaged, keep).filter(f"repair <> '{FRAGMENT}'")


def get_recovered_records(salvaged: DataFrame) -> DataFrame:
    """Return all records of the malformed files from `parse_and_salvage`, with the ``repair`` applied.

    ``cells`` is aligned with ``headers``, and ``surplus`` holds any cells removed by truncation.
    """
    file_cols = ["batch_id", "feed", "problems"]
    # Avoid a filter here: predicate pushdown would parse each file again.
    malformed = salvaged.withColumn(
        "records", F.expr("IF(size(problems) > 0, records, NULL)")
    )
    records = get_repaired_cells(malformed, ["file_id", *file_cols, "headers"])
    cells_expr = f"zip_with(cells, headers, (cell, header) -> {null_if_missing('cell')}) AS cells"
    return records.selectExpr(
        "file_id", "record_no", *file_cols, "repair", "headers", cells_expr, "surplus"
    )


def salvage_records(files: DataFrame) -> DataFrame:
    """Parse raw files and return their recovered records; see `get_recovered_records`."""
    return get_recovered_records(parse_and_salvage(files))
