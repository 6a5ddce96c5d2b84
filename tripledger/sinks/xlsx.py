"""Executor-side workbook export: write rows rendered by Spark to XLSX files."""

from __future__ import annotations

import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc

from tripledger.task_files import (
    create_whole,
    resolve_filesystem,
    register_pickle_by_value,
)

SUPERSEDED_SHEET = "Superseded"

_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATION = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Package parts common to every single-sheet workbook (ECMA-376). Cell style 1 is for dates.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        '<Default Extension="rels"'
        ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA}.styles+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATION}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATION}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATION}/styles" Target="styles.xml"/>'
        "</Relationships>"
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN}">'
        '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="2"><xf numFmtId="0" xfId="0"/>'
        '<xf numFmtId="164" xfId="0" applyNumberFormat="1"/></cellXfs>'
        '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
        "</styleSheet>"
    ),
}


def write_workbook(
    stream: BinaryIO, sheet_name: str, rows: Iterable[pa.Buffer], zip64: bool
) -> None:
    """Stream rendered ``rows`` into a single-sheet workbook; ``zip64`` lifts the 2 GiB limit."""
    parts = {
        **_STATIC_PARTS,
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATION}"><sheets>'
            f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
    }
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, content in parts.items():
            archive.writestr(name, _DECLARATION + content)
        with archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=zip64) as part:
            part.write(f'{_DECLARATION}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            for chunk in rows:
                part.write(chunk)
            part.write(b"</sheetData></worksheet>")


def _split_by_workbook(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Buffer]]:
    """Split batches at header rows and yield (workbook metadata, concatenated XML) per chunk."""
    workbook = None
    for batch in batches:
        header_indices = pc.indices_nonzero(batch["book"].is_valid()).to_pylist()
        offsets = sorted({0, *header_indices, len(batch)})
        chunks = pa.ListArray.from_arrays(offsets, batch["xml"].cast(pa.string()))
        for start, xml in zip(offsets, pc.binary_join(chunks, "")):
            workbook = batch["book"][start].as_py() or workbook
            yield workbook, xml.as_buffer()


def write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's workbooks under ``folder``, keeping one batch in memory at a time.

    Each workbook's input is a header row, with metadata in ``book``, followed by its data rows.
    """
    fs, root = resolve_filesystem(folder)
    staging_dir = f"{root}/_drafts"
    fs.create_dir(staging_dir)
    for workbook, chunks in groupby(_split_by_workbook(batches), key=itemgetter(0)):
        with create_whole(fs, f"{root}/{workbook['file']}", staging_dir) as stream:
            write_workbook(
                stream, workbook["sheet"], (xml for _, xml in chunks), workbook["zip64"]
            )
        yield pa.record_batch({"file": [workbook["file"]]})


def empty_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Overwrite each existing ``file`` under ``folder`` with a single empty `SUPERSEDED_SHEET`."""
    fs, root = resolve_filesystem(folder)
    for batch in batches:
        paths = [f"{root}/{file}" for file in batch["file"].to_pylist()]
        for file_info in fs.get_file_info(paths):
            if file_info.is_file:
                with create_whole(fs, file_info.path, f"{root}/_drafts") as stream:
                    write_workbook(stream, SUPERSEDED_SHEET, [], zip64=False)
        yield batch.select(["file"])


register_pickle_by_value(__name__)
