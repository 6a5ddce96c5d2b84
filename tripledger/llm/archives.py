"""Store web pages in a WARC archive with payload deduplication and lookup by URL.

An archive is a folder of ``.warc.gz`` files with a capture index in its ``index`` subfolder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.filesystem import qualify_path
from tripledger.llm.capture_index import BLOCK_LINES, find_captures, write_index
from tripledger.llm.folders import create_file, create_output_folder, open_file
from tripledger.llm.joins import lookup_narrow
from tripledger.llm.row_streams import map_rows
from tripledger.llm.warc import (
    Page,
    Record,
    build_warcinfo_record,
    build_page_record,
    read_record,
)
from tripledger.operators.rows import lookup_join
from tripledger.runtime import staged
from tripledger.task_files import register_pickle_by_value

_RECORD_SCHEMA = """page_id long, url string, record_id string, record_type string, original_id string,
    payload_digest string, payload binary"""

# Target size of the compressed records read by each task.
_READ_BYTES = 32 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new ``folder`` and index them.

    Among pages with identical payloads, the one with the largest id is written as a response record
    and the rest as revisit records. Null ids sort lowest, and rows tied for the largest id are all
    responses. Each page is a single record regardless of size, null html becomes an empty payload,
    and a null or empty URL is recorded as ``about:blank``. Other columns are ignored. Empty input
    produces an archive with no records.

    Args:
        pages: the pages to archive.
        folder: an output path accessible to all executors; must not already exist.
        captured_at: the capture timestamp for all records; defaults to the current time.
        revisit_from_bytes: minimum payload size to deduplicate; smaller ones are stored in full.
        file_bytes: the file size at which a task rolls over to a new file.
        block_lines: the number of captures per compressed index block.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "bigint(page_id)", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("content_key", F.expr("unhex(sha2(payload, 256))"))
    originals = staged(
        payloads.filter(F.octet_length("payload") >= revisit_from_bytes)
        .groupBy("content_key")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("max(struct(page_id, url)) AS original"),
        )
        .filter("copies > 1")
    )
    # Sort deterministically so that a retried task writes identical files.
    sorted_pages = lookup_narrow(
        payloads, originals, ["content_key"], "left"
    ).sortWithinPartitions("page_id", "url", "content_key")
    captures = map_rows(
        sorted_pages.select("page_id", "url", "payload", "original"),
        partial(_write_files, folder, date, file_bytes),
        "url string, file string, offset long, length long",
    )
    write_index(staged(captures), f"{folder}/index", block_lines)


def fetch_records(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Read only the records that `find_captures` matches for the ``url`` column of ``urls``.

    Returns:
        Rows with the fields of `Record`. Each payload is verified against its ``payload_digest``.
    """
    folder = qualify_path(urls.sparkSession, folder)
    locations = staged(find_captures(urls, f"{folder}/index", prefix).drop("key"))
    # Size partitions by the referenced records; Spark would only account for the small index rows.
    (total_bytes,) = locations.selectExpr("coalesce(sum(length), 0)").first()
    num_partitions = max(
        urls.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _READ_BYTES),
    )
    partitioned = locations.repartitionByRange(num_partitions, "file", "offset")
    sorted_locations = partitioned.sortWithinPartitions("file", "offset")
    return map_rows(
        sorted_locations, partial(_read_records_at_offsets, folder), _RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``columns`` and the page id (as ``refers_to``) from each response to its revisits.

    These columns are null if the referenced response is not in ``records``.
    """
    records = staged(records)
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.selectExpr(
            "record_id AS original_id", "page_id AS refers_to", *columns
        )
        .join(revisits.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
    )
    resolved = lookup_join(revisits, originals, ["original_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_files(
    folder: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for file_index, first_row in enumerate(rows):
        file_name = (
            f"pages-{TaskContext.get().partitionId():07d}-{file_index:04d}.warc.gz"
        )
        with create_file(folder, file_name) as stream:
            offset = stream.write(build_warcinfo_record(file_name, date))
            for page_id, url, payload, original in chain([first_row], rows):
                page, original = Page(page_id, url), original and Page(**original)
                record = build_page_record(
                    page, payload, original, date, place=f"{file_name}@{offset}"
                )
                yield url, file_name, offset, len(record)
                offset += stream.write(record)
                if offset >= file_bytes:
                    break


def _read_records_at_offsets(folder: str, places: Iterator[tuple]) -> Iterator[Record]:
    for file_name, byte_ranges in groupby(places, itemgetter(0)):
        with open_file(folder, file_name) as source:
            for _, offset, length in byte_ranges:
                yield read_record(source.read_at(length, offset))


register_pickle_by_value(__name__)
