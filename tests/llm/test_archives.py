"""Test that pages round-trip through WARC archives and lookups read only the required blocks."""

from __future__ import annotations

import gzip
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_sorted,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tripledger.llm.archives import fetch_records, resolve_revisits, write_archive
from tripledger.llm.capture_index import find_captures, url_key, write_index
from tripledger.llm.warc import Page, build_page_record, read_record

# All pages are synthetic; one deliberately mimics WARC record and header boundaries.
PAGES = [
    *[(n, f"http://site{n % 3}.example/{n}", f"<p>{n}</p>") for n in range(30)],
    *[(n, "http://busy.example/", "<p>same</p>") for n in range(100, 140)],
    *[(None, "http://busy.example/", "<p>same</p>"), (None, None, "no id")],
    *[(200, None, None), (201, "", ""), *[(202, "http://twice.example/", "twice")] * 2],
    (203, "http://é.example/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n😀\x00"),
    (204, "http://long.example/", generate_text(1, 200_000)),
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df, "payload", "original", "key", "file")


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "pages"
    write_archive(
        make_pages_df(spark, PAGES), str(archive_dir), file_bytes=5000, block_lines=4
    )
    return archive_dir


def test_pages_round_trip_and_duplicates_refer_to_max_id(spark, archive):
    records_df = resolve_revisits(
        fetch_records(make_pages_df(spark, PAGES), str(archive))
    )
    expected = []
    for page_id, _, html in PAGES:
        original_id = {"<p>same</p>": 139, None: 201}.get(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, (html or "").encode(), *type_and_ref))
    actual_df = records_df.select("page_id", "payload", "record_type", "refers_to")
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_archive_files_are_valid_warc(archive):
    record_types = []
    for path in archive.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            assert header.startswith(b"WARC/1.1\r\n")
            assert {"WARC-Record-ID", "WARC-Date"} < set(fields)
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
            record_types.append(fields["WARC-Type"])
    assert record_types.count("warcinfo") == len(list(archive.glob("*.warc.gz"))) > 3
    assert (record_types.count("revisit"), record_types.count("response")) == (
        41,
        len(PAGES) - 41,
    )


def test_lookups_by_url_and_by_prefix(spark, archive):
    def fetch_ids(*urls: str, prefix: bool = False) -> list[int]:
        records_df = fetch_records(make_urls_df(spark, *urls), str(archive), prefix)
        return sorted(row.page_id or 0 for row in records_df.collect())

    assert fetch_ids(
        "HTTPS://www.site1.example:443/1#top", "http://a/", "http://zz/"
    ) == [1]
    assert fetch_ids("http://busy.example") == [0, *range(100, 140)]
    assert fetch_ids("site1.example/1", "site1.example/10", prefix=True) == [
        1,
        10,
        13,
        16,
        19,
    ]


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    captures_df = spark.range(10, 50).selectExpr(
        "'http://example.org/' || id AS url",
        "'f' AS file",
        "id AS offset",
        "1L AS length",
    )
    write_index(captures_df, f"{tmp_path}/index", block_lines=4)
    key = "org,example)/27"
    for index_path in tmp_path.glob("index/*.idx"):
        with index_path.with_suffix(".cdx.gz").open("r+b") as cdx_file:
            for first, last, offset, length in map(
                str.split, index_path.read_text().splitlines()
            ):
                if not first <= key <= last:
                    cdx_file.seek(int(offset))
                    cdx_file.write(b"?" * int(length))
    actual_df = find_captures(
        make_urls_df(spark, "http://example.org/27"), f"{tmp_path}/index"
    )
    assert collect_sorted(actual_df) == [(key, "f", 27, 1)]


def test_url_keys_reverse_the_host(spark):
    keys = {
        "https://user@www.Example.org/A b?y=1&x=2#z": "org,example)/a%20b?x=2&y=1",
        "http://a.b.example.org:8080": "org,example,b,a:8080)/",
        None: ")/",
    }
    assert (
        dict(make_urls_df(spark, *keys).select("url", url_key(F.col("url"))).collect())
        == keys
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "a", "é"), (2, "b", "é"), (3, "c", "x"), (4, "d", "x")]
    )
    write_archive(pages_df, f"{tmp_path}/out", revisit_from_bytes=2)
    revisits_df = fetch_records(pages_df, f"{tmp_path}/out").filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted(revisits_df.select("page_id")) == [(1,)]


def test_output_is_byte_identical_regardless_of_row_order(spark, tmp_path):
    contents = []
    for name, rows in {"one": PAGES, "other": PAGES[::-1]}.items():
        write_archive(
            make_pages_df(spark, rows).coalesce(1),
            f"{tmp_path}/{name}",
            datetime(2024, 1, 1),
        )
        contents.append(
            {path.name: path.read_bytes() for path in tmp_path.glob(f"{name}/**/*.gz")}
        )
    assert contents[0] == contents[1] != {}


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, []), f"{tmp_path}/out")
    assert (
        resolve_revisits(
            fetch_records(make_urls_df(spark, "a"), f"{tmp_path}/out")
        ).collect()
        == []
    )


def test_read_record_rejects_corrupted_payload():
    record = build_page_record(
        Page(1, "a"), b"right", None, "2024-01-01T00:00:00Z", "here"
    )
    with pytest.raises(ValueError, match="damaged"):
        read_record(gzip.compress(gzip.decompress(record).replace(b"right", b"wrong")))
