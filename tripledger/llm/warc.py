"""Build and parse WARC 1.1 records, each compressed as a separate gzip member for random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from tripledger.task_files import register_pickle_by_value

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class Page(NamedTuple):
    """The key that distinguishes captures with the same payload."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. Revisits have no ``payload``, and only they have an ``original_id``."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    original_id: str | None
    payload_digest: str
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(fields, b"format: WARC File Format 1.1\r\n")


def build_page_record(
    page: Page, payload: bytes, original: Page | None, date: str, place: str
) -> bytes:
    """Build a response record, or a revisit if the payload's ``original`` has a different page id.

    An original's record id is derived from its content so that other tasks can reference it. Every
    other record id also depends on ``place``, the record's position in the archive.
    """
    digest = _digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            date, digest, *page, None if page == original else place
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE
    if original is None or original.page_id == page.page_id:
        return _compress_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, *original, None),
        "WARC-Refers-To-Target-URI": _target_uri(original.url),
        "WARC-Refers-To-Date": date,
    }
    return _compress_record(fields, http_header)


def read_record(gzip_member: bytes) -> Record:
    """Parse a response or revisit record from a single gzip member.

    Raises:
        ValueError: if the content length or payload digest does not match the header.
    """
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    payload = body[:length].partition(_BLANK_LINE)[2] if is_response else None
    has_valid_framing = version == _VERSION and body[length:] == _BLANK_LINE
    if not has_valid_framing or (is_response and _digest(payload) != digest):
        raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged.")
    return Record(
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=fields["WARC-Target-URI"],
        record_id=fields["WARC-Record-ID"],
        record_type=fields["WARC-Type"],
        original_id=fields.get("WARC-Refers-To"),
        payload_digest=digest,
        payload=payload,
    )


def _compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION, *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode the spaces and control characters that would break a header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


register_pickle_by_value(__name__)
