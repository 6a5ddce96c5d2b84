"""A two-level index that maps URLs to archive records.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous.
Index lines (``key file offset length``) are stored in gzip blocks, and a sparse block index holds
one ``first-key last-key offset length`` line per block. A lookup binary-searches the block index
and then reads only the blocks that may contain its key.

Each task writes one key range as a ``.cdx.gz`` file of blocks and an ``.idx`` file with their block
index. The ``parts`` Parquet table lists these ranges.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.filesystem import qualify_path
from tripledger.llm.folders import create_file, create_output_folder, open_file
from tripledger.llm.row_streams import map_rows
from tripledger.task_files import register_pickle_by_value

BLOCK_LINES = 1000

# Appended to a key to form the exclusive upper bound of an exact or a prefix match, respectively.
# Neither byte occurs in a key.
_AFTER_KEY, _AFTER_PREFIX = b"\x00", b"\xff"


def url_key(url: Column) -> Column:
    """Build a SURT-style key: ``https://www.Example.org/A?y&x#z`` becomes ``org,example)/a?x&y``.

    The scheme, user info, leading ``www``, default ports and fragment are dropped, and spaces and
    control characters become ``%20``. A null URL is treated as an empty string.
    """
    normalised = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    pattern = r"^(?:[^/?#]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)([^/?#]*)/?([^?#]*)(\??)([^#]*)"
    host, port, path, query_separator, query = (
        F.regexp_extract(normalised, pattern, n) for n in range(1, 6)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        path,
        query_separator,
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``url, file, offset, length`` rows to a new ``folder``."""
    folder = create_output_folder(captures.sparkSession, folder)
    # Also sort by file and offset so that a hot key can be spread across partitions.
    sorted_captures = captures.select(
        url_key(F.col("url")).alias("key"), "file", "offset", "length"
    ).orderBy("key", "file", "offset")
    write_partition = partial(_write_part, folder, block_lines)
    parts = map_rows(
        sorted_captures,
        write_partition,
        "first_key binary, last_key binary, part string",
    )
    parts.write.parquet(f"{folder}/parts")


def find_captures(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Return ``key, file, offset, length`` once for each capture matching the key of a ``url``.

    With ``prefix``, keys are matched by prefix, which finds a whole site or directory.
    """
    spark = urls.sparkSession
    folder = qualify_path(spark, folder)
    # Safe to collect: one row per writer task, regardless of the number of captures.
    parts = [tuple(row) for row in spark.read.parquet(f"{folder}/parts").collect()]
    parts.sort(key=itemgetter(2))
    end = _AFTER_PREFIX if prefix else _AFTER_KEY

    keys = (
        urls.select(url_key(F.col("url")).cast("binary").alias("key"))
        .distinct()
        .orderBy("key")
    )
    block_columns = ("part", "offset", "length")
    requests = map_rows(
        keys,
        partial(_find_blocks, folder, parts, end),
        "part string, offset long, length long, key binary",
    )
    return map_rows(
        requests.repartition(max(len(parts), 1), *block_columns).sortWithinPartitions(
            *block_columns
        ),
        partial(_read_blocks, folder, end),
        "key string, file string, offset long, length long",
    )


def _write_part(
    folder: str, block_lines: int, captures: Iterator[tuple]
) -> Iterator[tuple]:
    first_capture = next(captures, None)
    if first_capture is None:
        return
    part = f"part-{TaskContext.get().partitionId():07d}"
    with (
        create_file(folder, f"{part}.idx") as index_file,
        create_file(folder, f"{part}.cdx.gz") as cdx_file,
    ):
        for block in batched(chain([first_capture], captures), block_lines):
            text = "".join("{} {} {} {}\n".format(*capture) for capture in block)
            offset, last_key = cdx_file.tell(), block[-1][0]
            length = cdx_file.write(
                gzip.compress(text.encode(), compresslevel=6, mtime=0)
            )
            index_file.write(f"{block[0][0]} {last_key} {offset} {length}\n".encode())
    yield first_capture[0].encode(), last_key.encode(), part


def _find_blocks(
    folder: str, parts: Sequence[tuple], end: bytes, keys: Iterator[tuple]
) -> Iterator[tuple]:
    @lru_cache(maxsize=4)
    def load_block_index(part: str) -> list[list[bytes]]:
        with open_file(folder, f"{part}.idx") as source:
            return _split_lines(source.read())

    for (key,) in keys:
        for _, _, part in _find_overlapping_ranges(parts, key, key + end):
            for _, _, offset, length in _find_overlapping_ranges(
                load_block_index(part), key, key + end
            ):
                yield part, int(offset), int(length), key


def _read_blocks(folder: str, end: bytes, requests: Iterator[tuple]) -> Iterator[tuple]:
    for (part, offset, length), block_requests in groupby(
        requests, itemgetter(0, 1, 2)
    ):
        with open_file(folder, f"{part}.cdx.gz") as source:
            lines = _split_lines(gzip.decompress(source.read_at(length, offset)))
        keys, matched_indices = [line[0] for line in lines], set()
        for *_, key in block_requests:
            matched_indices.update(
                range(bisect_left(keys, key), bisect_left(keys, key + end))
            )
        for key, file, record_offset, record_length in (
            lines[i] for i in sorted(matched_indices)
        ):
            yield key.decode(), file.decode(), int(record_offset), int(record_length)


def _find_overlapping_ranges(
    ranges: Sequence[Sequence], low: bytes, high: bytes
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` ranges for overlaps with ``[low, high)``."""
    start = bisect_left(ranges, low, key=itemgetter(1))
    return ranges[start : bisect_left(ranges, high, start, key=itemgetter(0))]


def _split_lines(text: bytes) -> list[list[bytes]]:
    return [line.split(b" ") for line in text.splitlines()]


register_pickle_by_value(__name__)
