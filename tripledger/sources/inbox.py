"""Read and write the inbox, a directory tree of uploaded statement files.

The layout is ``feed=<feed>/batch=<batch id>/<file id>_<file name>``, with the feed and file name
percent-encoded. File IDs order the files within a batch. If a name is too long, the file is stored
under its ID alone, with the name in the sidecar file ``_<file id>.name``. Other names starting with
``.`` or ``_`` are ignored, so an upload can be written under such a name and then renamed.

A feed's batches may be partitioned into ``group=<any text>`` subdirectories, for example one per
day. Groups are listed in parallel, so large feeds should use them.

Files are listed and read on the executors. Spark's ``binaryFile`` source would hold the entire
listing in one process, and it skips empty files, which must fail their batch.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripledger import filesystem
from tripledger.runtime import checkpoint_reliably, default_settings
from tripledger.sources.records import FAULT
from tripledger.task_files import (
    create_whole,
    resolve_filesystem,
    register_pickle_by_value,
)

# Fault codes for entries that don't follow the layout or have a duplicate ID within their batch.
STRAY_FILE = "stray_file"
REPEATED_ID = "repeated_id"

# Target input size per task, and the estimated cost of opening a file, both in bytes.
_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 16 << 10

# Target sizes of the Arrow batches transferred between Python and the JVM.
_BYTES_PER_BATCH = 8 << 20
_NAMES_PER_BATCH = 10_000

# Maximum file name length that file systems allow, in bytes.
_NAME_LIMIT = 255

# Batches are hash-partitioned into this many groups on write.
_GROUPS = 4096

_BATCH_NAME = re.compile(r"batch=(-?[0-9]+)")
_FILE_NAME = re.compile(r"(-?[0-9]+)(?:_.*)?", re.DOTALL)

_IDENTITY = [
    ("file_id", pa.int64()),
    ("batch_id", pa.int64()),
    ("feed", pa.string()),
    ("file_name", pa.string()),
]
_LISTING = pa.schema([*_IDENTITY, ("path", pa.string()), ("size", pa.int64())])
_FILES = pa.schema([*_IDENTITY, ("file_bytes", pa.binary()), (FAULT, pa.string())])

Batches = Iterator[pa.RecordBatch]


def read_inbox(
    spark: SparkSession,
    inbox: str,
    feeds: Sequence[str] | None = None,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Read a snapshot of the inbox as ``file_id, batch_id, feed, file_name, file_bytes, fault``.

    Entries with a ``fault`` are not read, and IDs that can't be parsed from their paths are null.

    Args:
        spark: the Spark session.
        inbox: the root directory of the inbox.
        feeds: read only these feeds.
        skip: files to exclude before reading, using an anti-join on all of its columns.
    """
    return _read(*_list_inbox(spark, inbox, feeds, skip))


def read_inbox_in_chunks(
    spark: SparkSession,
    inbox: str,
    portion_bytes: int,
    feeds: Sequence[str] | None = None,
    skip: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield `read_inbox` rows in one or more chunks of about ``portion_bytes``, split by batch."""
    inbox, listing, size = _list_inbox(spark, inbox, feeds, skip)
    num_chunks = max(math.ceil(size / portion_bytes), 1)
    for chunk_index in range(num_chunks):
        chunk_df = listing.where(
            f"pmod(xxhash64(batch_id), {num_chunks}) = {chunk_index}"
        )
        yield _read(inbox, chunk_df, size // num_chunks)


def write_to_inbox(files: DataFrame, inbox: str) -> str:
    """Write archived files to the inbox unchanged and return the inbox's fully qualified path."""
    inbox = filesystem.qualify_path(files.sparkSession, inbox)
    filesystem.make_folder(files.sparkSession, inbox)
    group_expr = f"pmod(xxhash64(batch_id), {_GROUPS}) AS group"
    # Each row holds an entire file, so Spark's default batch of 10,000 rows would be too large.
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH)}
    with default_settings(files.sparkSession, arrow_conf):
        (
            files.selectExpr(*dict(_IDENTITY), "file_bytes", group_expr)
            .mapInArrow(partial(_write_files, inbox), "files bigint")
            .write.save(format="noop", mode="append")
        )
    return inbox


def _list_inbox(
    spark: SparkSession, inbox: str, feeds: Sequence[str] | None, skip: DataFrame | None
) -> tuple[str, DataFrame, int]:
    """Return the inbox's fully qualified path, file listing and estimated read cost in bytes."""
    inbox = filesystem.qualify_path(spark, inbox)
    feed_folders = [
        name
        for name in filesystem.list_names(spark, inbox)
        if name.startswith("feed=")
        and (feeds is None or _parse_feed_name(name) in feeds)
    ]
    # Spark has no size estimate for a DataFrame created from a list. An estimate based on these few
    # rows would make everything read from them look small enough to broadcast.
    listing = (
        spark.createDataFrame([(name,) for name in feed_folders], "path string")
        .mapInArrow(partial(_list_feeds, inbox), "path string")
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(_list_files, inbox), from_arrow_schema(_LISTING))
    )
    if skip is not None:
        listing = listing.join(skip, skip.columns, "left_anti")
    # Checkpoint so that all downstream stages and their retries see the same files.
    listing = checkpoint_reliably(listing)
    (size,) = listing.selectExpr(f"sum(coalesce(size, 0) + {_OPEN_COST_BYTES})").first()
    return inbox, listing, size or 0


def _read(inbox: str, listing: DataFrame, size: int) -> DataFrame:
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    key_columns = ("feed", "batch_id", "file_id")
    fault_expr = f"""CASE WHEN file_id IS NULL THEN '{STRAY_FILE}'
        WHEN count(*) OVER (PARTITION BY {", ".join(key_columns)}) > 1 THEN '{REPEATED_ID}' END"""
    return (
        listing.repartition(
            max(parallelism, math.ceil(size / _BYTES_PER_TASK)), *key_columns
        )
        .withColumn(FAULT, F.expr(fault_expr))
        .mapInArrow(partial(_read_files, inbox), from_arrow_schema(_FILES))
    )


def _parse_feed_name(folder_name: str) -> str:
    return unquote(folder_name.removeprefix("feed="))


def _parse_id(name: str, pattern: re.Pattern) -> int | None:
    match = pattern.fullmatch(name)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def _iter_paths(batches: Batches) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _entries(arrow_fs: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    entries = arrow_fs.get_file_info(fs.FileSelector(folder))
    return (entry for entry in entries if not entry.base_name.startswith((".", "_")))


def _list_feeds(inbox: str, batches: Batches) -> Batches:
    arrow_fs, root = resolve_filesystem(inbox)
    for folder in _iter_paths(batches):
        for entries in batched(
            _entries(arrow_fs, f"{root}/{folder}"), _NAMES_PER_BATCH
        ):
            yield pa.record_batch(
                {"path": [f"{folder}/{entry.base_name}" for entry in entries]}
            )


def _list_files(inbox: str, batches: Batches) -> Batches:
    arrow_fs, root = resolve_filesystem(inbox)

    def walk(
        path: str, entry: fs.FileInfo, batch_id: int | None = None
    ) -> Iterator[dict]:
        entry_batch_id = _parse_id(entry.base_name, _BATCH_NAME)
        is_batch_or_group = entry_batch_id is not None or entry.base_name.startswith(
            "group="
        )
        if batch_id is None and is_batch_or_group and not entry.is_file:
            for child in _entries(arrow_fs, f"{root}/{path}"):
                yield from walk(f"{path}/{child.base_name}", child, entry_batch_id)
        else:
            yield _build_file_metadata(path, entry, batch_id)

    roots = (
        (path, arrow_fs.get_file_info(f"{root}/{path}"))
        for path in _iter_paths(batches)
    )
    for rows in batched(
        (file for entry in roots for file in walk(*entry)), _NAMES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(rows), _LISTING)


def _build_file_metadata(
    path: str, entry: fs.FileInfo, batch_id: int | None
) -> dict[str, object]:
    name = entry.base_name
    file_id = (
        _parse_id(name, _FILE_NAME) if entry.is_file and batch_id is not None else None
    )
    return {
        "file_id": file_id,
        "batch_id": batch_id,
        "feed": _parse_feed_name(path.partition("/")[0]),
        "file_name": name if file_id is None else unquote(name.partition("_")[2]),
        "path": path,
        "size": entry.size,
    }


def _load_file(arrow_fs: fs.FileSystem, path: str) -> dict[str, object]:
    """Read a file's bytes, plus its original name if it has a sidecar file."""
    with arrow_fs.open_input_file(path) as stream:
        file_data = {"file_bytes": stream.read()}
    folder, _, name = path.rpartition("/")
    if "_" not in name and arrow_fs.get_file_info(f"{folder}/_{name}.name").is_file:
        with arrow_fs.open_input_file(f"{folder}/_{name}.name") as stream:
            file_data["file_name"] = stream.read().decode()
    return file_data


def _read_files(inbox: str, batches: Batches) -> Batches:
    arrow_fs, root = resolve_filesystem(inbox)
    buffer, buffered_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        buffer.append(
            row if row[FAULT] else row | _load_file(arrow_fs, f"{root}/{row['path']}")
        )
        buffered_bytes += row["size"] or 0
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _FILES)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _FILES)


def _write_files(inbox: str, batches: Batches) -> Batches:
    arrow_fs, root = resolve_filesystem(inbox)
    staging_dir = f"{root}/_drafts"
    arrow_fs.create_dir(staging_dir)

    def write_file(path: str, content: bytes | pa.Buffer) -> None:
        with create_whole(arrow_fs, path, staging_dir) as stream:
            stream.write(content)

    for batch in batches:
        for file, content in zip(
            batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
        ):
            feed = quote(file["feed"], safe="")
            folder = (
                f"{root}/feed={feed}/group={file['group']}/batch={file['batch_id']}"
            )
            name = f"{file['file_id']}_{quote(file['file_name'], safe='')}"
            if len(name) > _NAME_LIMIT:
                name = str(file["file_id"])
                write_file(f"{folder}/_{name}.name", file["file_name"].encode())
            write_file(f"{folder}/{name}", content.as_buffer())
        # Yielding a column of the input batch would keep the entire batch in memory.
        yield pa.record_batch({"files": [len(batch)]})


register_pickle_by_value(__name__)
