"""Find statement files by glob pattern and split them into chunks of records on the executors.

Files are streamed, so they can be of any size. Records are split into cells later, in the JVM.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tripledger import filesystem
from tripledger.runtime import staged
from tripledger.sources.records import RECORD
from tripledger.task_files import resolve_filesystem, register_pickle_by_value

# Target chunk size, and the read size used when scanning for a line ending, both in bytes.
_RUN_BYTES = 1 << 20
_PEEK_BYTES = 1 << 12

_FILES = pa.schema({"file_no": pa.int64(), "path": pa.string(), "size": pa.int64()})
_RUNS = pa.schema(
    {
        "file_no": pa.int64(),
        "path": pa.string(),
        "split_start": pa.int64(),
        "header": pa.string(),
        "records": pa.list_(pa.string()),
    }
)

Batches = Iterator[pa.RecordBatch]


def match_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return ``file_no, path, size`` for each glob match, numbered by pattern and then by name.

    Raises:
        FileNotFoundError: if a pattern matches nothing.
    """
    globs = pa.array(
        [filesystem.qualify_path(spark, pattern) for pattern in patterns], pa.string()
    )
    patterns_df = spark.createDataFrame(
        pa.table({"number": range(len(globs)), "pattern": globs})
    )
    files = staged(patterns_df.mapInArrow(_match_patterns, from_arrow_schema(_FILES)))
    if unmatched := files.where("size IS NULL").first():
        raise FileNotFoundError(unmatched.path)
    return files


def read_record_chunks(files: DataFrame, splittable: bool) -> DataFrame:
    """Read the files from `match_files` as rows with a raw ``header`` and a chunk of ``records``.

    ``split_start`` orders the chunks within a file, and every file has at least one. If
    ``splittable`` is true, files are split across tasks at line boundaries.
    """
    spark = files.sparkSession
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_size = partition_bytes if splittable else "size + 1"
    (size,) = files.selectExpr("coalesce(sum(size), 0)").first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(size / partition_bytes)
    )
    # Repartition round-robin: with about one split per task, hash partitioning would cause skew.
    return (
        files.selectExpr("*", f"explode(sequence(0L, size, {split_size})) AS start")
        .selectExpr("*", f"start + {split_size} AS stop")
        .repartition(num_partitions)
        .mapInArrow(_read_ranges, from_arrow_schema(_RUNS))
    )


def _glob(arrow_fs: fs.FileSystem, pattern: str) -> list[fs.FileInfo]:
    exact_match = arrow_fs.get_file_info(pattern)
    if exact_match.type != fs.FileType.NotFound or not re.search(r"[*?\[]", pattern):
        return [exact_match]
    parent, _, name = pattern.rpartition("/")
    folders = [
        entry
        for entry in _glob(arrow_fs, parent)
        if entry.type == fs.FileType.Directory
    ]
    listings = (
        arrow_fs.get_file_info(fs.FileSelector(folder.path)) for folder in folders
    )
    return [
        entry
        for entries in listings
        for entry in entries
        if fnmatchcase(entry.base_name, name)
        and not entry.base_name.startswith((".", "_"))
    ]


def _match_patterns(batches: Batches) -> Batches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        arrow_fs, pattern = resolve_filesystem(row["pattern"])
        scheme = row["pattern"].removesuffix(pattern)
        matches = sorted(
            (file.path, file.size) for file in _glob(arrow_fs, pattern) if file.is_file
        )
        files = [
            {
                "file_no": row["number"] << 32 | index,
                "path": scheme + path,
                "size": size,
            }
            for index, (path, size) in enumerate(matches or [(pattern, None)])
        ]
        yield pa.RecordBatch.from_pylist(files, _FILES)


def _find_line_start(source: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size."""
    while 0 < position < source.size():
        newline_index = source.read_at(_PEEK_BYTES, position - 1).find(b"\n")
        if newline_index >= 0:
            return position + newline_index
        position += _PEEK_BYTES
    return min(position, source.size())


def _iter_record_chunks(
    source: pa.NativeFile, start: int, stop: int, size: int
) -> Iterator[tuple[int, list]]:
    """Yield the start offset and records of each non-empty chunk of about ``size`` bytes."""
    read_size = size
    while start < stop:
        text = source.read_at(min(read_size, stop - start), start).decode("iso-8859-15")
        records, consumed = list(re.finditer(RECORD, text)), len(text)
        if records and start + read_size < stop:
            # The last record may be incomplete, so defer it to the next chunk.
            consumed = records.pop().start()
        if records:
            yield start + records[0].start(), [record[0] for record in records]
        start = start + consumed
        read_size = size if consumed else 2 * read_size


def _read_ranges(batches: Batches) -> Batches:
    to_batch = partial(pa.RecordBatch.from_pylist, schema=_RUNS)
    for split in (row for batch in batches for row in batch.to_pylist()):
        arrow_fs, path = resolve_filesystem(split["path"])
        with arrow_fs.open_input_file(path) as source:
            header_start, (header, *_) = next(
                _iter_record_chunks(source, 0, split["size"], _PEEK_BYTES), (0, [None])
            )
            header_end = header_start + len(header or "")
            start, stop = (
                max(_find_line_start(source, split[bound]), header_end)
                for bound in ("start", "stop")
            )
            metadata = split | {"header": header}
            yield to_batch([metadata | {"records": []}])
            for split_start, records in _iter_record_chunks(
                source, start, stop, _RUN_BYTES
            ):
                yield to_batch(
                    [metadata | {"split_start": split_start, "records": records}]
                )


register_pickle_by_value(__name__)
