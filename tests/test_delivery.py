"""Tests for memory usage when writing files to the inbox. File contents are synthetic."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tests import making
from tripledger.sources import inbox

MIB = 1 << 20


def test_write_to_inbox_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def record_batch_sizes(_inbox, batches):
        (tmp_path / "sizes").write_text(" ".join(str(len(batch)) for batch in batches))
        yield from ()

    monkeypatch.setattr(inbox, "_write_files", record_batch_sizes)
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "id AS file_id",
        "id AS batch_id",
        "'card' AS feed",
        "'a.csv' AS file_name",
        f"binary(rpad(string(id), {MIB}, 'x')) AS file_bytes",
    )
    inbox.write_to_inbox(files_df, str(tmp_path / "inbox"))
    batch_sizes = [int(size) for size in (tmp_path / "sizes").read_text().split()]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 9
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_write_files_does_not_copy_file_bytes(tmp_path):
    files = [
        making.file(file_id, bytes([file_id]) * MIB) | {"group": 0}
        for file_id in range(8)
    ]
    batches = iter([pa.RecordBatch.from_pylist(files)])
    tracemalloc.start()
    try:
        list(inbox._write_files(f"file:{tmp_path}", batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < MIB
    written = [path.read_bytes() for path in sorted(tmp_path.rglob("*.csv"))]
    assert written == [file["file_bytes"] for file in files]
