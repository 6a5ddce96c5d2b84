"""Parquet table storage with atomic multi-table commits.

Recurring jobs need to replace, append to and upsert several tables in one transaction.
`Store` provides this on plain Parquet. Every write goes to a new folder under ``data/``, and
a commit adds a small manifest to ``commits/`` that lists each table's folders. Readers see only
committed folders, so a job that fails at any point leaves the previous version readable and can
safely be rerun. Nothing is ever overwritten or deleted. A store supports one writer job at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger import filesystem
from tripledger.operators.rows import join_null_safe, union_by_name
from tripledger.operators.sieves import split_by_bloom_filter
from tripledger.sinks.tables import read_table, write_table

# Optional boolean tombstone column for `Store.upsert`: true deletes the row with that key.
DELETED = "_deleted"

# Tiered compaction merges this many folders, each covering the same number of writes, into one.
# This keeps the folder count and write amplification low as the table's history grows.
MERGED_FOLDERS = 16


@dataclass
class _TableMetadata:
    """A table's schema and storage layout.

    If ``key`` is set, the first folder is the base and the rest hold upserts. ``hidden`` maps each
    folder to the predicates matching rows that have since been replaced.
    """

    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    hidden: dict[str, list[str]] = field(default_factory=dict)
    writes: int = 0


class Store:
    """The latest committed snapshot of the tables under ``folder``, plus this instance's changes.

    Different tables may be written from different threads.

    Attributes:
        notes: small JSON metadata values committed with the tables, such as a job's progress.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._version = self._last_version()
        if self._version:
            commit = json.loads(
                filesystem.read_text(spark, self._commit_path(self._version))
            )
            self.notes = commit["notes"]
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in commit["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later changes."""
        table = self._tables[name]
        if table.key:
            return self._read_upserted(table)
        if not table.partition_by:
            return self._scan(table, table.folders)
        return union_by_name(
            self._read_visible(table, folder) for folder in table.folders
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the entire table with ``rows`` and return the written rows."""
        table = _TableMetadata(rows.schema.jsonValue(), partition_by=list(partition_by))
        return self._add(name, table, rows)

    def replace_where(self, name: str, rows: DataFrame, predicate: str) -> DataFrame:
        """Replace the partitions that match the SQL ``predicate``, leaving the others unchanged."""
        table = self._tables[name]
        if not table.partition_by:
            raise ValueError(f"Table {name} is not partitioned.")
        written = self._add(name, table, rows.filter(predicate))
        for folder in table.folders[:-1]:
            table.hidden.setdefault(folder, []).append(predicate)
        return written

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        return self._add(
            name,
            self._tables.get(name) or _TableMetadata(rows.schema.jsonValue()),
            rows,
        )

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows``, which must be unique by ``key``. Only these rows are written."""
        table = self._tables.get(name)
        changes = rows.selectExpr(
            *[column for column in rows.columns if column != DELETED],
            DELETED if DELETED in rows.columns else f"false AS {DELETED}",
            f"{len(table.folders) if table else 0} AS _step",
        )
        self._add(
            name,
            table or _TableMetadata(changes.schema.jsonValue(), key=list(key)),
            changes,
        )

    def clear(self) -> None:
        """Reset all tables and notes, so the next commit contains only subsequent writes."""
        self._tables, self.notes = {}, {}

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending changes together with the given ``notes``.

        Raises:
            FileExistsError: if another job has committed since this store was opened.
        """
        self.notes.update(notes)
        tables = {name: asdict(table) for name, table in self._tables.items()}
        filesystem.write_text_atomically(
            self.spark,
            self._commit_path(self._version + 1),
            json.dumps({"notes": self.notes, "tables": tables}),
            drafts=f"{self.folder}/drafts",
        )
        self._version += 1

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders left by earlier versions and interrupted runs.

        They are safe to delete when no job is writing to the store or reading an earlier version.
        """
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        root = f"{filesystem.qualify_path(self.spark, self.folder)}/"
        data_paths = filesystem.expand_glob(self.spark, f"{root}data/*/*")
        return [
            path for path in data_paths if path.removeprefix(root) not in referenced
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"

    def _last_version(self) -> int:
        """Return the latest committed version.

        Versions are consecutive, so an exponential search avoids listing every commit.
        """

        def is_at_or_past_latest(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_path(version + 1))

        upper_bound = 0
        while not is_at_or_past_latest(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, key=is_at_or_past_latest
        )

    def _add(self, name: str, table: _TableMetadata, rows: DataFrame) -> DataFrame:
        written = self._write(name, table, rows)
        self._tables[name] = table
        write_count = table.writes = table.writes + 1
        while write_count % MERGED_FOLDERS == 0 and not table.partition_by:
            self._merge_newest(name, table)
            write_count //= MERGED_FOLDERS
        return written

    def _write(self, name: str, table: _TableMetadata, rows: DataFrame) -> DataFrame:
        folder = f"data/{name}/{uuid.uuid4().hex}"
        written = write_table(
            rows, f"{self.folder}/{folder}", partition_by=table.partition_by
        )
        table.folders.append(folder)
        return written

    def _merge_newest(self, name: str, table: _TableMetadata) -> None:
        start_index = len(table.folders) - MERGED_FOLDERS
        rows = self._scan(table, table.folders[start_index:])
        if table.key:
            rows = _get_latest_by_key(rows, table.key).withColumn(
                "_step", F.lit(start_index)
            )
        self._write(name, table, rows)
        del table.folders[start_index:-1]

    def _scan(self, table: _TableMetadata, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return read_table(self.spark, paths, StructType.fromJson(table.schema))

    def _read_visible(self, table: _TableMetadata, folder: str) -> DataFrame:
        is_replaced = " OR ".join(
            f"({predicate})" for predicate in table.hidden.get(folder, [])
        )
        rows = self._scan(table, [folder])
        return rows.filter(f"({is_replaced}) IS NOT TRUE") if is_replaced else rows

    def _read_upserted(self, table: _TableMetadata) -> DataFrame:
        base_folder, *upsert_folders = table.folders
        rows = self._scan(table, [base_folder])
        if upsert_folders:
            changes = self._scan(table, upsert_folders)
            candidates, unchanged = split_by_bloom_filter(rows, changes, table.key)
            false_positives = join_null_safe(
                candidates, changes.select(*table.key), table.key, "left_anti"
            )
            if len(upsert_folders) > 1:
                changes = _get_latest_by_key(changes, table.key)
            rows = union_by_name([unchanged, false_positives, changes])
        return rows.filter(f"NOT {DELETED}").drop(DELETED, "_step")


def _get_latest_by_key(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("_step"))
    )
    return changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def compute_changes(
    current: DataFrame, desired: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff ``current`` and ``desired`` into inserts, updates and deletes for `Store.upsert`."""
    value_columns = ", ".join(name for name in desired.columns if name not in key)
    aliased_key = [f"{name} AS stored_{name}" for name in key]
    before = current.selectExpr(*aliased_key, f"struct({value_columns}) AS stored")
    after = desired.selectExpr(*key, f"struct({value_columns}) AS wanted")
    join_condition = F.expr(" AND ".join(f"{name} <=> stored_{name}" for name in key))
    columns = [
        (
            f"coalesce({name}, stored_{name}) AS {name}"
            if name in key
            else f"wanted.{name}"
        )
        for name in desired.columns
    ]
    return (
        before.join(after, join_condition, "full")
        .filter("stored IS DISTINCT FROM wanted")
        .selectExpr(*columns, f"wanted IS NULL AS {DELETED}")
    )
