"""Spark session setup, shared working directories, checkpointing and caching."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripledger import filesystem

T = TypeVar("T")

# Maximum number of Spark actions that one job submits concurrently.
MAX_CONCURRENT_ACTIONS = 8


def session_builder(app_name: str = "tripledger") -> SparkSession.Builder:
    """Return a session builder; master, memory and partition counts are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Batch and streaming jobs reuse more generated code than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Capturing each column expression's Python call site makes planning several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tripledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory for one run of ``job_name``."""
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    Unlike `checkpoint_reliably`, this gives Spark accurate size statistics for choosing between a
    broadcast join and a shuffle join. The table exists for the lifetime of the application.
    """
    staging_dir = new_run_dir(rows.sparkSession, "staged")
    filesystem.create_temp_folder(rows.sparkSession, staging_dir)
    rows.write.parquet(staging_dir, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
