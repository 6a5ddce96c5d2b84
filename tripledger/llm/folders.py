"""Helpers for reading and writing folders of binary files directly from Spark tasks.

File names are derived from the partition, and a file becomes visible only once complete. Retries
are therefore idempotent: a task overwrites its own files and leaves no extras under a listed name.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from tripledger import filesystem
from tripledger.task_files import (
    create_whole,
    resolve_filesystem,
    register_pickle_by_value,
)

_STAGING_DIR = "_drafts"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path, usable on every node.

    Raises:
        FileExistsError: if the path already exists.
    """
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    filesystem.make_folder(spark, f"{folder}/{_STAGING_DIR}")
    return filesystem.qualify_path(spark, folder)


def create_file(folder: str, name: str) -> AbstractContextManager[pa.NativeFile]:
    """Open a file for writing from inside a task, in a folder made by `create_output_folder`."""
    fs, path = resolve_filesystem(folder)
    return create_whole(fs, f"{path}/{name}", f"{path}/{_STAGING_DIR}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for range reads from inside a task."""
    fs, path = resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


register_pickle_by_value(__name__)
