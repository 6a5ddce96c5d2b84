"""Shared file system utilities that use the Spark session's Hadoop configuration."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Add the scheme and authority to ``location`` so it resolves identically on every node."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder. Intended for small folders only."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a temporary folder that is deleted recursively when the application exits.

    Raises:
        FileExistsError: if ``folder`` already exists, so only this run's files are ever deleted.
    """
    fs, path = _resolve(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to ``destination`` without overwriting.

    Raises:
        FileExistsError: if ``destination`` already exists or the rename fails.
    """
    fs, target = _resolve(spark, destination)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_resolve(spark, source)[1], target):
        raise FileExistsError(destination)


def write_text_atomically(
    spark: SparkSession, location: str, text: str, drafts: str
) -> None:
    """Create a small file atomically by staging it in the ``drafts`` folder and renaming it."""
    temp_location = f"{drafts}/{uuid.uuid4().hex}"
    fs, path = _resolve(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)
