"""File I/O within Spark tasks, for files that no Spark reader or writer can handle.

These functions are pickled by value, so the package need not be installed on the executors.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they are serialized with the tasks that call them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI produced by `filesystem.qualify_path`."""
    scheme, authority, *_ = urlsplit(uri)
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


@contextmanager
def create_whole(
    system: fs.FileSystem, path: str, drafts: str
) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` once complete, so task retries are safe.

    The temporary file is created in the staging directory ``drafts``, which must already exist.
    """
    temp_path = f"{drafts}/{uuid.uuid4().hex}"
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    system.create_dir(posixpath.dirname(path))
    system.move(temp_path, path)


register_pickle_by_value(__name__)
