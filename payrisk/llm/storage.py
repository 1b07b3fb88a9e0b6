"""Direct file I/O from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from payrisk.sources.files import Folder

_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Check that the folder is empty, so nothing can be overwritten, and return its path."""
    if Folder(spark, str(folder)).names():
        raise FileExistsError(f"{folder} is not empty")
    return str(folder).rstrip("/")


def get_task_file_name(suffix: str) -> str:
    """Return the current task's output file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. A lost executor leaves at most a hidden temporary file."""
    filesystem, resolved_path = _resolve_filesystem(path)
    folder = posixpath.dirname(resolved_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(path.removeprefix("file:"))
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    return fs.FileSystem.from_uri(
        path.replace("s3a", "s3", 1) if scheme == "s3a" else path
    )
