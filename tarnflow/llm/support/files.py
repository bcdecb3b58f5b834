"""Binary file I/O on shared storage for Spark tasks, using Arrow filesystems."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tarnflow.sources.storage import resolve_hadoop_path, make_dirs


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, which resolves identically on every executor."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI; raise ``FileExistsError`` if not empty."""
    make_dirs(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{path} is not empty")
    return qualify_path(spark, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, replacing any output from an earlier attempt."""
    fs, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")
