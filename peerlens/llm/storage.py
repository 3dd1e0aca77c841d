"""Helpers for intermediate tables and shard files on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from peerlens.runtime import RollingCheckpoint, checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up the upstream shuffle files.

    Spark otherwise retains shuffle files until garbage collection, so a multi-step job would need
    disk space for all of its shuffles at once. A DataFrame captures the cleanup setting when it is
    created, so the session's original value is restored before any job starts.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        cleanup_enabled_df = rows.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
    return checkpoint(cleanup_enabled_df)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and reload them with accurate size statistics."""
    return RollingCheckpoint().store(rows)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential reads inside a task."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_stream(fs_path, compression=None, buffer_size=2**20)


def open_seekable(path: str) -> pa.NativeFile:
    """Open a file for random-access reads inside a task."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file inside a task and rename it to ``path`` on success.

    A failed attempt leaves a hidden file that readers ignore, and a retry writes a new one.
    """
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.pending"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
