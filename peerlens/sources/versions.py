"""Atomic replacement of a directory's contents on any filesystem, without renames or deletes.

Each write goes to its own version subdirectory and is committed by creating an empty marker file.
Readers use the latest committed version, so they never see failed or in-progress writes, and
running reads are isolated from later writes. Writers never share a directory; if two concurrent
writes both succeed, the one that started later wins.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from peerlens.sources import files

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 6
_VERSION_GLOB = f"v{'[0-9]' * _VERSION_DIGITS}-*"


@contextmanager
def new_version(
    spark: SparkSession, path: str, resumed: str | None = None
) -> Iterator[str]:
    """Yield a version directory to write to, and commit it if the block exits without an error.

    To resume an interrupted write, pass its version directory as ``resumed``.
    """
    validate_output_path(spark, path)
    latest = latest_version(spark, path) or "v0"
    version = int(latest.rpartition("/")[2][1 : _VERSION_DIGITS + 1]) + 1
    # Writers that start before either creates its directory share a version; timestamps break the tie.
    write_id = f"{time.time_ns():016x}{uuid.uuid4().hex[:8]}"
    version_dir = resumed or f"{path}/v{version:0{_VERSION_DIGITS}}-{write_id}"
    yield version_dir
    if not files.exists(spark, f"{version_dir}/{_COMMIT_MARKER}"):
        files.write_bytes(spark, f"{version_dir}/{_COMMIT_MARKER}", b"")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the most recently started version, committed or not."""
    latest = max(files.glob_paths(spark, f"{path}/{_VERSION_GLOB}"), default=None)
    return latest and f"{path}/{latest.rpartition('/')[2]}"


def current_version(spark: SparkSession, path: str) -> str | None:
    latest = max(
        files.glob_paths(spark, f"{path}/{_VERSION_GLOB}/{_COMMIT_MARKER}"),
        default=None,
    )
    return latest and f"{path}/{latest.split('/')[-2]}"


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List versions older than the current one, including failed writes, for a retention job to delete."""
    current = current_version(spark, path) or ""
    matches = files.glob_paths(spark, f"{path}/{_VERSION_GLOB}")
    version_dirs = sorted(f"{path}/{match.rpartition('/')[2]}" for match in matches)
    return [version_dir for version_dir in version_dirs if version_dir < current]


def validate_output_path(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is missing, empty or a previous job's output."""
    has_content = files.is_file(spark, path) or files.path_exists(spark, f"{path}/*")
    if has_content and not files.path_exists(
        spark, f"{path}/{{{_VERSION_GLOB},_SUCCESS,_temporary,part-*}}"
    ):
        raise FileExistsError(f"{path} holds something other than a job's output")


def find_readable_dir(spark: SparkSession, path: str) -> str | None:
    """Return the current version's directory, falling back to ``path`` for an unversioned table."""
    if files.path_exists(spark, f"{path}/{_VERSION_GLOB}"):
        is_table = files.exists(spark, f"{path}/_SUCCESS")
        return current_version(spark, path) or (path if is_table else None)
    return path if files.exists(spark, path) else None
