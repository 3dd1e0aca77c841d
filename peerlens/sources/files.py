"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an existing empty one, and return its qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0:
        raise FileExistsError(f"{path} is not an empty folder")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its filesystem scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def require_paths(spark: SparkSession, paths: dict[str, str]) -> None:
    """Raise a single error listing any missing paths; ``paths`` maps descriptions to paths."""
    missing = [
        f"{description} ({path})"
        for description, path in paths.items()
        if not path_exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"Not found: {', '.join(missing)}")


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=2, allow_nan=False).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def concatenate_files(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate files in the given order by streaming them into a new file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    target = fs.create(hadoop_path, False)
    try:
        for part in parts:
            part_fs, part_path = _get_fs_and_path(spark, part)
            source = part_fs.open(part_path)
            try:
                source.transferTo(target)
            finally:
                source.close()
    finally:
        target.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON document; return None if it is missing or invalid (e.g. partially written)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def require_json(spark: SparkSession, path: str, description: str) -> dict[str, Any]:
    """Like :func:`read_json`, but raise an error naming ``description`` instead of returning None."""
    if (document := read_json(spark, path)) is None:
        raise FileNotFoundError(f"Not found, or not finished: {description} ({path})")
    return document


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files under a path without reading them."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = listing.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"
