"""Readers and writers for Parquet tables, the interchange format between all stages."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens.sources import files
from peerlens.sources.versions import (
    new_version,
    find_readable_dir,
    validate_output_path,
)

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], description: str
) -> None:
    """Raise a single error listing any missing columns. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"The {description} lacks required columns: {', '.join(missing)}"
        )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table is fully written: it has a ``_SUCCESS`` marker or is a single file."""
    return files.exists(spark, f"{path}/_SUCCESS") or files.is_file(spark, path)


def list_complete_versions(spark: SparkSession, base_dir: str) -> list[int]:
    """List the version numbers of complete tables at ``<base_dir>/<number>`` in ascending order."""
    markers = files.glob_paths(spark, f"{base_dir}/*/_SUCCESS")
    return sorted(int(marker.split("/")[-2]) for marker in markers)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream with the given schema."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so pass the file name as a glob.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def resolve_table_dir(
    spark: SparkSession, path: str, description: str = "table"
) -> str:
    """Return a table's current data directory; raise if the table is missing or partially written."""
    table_dir = find_readable_dir(spark, path)
    if table_dir is None or (table_dir == path and not is_complete(spark, path)):
        raise FileNotFoundError(f"Not found, or not finished: {description} ({path})")
    return table_dir


def read_table(spark: SparkSession, path: str, description: str = "table") -> DataFrame:
    """Read the current version of a versioned table, or a plain Parquet table."""
    return spark.read.parquet(resolve_table_dir(spark, path, description))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Atomically replace a table and return the new version's directory.

    If the write fails, readers continue to see the previous version.
    """
    with new_version(df.sparkSession, path) as version_dir:
        df.write.parquet(version_dir, partitionBy=partition_by)
    log.info("Wrote %s", version_dir)
    return version_dir


def write_batch(df: DataFrame, path: str) -> None:
    """Write a micro-batch as plain Parquet, overwriting any output from a failed attempt."""
    validate_output_path(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
