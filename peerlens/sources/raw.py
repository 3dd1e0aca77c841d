"""Readers that load raw billing and exclusion data as strings, with each record's file position."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    lower,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from peerlens.functions import csv_text
from peerlens.functions.text import is_missing
from peerlens.operators.cleaning import limit_records
from peerlens.operators.lookup import LookupTable
from peerlens.runtime import checkpoint
from peerlens.schema import BILLING_FIELDS, EXCLUSION_FIELDS, ROW_ORDER, Field
from peerlens.sources import csv_files, files
from peerlens.sources.tables import require_columns, write_table

log = logging.getLogger(__name__)


class MalformedRecordError(ValueError):
    """Raised when a CSV file contains a quote that is not properly closed."""


def raw_schema(fields: Sequence[Field]) -> StructType:
    """Build the schema of a raw table."""
    string_fields = [StructField(field.raw, StringType()) for field in fields]
    return StructType([StructField(ROW_ORDER, LongType()), *string_fields])


def read_billing(
    spark: SparkSession,
    path: str,
    limit: int | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read the required columns of the billing file; see :func:`read_raw`."""
    return read_raw(spark, path, BILLING_FIELDS, "billing file", limit, quarantine_path)


def read_exclusions(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the required columns of the exclusion list; see :func:`read_raw`."""
    return read_raw(
        spark, path, EXCLUSION_FIELDS, "exclusion list", None, quarantine_path
    )


def read_raw(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    description: str,
    limit: int | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a raw input, or its first ``limit`` records, by column name, ignoring extra columns.

    A ``path`` ending in ``.parquet`` must be a table with a ``row_ord`` column. Any other path is a
    CSV file with a header, or a directory of such files, which are read in name order and may
    differ in column order. Large files are read in parallel, or only as far as needed when a limit
    is set. Records with malformed quoting are written to ``quarantine_path`` if it is given;
    otherwise an error reports the file and line of the first one.
    """
    files.require_paths(spark, {description: path})
    headers = [field.header for field in fields]
    names = [field.raw for field in fields]
    if path.rstrip("/").endswith(".parquet"):
        source_df = spark.read.parquet(path)
        require_columns(source_df.columns, [ROW_ORDER, *headers], description)
        df = source_df.select(
            ROW_ORDER, *(col(name).cast("string").alias(name) for name in names)
        )
        return df if limit is None else limit_records(df, limit)
    if limit is None:
        records = csv_files.read_records(spark, path)
    else:
        records = csv_files.read_leading_records(spark, path, limit)
    df = _map_columns_by_header(records, headers, description).withColumn(
        ROW_ORDER, struct("file", "split", "line")
    )
    df = df if limit is None else checkpoint(limit_records(df, limit))
    _quarantine_malformed(df, description, quarantine_path)
    return df.filter("NOT is_broken").select(ROW_ORDER, *names)


def recover_csv(
    spark: SparkSession, path: str, headers: Sequence[str], quarantine_path: str | None
) -> DataFrame:
    """Return every record of corrupt CSV files with ``file``, ``line_no``, ``status`` and its data.

    Valid records have status ``read``, with missing values as null. Malformed records have status
    ``set_aside`` and null data, and their text is written to ``quarantine_path``. If that is None,
    they raise an error.
    """
    records = checkpoint(
        csv_files.merge_multiline_records(csv_files.read_lines(spark, path))
    )
    df = _map_columns_by_header(records, headers, "CSV file")
    _quarantine_malformed(df, "CSV file", quarantine_path)
    value_cols = (
        when(~col("is_broken") & ~is_missing(col(name)), col(name)).alias(name)
        for name in map(str.lower, headers)
    )
    status = expr("if(is_broken, 'set_aside', 'read') AS status")
    return df.select("file", col("line").alias("line_no"), status, *value_cols)


def _map_columns_by_header(
    records: DataFrame, headers: Sequence[str], description: str
) -> DataFrame:
    """Add the requested columns with lowercase names, locating them by each file's header."""
    required_names = lit([header.lower() for header in headers])
    header_names = csv_text.parse_header(lower("header")).alias("own_names")
    positions = transform(
        required_names, lambda name: array_position("own_names", name).cast("int")
    )
    header_lookup = LookupTable(
        csv_files.extract_headers(records)
        .select("*", header_names)
        .withColumn("at", positions),
        ["file"],
        n_files="count(*)",
        unfit="min_by(own_names, file) FILTER (WHERE array_contains(at, 0))",
    )
    if header_lookup.figures.unfit or not header_lookup.figures.n_files:
        require_columns(header_lookup.figures.unfit or [], headers, description)
    value_cols = (
        nullif(csv_text.unquote(expr(f"get(fields, at[{i}] - 1)")), lit("")).alias(name)
        for i, name in enumerate(map(str.lower, headers))
    )
    return (
        csv_files.drop_header_rows(records, header_lookup)
        .withColumn("fields", csv_text.split_fields(col("record")))
        .select(*records.columns, *value_cols)
    )


def _quarantine_malformed(
    df: DataFrame, description: str, quarantine_path: str | None
) -> None:
    malformed_df = df.filter("is_broken").selectExpr(
        "file", "line AS line_no", "record AS text"
    )
    if quarantine_path is not None:
        malformed_df = df.sparkSession.read.parquet(
            write_table(malformed_df, quarantine_path)
        )
    n_malformed, first = malformed_df.selectExpr(
        "count(*)", "min(struct(file, line_no))"
    ).first()
    if n_malformed:
        message = f"The {description} has a broken quote in {first.file}, line {first.line_no}"
        if quarantine_path is None:
            raise MalformedRecordError(f"{message} ({n_malformed} in all)")
        log.warning(
            "%s; %d records are set aside in %s", message, n_malformed, quarantine_path
        )
