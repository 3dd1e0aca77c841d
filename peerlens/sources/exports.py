"""CSV exports for download. All strings round-trip, except that '' is read back as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens.sources.tables import resolve_table_dir
from peerlens.sources.versions import new_version

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task to read.
RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> str:
    """Atomically replace an export and return its directory. Every file has a header."""
    with new_version(df.sparkSession, path) as version_dir:
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
            version_dir
        )
    return version_dir


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the given schema, failing on a header mismatch or malformed value."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(resolve_table_dir(spark, path, "export"))
