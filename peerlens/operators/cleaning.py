"""Parse raw text records into typed tables, deduplicated by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from peerlens.functions.parsing import parse_date, parse_id, parse_number
from peerlens.functions.text import clean_text, title_case
from peerlens.operators.measures import with_unit_ratios
from peerlens.operators.ordering import first_per_key, with_row_index
from peerlens.schema import (
    BILLING_FIELDS,
    EXCLUSION_FIELDS,
    KEY,
    RAW_BILLING_KEY,
    ROW_ORDER,
    UNKNOWN,
    WATCHLIST_KEY,
    Field,
    FieldType,
)

# Spark moves all rows of a limit() into a single partition.
MAX_RECORDS_PER_TASK = 200_000

_CLEANERS = {
    FieldType.ID: parse_id,
    FieldType.NUMBER: parse_number,
    FieldType.DATE: parse_date,
    FieldType.TEXT: clean_text,
    FieldType.UPPER_TEXT: lambda text: upper(clean_text(text)),
    FieldType.TITLE_TEXT: lambda text: title_case(clean_text(text)),
}


def clean_field(field: Field) -> Column:
    """Parse and normalize a raw column. Missing or malformed values become null."""
    return _CLEANERS[field.kind](col(field.raw))


def limit_records(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records of a raw file, for a trial run."""
    if limit <= MAX_RECORDS_PER_TASK:
        return raw_df.orderBy(ROW_ORDER).limit(limit)
    indexed_df, _ = with_row_index(raw_df, [ROW_ORDER], "position")
    return indexed_df.filter(col("position") < limit).drop("position")


def with_provider_id(billing: DataFrame) -> DataFrame:
    """Add the parsed provider id to raw billing records; null if missing or malformed."""
    return billing.withColumn(KEY, parse_id(col(RAW_BILLING_KEY)))


def distinct_provider_ids(billing: DataFrame) -> DataFrame:
    """Return the distinct non-null provider ids in a raw billing file."""
    return with_provider_id(billing).select(KEY).dropna().distinct()


def parse_providers(records: DataFrame) -> DataFrame:
    """Clean billing records that already have a parsed id, fill nulls and add the unit ratios."""
    columns = (
        _clean_with_default(field)
        for field in BILLING_FIELDS
        if field.kind is not FieldType.ID
    )
    return with_unit_ratios(records.select(ROW_ORDER, KEY, *columns))


def clean_providers(billing: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping and parsing the first record. Null ids collapse into one row."""
    deduplicated = first_per_key(with_provider_id(billing), KEY, ROW_ORDER)
    return parse_providers(deduplicated).drop(ROW_ORDER)


def parse_exclusions(exclusions: DataFrame) -> DataFrame:
    """Parse the exclusion records that have a provider id, keeping the row order column.

    The source uses id 0 as a placeholder for unknown providers, so those records are dropped.
    """
    columns = (clean_field(field).alias(field.name) for field in EXCLUSION_FIELDS)
    return exclusions.select(ROW_ORDER, *columns).filter(col(WATCHLIST_KEY) != 0)


def clean_exclusions(exclusions: DataFrame) -> DataFrame:
    """Build the watchlist: parse exclusions and deduplicate by id, keeping the first record."""
    return first_per_key(parse_exclusions(exclusions), WATCHLIST_KEY, ROW_ORDER).drop(
        ROW_ORDER
    )


def _clean_with_default(field: Field) -> Column:
    default = 0.0 if field.kind is FieldType.NUMBER else UNKNOWN
    return coalesce(clean_field(field), lit(default)).alias(field.name)
