"""Data quality audits for the records and values that cleaning and labeling drop or replace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    nullif,
    signum,
    struct,
    when,
)

from peerlens.functions.parsing import parse_id
from peerlens.functions.text import clean_text, is_missing
from peerlens.operators.cleaning import (
    clean_field,
    distinct_provider_ids,
    with_provider_id,
)
from peerlens.operators.lookup import LookupTable
from peerlens.runtime import create_small_df
from peerlens.schema import (
    BILLING_FIELDS,
    KEY,
    ROW_ORDER,
    UNKNOWN,
    WATCHLIST_KEY,
    Field,
    FieldType,
)

_MISSING, _INVALID, _ZERO, _NEGATIVE, _OTHER = range(5)
_NUMERIC_KINDS = (FieldType.ID, FieldType.NUMBER)


def profile_keys(raw_df: DataFrame, id_column: str, table_name: str) -> DataFrame:
    """Return a one-row profile of a raw table's shape and its missing, zero and duplicate ids."""
    id_counts = raw_df.groupBy(parse_id(col(id_column)).alias("id")).agg(
        count("*").alias("n")
    )
    return id_counts.selectExpr(
        "zeroifnull(sum(n)) AS n_rows",
        f"{len(raw_df.drop(ROW_ORDER).columns)} AS n_columns",
        "zeroifnull(sum(if(id IS NULL, n, 0))) AS n_without_id",
        "zeroifnull(sum(if(id = 0, n, 0))) AS n_zero_id",
        "count_if(id != 0) AS n_distinct_ids",
        "zeroifnull(max(if(id != 0, n, 0))) AS max_rows_per_id",
    ).select(lit(table_name).alias("source_table"), "*")


def profile_billing_quality(billing: DataFrame) -> DataFrame:
    """Count the missing, invalid, valid, zero and negative values in each required column."""
    statuses = billing.select(
        *(_validation_status(field).alias(field.name) for field in BILLING_FIELDS)
    )
    # There are few distinct status combinations, so aggregating first keeps the unpivot small.
    status_counts = (
        statuses.groupBy(*statuses.columns)
        .agg(count("*").alias("n"))
        .unpivot("n", statuses.columns, "column_name", "verdict")
    )
    zero_counts = create_small_df(
        billing.sparkSession,
        [(name, 0) for name in statuses.columns],
        "column_name string, n long",
    )
    numeric_columns = [
        field.name for field in BILLING_FIELDS if field.kind in _NUMERIC_KINDS
    ]
    is_numeric = col("column_name").isin(numeric_columns)

    def count_with_status(*codes: int) -> Column:
        return F.sum(when(col("verdict").isin(*codes), col("n")).otherwise(0))

    return (
        status_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            count_with_status(_MISSING).alias("n_missing"),
            count_with_status(_INVALID).alias("n_invalid"),
            count_with_status(_ZERO, _NEGATIVE, _OTHER).alias("n_valid"),
            when(is_numeric, count_with_status(_ZERO)).alias("n_zero"),
            when(is_numeric, count_with_status(_NEGATIVE)).alias("n_negative"),
        )
    )


def _validation_status(field: Field) -> Column:
    raw_value = col(field.raw)
    if field.kind in _NUMERIC_KINDS:
        status_by_sign = expr(f"array({_NEGATIVE}, {_ZERO}, {_OTHER})")
        valid_status = get(status_by_sign, signum(clean_field(field)).cast("int") + 1)
    else:
        valid_status = when(~is_missing(raw_value) & raw_value.rlike(r"(?U)\S"), _OTHER)
    return coalesce(
        valid_status, when(is_missing(raw_value), _MISSING).otherwise(_INVALID)
    )


def find_dropped_billing_records(billing: DataFrame) -> DataFrame:
    """Return the raw records that cleaning drops, with a reason and the retained row's position.

    The reason is ``no_id`` for a missing id, ``copy`` for a duplicate whose other required fields
    all match the retained record, or ``conflict`` for a duplicate that differs.
    """
    payload = struct(
        *(field.raw for field in BILLING_FIELDS if field.kind is not FieldType.ID)
    )
    records = with_provider_id(billing)
    with_id = records.filter(col(KEY).isNotNull())
    duplicate_ids = (
        with_id.groupBy(KEY)
        .agg(
            count("*").alias("n"),
            F.min(ROW_ORDER).alias("kept_row_ord"),
            min_by(payload, ROW_ORDER).alias("kept"),
        )
        .filter("n > 1")
    )
    is_exact_duplicate = payload.eqNullSafe(col("kept"))
    duplicates = (
        LookupTable(duplicate_ids, [KEY])
        .attach_to(with_id)
        .filter(col(ROW_ORDER) != col("kept_row_ord"))
        .withColumn("reason", when(is_exact_duplicate, "copy").otherwise("conflict"))
        .drop("n", "kept")
    )
    without_id = records.filter(col(KEY).isNull()).withColumn("reason", lit("no_id"))
    return duplicates.unionByName(without_id, allowMissingColumns=True)


def summarize_exclusion_matches(billing: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Count matched (positive label), unmatched, duplicate and no-id records by exclusion type."""
    records = exclusions.select(
        ROW_ORDER,
        nullif(parse_id(col(WATCHLIST_KEY)), lit(0)).alias(KEY),
        coalesce(clean_text(col("excltype")), lit(UNKNOWN)).alias("exclusion_type"),
    )
    deduplicated = (
        records.filter(col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(min_by("exclusion_type", ROW_ORDER).alias("exclusion_type"))
        .join(
            distinct_provider_ids(billing).withColumn("bills", lit(True)), KEY, "left"
        )
        .selectExpr("exclusion_type", "coalesce(bills, false) AS bills")
    )
    return (
        records.selectExpr("exclusion_type", f"{KEY} IS NOT NULL AS has_id")
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("exclusion_type")
        .agg(
            expr("count(has_id) AS n_records"),
            expr("count_if(NOT has_id) AS n_without_id"),
            expr("count_if(has_id) - count(bills) AS n_repeats"),
            expr("count_if(bills) AS n_matched"),
            expr("count_if(NOT bills) AS n_unmatched"),
        )
    )
