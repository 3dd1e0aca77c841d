"""Queries for cleaning and labeling the raw files and auditing data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import audits, cleaning, labeling, linking
from peerlens.plans import preparation, registry
from peerlens.plans.intake import take_in_uploads
from peerlens.plans.workspace import LABELED, PROVIDERS, WATCHLIST
from peerlens.queries import inputs
from peerlens.runtime import ensure_min_partitions
from peerlens.schema import KEY, RAW_BILLING_KEY, ROW_ORDER, WATCHLIST_KEY
from peerlens.sources import exports, uploads

YEAR_END = date(2023, 12, 31)


def clean_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalize billing records, deduplicate by provider and add four unit ratios."""
    workspace = inputs.create_workspace(spark)
    preparation.clean_providers(inputs.billing(spark, data_dir), workspace)
    return workspace.read(PROVIDERS)


def clean_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the exclusion list into a watchlist with one row per valid ID."""
    workspace = inputs.create_workspace(spark)
    preparation.clean_exclusions(inputs.exclusions(spark, data_dir), workspace)
    return workspace.read(WATCHLIST)


def label_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned provider with its label and matching watchlist entry, if any."""
    workspace = inputs.create_workspace(spark)
    preparation.prepare(inputs.raw_inputs(data_dir), workspace, n_stages=3)
    return workspace.read(LABELED)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of current-year providers per label."""
    ids = cleaning.distinct_provider_ids(inputs.billing(spark, data_dir))
    excluded_ids = cleaning.parse_exclusions(inputs.exclusions(spark, data_dir)).select(
        WATCHLIST_KEY
    )
    return labeling.label_distribution(
        labeling.label_providers(ids, excluded_ids.distinct())
    )


def label_active_exclusions(
    spark: SparkSession, data_dir: str, as_of_date: date = YEAR_END
) -> DataFrame:
    """Flag providers excluded on ``as_of_date``, alongside the date-independent label."""
    ids = cleaning.distinct_provider_ids(inputs.billing(spark, data_dir))
    exclusions = cleaning.parse_exclusions(inputs.exclusions(spark, data_dir))
    return labeling.label_on_day(ids, exclusions, as_of_date)


def merge_provider_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current-year providers into the prior-year registry and return the merged table."""
    workspace = inputs.create_workspace(spark)
    registry.start_registry(inputs.read_prior_providers(spark, data_dir), workspace)
    registry.merge_into_registry(
        inputs.load_current_providers(spark, data_dir), workspace
    )
    return registry.read_registry(workspace)


def export_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export labeled prior-year providers to CSV and read them back with the original schema."""
    providers = inputs.read_prior_providers(spark, data_dir)
    path = inputs.create_workspace(spark).path("export")
    exports.write_csv(providers, path)
    return exports.read_csv(spark, path, providers.schema)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns and distinct IDs in both raw inputs to show how much cleaning drops."""
    billing_profile, exclusions_profile = (
        audits.profile_keys(inputs.table(spark, data_dir, name), key_col, name)
        for name, key_col in (
            (inputs.BILLING, RAW_BILLING_KEY),
            (inputs.EXCLUSIONS, WATCHLIST_KEY),
        )
    )
    return billing_profile.union(exclusions_profile)


def billing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each billing column that cleaning would replace with a default."""
    return audits.profile_billing_quality(inputs.billing(spark, data_dir))


def dropped_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing records dropped from the labeled table, with the reason for each."""
    workspace = inputs.create_workspace(spark)
    preparation.quarantine_dropped_records(inputs.billing(spark, data_dir), workspace)
    dropped_df = workspace.read(preparation.DROPPED_RECORDS)
    return dropped_df.select(ROW_ORDER, KEY, "kept_row_ord", "reason")


def exclusion_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exclusion records that produce positive labels, by exclusion type."""
    billing = inputs.billing(spark, data_dir)
    return audits.summarize_exclusion_matches(
        billing, inputs.exclusions(spark, data_dir)
    )


def link_exclusions_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match exclusion records without an ID to candidate providers by name, for analyst review."""
    billing = inputs.table(spark, data_dir, inputs.BILLING)
    return linking.link_by_name(billing, inputs.exclusions(spark, data_dir))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file against the required columns for its upload type."""
    return uploads.validate_uploads(
        ensure_min_partitions(inputs.table(spark, data_dir, inputs.UPLOADS))
    )


def read_billing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid billing uploads into a single raw table."""
    uploads_df = inputs.table(spark, data_dir, inputs.UPLOADS)
    return take_in_uploads(uploads_df, "provider", inputs.create_workspace(spark))
