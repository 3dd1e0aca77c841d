"""Queries for billing measures, peer comparisons by specialty, and anomaly scores."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.models.features import BILLING_PROFILE
from peerlens.models.isolation import with_isolation_scores
from peerlens.models.pca import Components
from peerlens.operators import peers, sketches
from peerlens.operators.measures import (
    BASE_MEASURES,
    MEASURES,
    with_flags,
    with_measures,
)
from peerlens.operators.peers import OUTLIER_SUMMARY, PERCENTILES, Z_SCORES
from peerlens.operators.scaling import standardize
from peerlens.operators.shortlists import top_by
from peerlens.queries import inputs
from peerlens.runtime import checkpoint, ensure_min_partitions
from peerlens.schema import KEY, LABEL, PEER_GROUP
from peerlens.sources.tables import write_table


def provider_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 19 billing measures and three flags for each provider."""
    return _load_prior_measures(spark, data_dir).select(KEY, *BILLING_PROFILE)


def peer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and median absolute deviation of each measure per specialty."""
    return peers.compute_peer_baseline(_load_prior_measures(spark, data_dir))


def approx_peer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the peer baseline using quantile sketches, with at most 1% rank error."""
    return sketches.approx_peer_baseline(_load_prior_measures(spark, data_dir))


def peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust z-score for each measure relative to the provider's specialty."""
    return _with_zscores(_load_prior_measures(spark, data_dir), PEER_GROUP)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and magnitude of each provider's deviations from its specialty."""
    return peers.with_outlier_summary(peer_zscores(spark, data_dir)).select(
        KEY, *OUTLIER_SUMMARY
    )


def outlier_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's outlier measures alongside the peer median."""
    measures_df = _load_prior_measures(spark, data_dir)
    return peers.outlier_reasons(measures_df, peers.compute_peer_baseline(measures_df))


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's exact percentile ranks within its specialty for six measures."""
    df = _load_prior_measures(spark, data_dir).select(
        KEY, PEER_GROUP, *PERCENTILES.values()
    )
    return peers.with_peer_scores(df, percentiles=PERCENTILES).drop(
        *PERCENTILES.values()
    )


def approx_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the six percentile ranks to within 0.01 using quantile sketches."""
    measures_df = _load_prior_measures(spark, data_dir)
    ranked_df = sketches.with_approx_peer_percentiles(
        measures_df, PERCENTILES, error=0.01
    )
    return ranked_df.select(KEY, PEER_GROUP, *PERCENTILES)


def top_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 providers in the raw files by total absolute peer z-score, with labels."""
    detail_cols = (PEER_GROUP, "state")
    current_df = inputs.load_current_providers(spark, data_dir)
    measures_df = with_measures(
        checkpoint(current_df.select(KEY, *detail_cols, LABEL, *BASE_MEASURES))
    )
    summaries = peers.with_outlier_summary(
        _with_zscores(measures_df, *detail_cols, LABEL)
    )
    return top_by(
        summaries.select(KEY, *detail_cols, *OUTLIER_SUMMARY, LABEL), "sum_abs_z"
    )


def score_against_saved_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current providers against the saved prior-year baseline, exposing specialty drift."""
    workspace = inputs.create_workspace(spark)
    write_table(peer_baseline(spark, data_dir), workspace.path("baseline"))
    current_df = inputs.load_identified_providers(spark, data_dir)
    z_scores = peers.with_baseline_zscores(
        with_measures(current_df), workspace.read("baseline")
    )
    summaries = peers.with_outlier_summary(z_scores)
    return summaries.select(KEY, PEER_GROUP, "has_baseline", *OUTLIER_SUMMARY)


def specialty_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year baseline drift per specialty, an indicator of model staleness."""
    current_df = inputs.load_identified_providers(spark, data_dir)
    measures_df = with_measures(
        checkpoint(current_df.select(PEER_GROUP, *BASE_MEASURES))
    )
    return peers.baseline_drift(
        peer_baseline(spark, data_dir), peers.compute_peer_baseline(measures_df)
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the measures and flags to zero mean and unit variance across all providers."""
    return standardize(provider_measures(spark, data_dir), BILLING_PROFILE)


def isolation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute isolation forest anomaly scores from the billing profiles of all providers."""
    measures_df = with_flags(
        with_measures(
            ensure_min_partitions(inputs.read_prior_providers(spark, data_dir), KEY)
        )
    )
    scores = with_isolation_scores(measures_df, {"if_score_global": BILLING_PROFILE})
    return scores.select(KEY, "if_score_global", LABEL)


def peer_isolation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute isolation forest anomaly scores from each provider's within-specialty z-scores."""
    z_scores = checkpoint(
        _with_zscores(_load_prior_measures(spark, data_dir), PEER_GROUP, LABEL)
    )
    scores = with_isolation_scores(z_scores, {"if_score_zspace": Z_SCORES})
    return scores.select(KEY, "if_score_zspace", LABEL)


def pca_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PCA reconstruction error of each provider's billing profile."""
    measures_df = _load_prior_measures(spark, data_dir)
    residual = Components.fit(measures_df, BILLING_PROFILE).residual()
    return measures_df.select(KEY, residual.alias("pca_recon_error"))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each retained principal component."""
    return Components.fit(
        _load_prior_measures(spark, data_dir), BILLING_PROFILE
    ).variance_table(spark)


def _load_prior_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_flags(with_measures(inputs.read_prior_providers(spark, data_dir)))


def _with_zscores(measures_df: DataFrame, *extra_cols: str) -> DataFrame:
    return peers.with_peer_scores(
        measures_df.select(KEY, *extra_cols, *MEASURES), MEASURES
    ).drop(*MEASURES)
