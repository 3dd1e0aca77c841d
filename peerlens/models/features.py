"""The 57 provider features shared by both training approaches."""

import logging

from pyspark.sql import DataFrame

from peerlens.models.isolation import with_isolation_scores
from peerlens.models.pca import Components
from peerlens.operators.measures import (
    BASE_MEASURES,
    BILLING_PATTERNS,
    FLAGS,
    MEASURES,
    UNIT_RATIOS,
    with_flags,
    with_measures,
)
from peerlens.operators.peers import (
    OUTLIER_SUMMARY,
    PERCENTILES,
    Z_SCORES,
    with_outlier_summary,
    with_peer_scores,
)
from peerlens.runtime import checkpoint, run_concurrently
from peerlens.schema import KEY, LABEL, PEER_GROUP, SEED

log = logging.getLogger(__name__)

BILLING_PROFILE = (*MEASURES, *FLAGS)
ISOLATION_FEATURE_SETS = {
    "if_score_global": BILLING_PROFILE,
    "if_score_zspace": Z_SCORES,
}

# An explicit column allowlist prevents label leakage from the watchlist.
_BASE_COLUMNS = (
    KEY,
    "state",
    "ruca_code",
    PEER_GROUP,
    *BASE_MEASURES,
    *UNIT_RATIOS,
    LABEL,
    *BILLING_PATTERNS,
    *FLAGS,
)
FEATURE_TABLE_COLUMNS = (
    *_BASE_COLUMNS,
    *Z_SCORES,
    *OUTLIER_SUMMARY,
    *PERCENTILES,
    *ISOLATION_FEATURE_SETS,
    "pca_recon_error",
)


def build_provider_features(labeled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each provider's ID, label and features. Fitting is unsupervised and uses all rows."""
    base_df = with_flags(with_measures(labeled_df)).select(*_BASE_COLUMNS)

    def add_peer_and_isolation_scores() -> DataFrame:
        peer_scores_df = checkpoint(with_peer_scores(base_df, MEASURES, PERCENTILES))
        return with_isolation_scores(peer_scores_df, ISOLATION_FEATURE_SETS, seed=seed)

    scored_df, pca = run_concurrently(
        labeled_df.sparkSession,
        add_peer_and_isolation_scores,
        lambda: Components.fit(base_df, BILLING_PROFILE),
    )
    variance_ratios = pca.kept_shares
    log.info(
        "%d principal components keep %.1f%% of the variance",
        len(variance_ratios),
        100 * variance_ratios.sum(),
    )
    scored_df = scored_df.withColumn("pca_recon_error", pca.residual())
    return with_outlier_summary(scored_df).select(*FEATURE_TABLE_COLUMNS)
