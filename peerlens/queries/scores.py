"""Queries that blend, evaluate and report on stored scores."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import blending, distributions, metrics, peers, shortlists
from peerlens.operators.measures import with_measures
from peerlens.operators.metrics import ScoredModels
from peerlens.plans import evaluation
from peerlens.queries import inputs
from peerlens.runtime import checkpoint
from peerlens.schema import (
    BLEND_WEIGHTS,
    KEY,
    LABEL,
    MEMBER_SCORES,
    PEER_GROUP,
    SCORE,
    UNDERSAMPLED,
)


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the four models' scores to percentile ranks (average rank / score count)."""
    return blending.with_percentile_ranks(_load_member_scores(spark, data_dir)).drop(
        *BLEND_WEIGHTS, LABEL
    )


def rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted approach's blended fraud score and its four member scores."""
    blended_df = blending.rank_blend(_load_member_scores(spark, data_dir))
    return blended_df.select(KEY, SCORE, *BLEND_WEIGHTS, LABEL)


def approx_rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the blended fraud score to within 0.002 using quantile sketches."""
    return blending.approx_rank_blend(_load_member_scores(spark, data_dir)).select(
        KEY, SCORE, LABEL
    )


def tune_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the blend weights by local search, starting from the hand-picked defaults."""
    return blending.tune_blend_weights(_load_member_scores(spark, data_dir))


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUROC."""
    return metrics.compute_auc_metrics(
        _load_scored_models(spark, data_dir).stacked()
    ).drop("baseline", "auprc")


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUROC to within 0.005, for routine monitoring."""
    return metrics.approx_auroc(_load_scored_models(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, the main metric when positives are rare."""
    return metrics.compute_auc_metrics(
        _load_scored_models(spark, data_dir).stacked()
    ).drop("auroc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve and no-skill baseline."""
    return metrics.pr_curve(_load_scored_models(spark, data_dir)).drop("new_hits")


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision@k and recall@k at cutoffs from 50 to 1,000 providers."""
    return metrics.precision_recall_at_k(_load_scored_models(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run report metrics for all six models."""
    return metrics.rounded_metrics(
        ScoredModels.of_approaches(load_approach_scores(spark, data_dir))
    )


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for held-out AUCs and their difference between approaches."""
    return evaluation.held_out_intervals(*load_scores_and_splits(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each approach's scores to exclusion probabilities, fitting on held-out data."""
    splits_df = inputs.table(spark, data_dir, inputs.SCORE_SPLITS)
    return evaluation.calibrated_scores(
        load_approach_scores(spark, data_dir), splits_df
    )


def metrics_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the undersampled ensemble's AUROC and AUPRC per specialty."""
    providers_df = inputs.read_prior_providers(spark, data_dir)
    scores_df = shortlists.with_specialty(
        _load_bagged_scores(spark, data_dir), providers_df
    )
    auc_df = metrics.compute_auc_metrics(
        scores_df.withColumnRenamed(SCORE, "score"), PEER_GROUP
    )
    return auc_df.drop("baseline")


def workload_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers each model must flag to reach recall targets from 10% to 90%."""
    return metrics.workload_for_recall(_load_scored_models(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored scores against providers newly excluded a year later."""
    future_labels_df = inputs.read_prior_providers(spark, data_dir)
    relabeled_scores = {
        approach: checkpoint(metrics.join_future_labels(scores_df, future_labels_df))
        for approach, scores_df in load_approach_scores(spark, data_dir).items()
    }
    return metrics.rounded_metrics(ScoredModels.of_approaches(relabeled_scores))


def refresh_evaluation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both approaches' evaluation tables and return a per-model summary."""
    workspace = inputs.create_workspace(spark)
    evaluation.refresh_evaluation_tables(
        load_approach_scores(spark, data_dir), workspace
    )
    return evaluation.evaluation_summary(workspace)


def alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each approach's alert threshold as the exact 99th percentile of its scores."""
    return distributions.alert_thresholds(load_approach_scores(spark, data_dir))


def approx_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each stored score's 99th percentile with a rank error of at most 0.001."""
    bagged_models = ScoredModels.of_approaches(
        {UNDERSAMPLED: _load_bagged_scores(spark, data_dir)}
    )
    all_models = ScoredModels(
        [*_load_scored_models(spark, data_dir).tables, *bagged_models.tables]
    )
    return distributions.approx_alert_thresholds(all_models)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive rate, median score per class and 99th percentile score of negatives."""
    return distributions.score_summary(_load_bagged_scores(spark, data_dir)).drop(
        "n", "n_pos"
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram with equal-width bins for each class."""
    return distributions.score_histogram(_load_bagged_scores(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class score densities, which are comparable despite class imbalance."""
    return distributions.score_density(_load_bagged_scores(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of excluded providers in each score decile."""
    return distributions.score_deciles(_load_bagged_scores(spark, data_dir))


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-risk providers according to the weighted approach."""
    return shortlists.top_risk(rank_blend(spark, data_dir))


def top_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 excluded providers with the highest undersampled ensemble scores."""
    scores_df = _load_bagged_scores(spark, data_dir).select(KEY, SCORE, LABEL)
    return shortlists.top_risk(scores_df, confirmed_only=True)


def top_risk_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk providers in each specialty."""
    providers_df = inputs.read_prior_providers(spark, data_dir)
    return shortlists.top_risk_by_specialty(
        _load_bagged_scores(spark, data_dir), providers_df
    )


def investigation_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-risk providers billing this year and not on its exclusion list.

    Each lead includes the three current measures that deviate most from its specialty baseline,
    with no minimum deviation.
    """
    providers_df = checkpoint(
        with_measures(inputs.load_current_providers(spark, data_dir))
    )
    scores_df = _load_bagged_scores(spark, data_dir).select(KEY, SCORE).dropna()
    leads_df = checkpoint(
        shortlists.top_by(
            scores_df.join(providers_df.filter(f"{LABEL} = 0"), KEY), SCORE
        )
    )
    reasons_df = peers.outlier_reasons(
        leads_df, peers.compute_peer_baseline(providers_df), limit=None
    )
    output_df = leads_df.select(
        "risk_rank", KEY, PEER_GROUP, "state", "total_payment", SCORE
    )
    return shortlists.with_main_reasons(output_df, reasons_df)


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the two approaches' top-k providers."""
    return shortlists.list_agreement(
        rank_blend(spark, data_dir), _load_bagged_scores(spark, data_dir)
    )


def load_approach_scores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the stored scores by approach, blending the weighted approach's member scores."""
    table_names = inputs.MODEL_SCORES, inputs.BAGGED_SCORES
    return evaluation.read_scores(
        spark, *(inputs.table_path(data_dir, name) for name in table_names)
    )


def load_scores_and_splits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the member scores, the undersampled scores and their shared split assignments."""
    table_names = inputs.MODEL_SCORES, inputs.BAGGED_SCORES, inputs.SCORE_SPLITS
    return [inputs.table(spark, data_dir, name) for name in table_names]


def _load_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, inputs.MODEL_SCORES)


def _load_scored_models(spark: SparkSession, data_dir: str) -> ScoredModels:
    return ScoredModels([(_load_member_scores(spark, data_dir), MEMBER_SCORES)])


def _load_bagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, inputs.BAGGED_SCORES)
