"""Build evaluation tables and run reports from existing scores, without training models."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from peerlens.models.search import Params
from peerlens.models.calibration import PROBABILITY_COLUMN, with_calibrated_probability
from peerlens.operators import bootstrap, metrics
from peerlens.operators.blending import rank_blend
from peerlens.operators.distributions import alert_thresholds, score_histogram
from peerlens.plans.workspace import Workspace, report_path, scores_path
from peerlens.runtime import checkpoint, run_concurrently
from peerlens.schema import (
    BLEND_WEIGHTS,
    ENSEMBLE_NAMES,
    KEY,
    LABEL,
    MEMBER_SCORES,
    SCORE,
    SEED,
    UNDERSAMPLED,
    WEIGHTED,
)
from peerlens.sources.reports import read_report_files, write_report
from peerlens.sources.tables import write_table
from peerlens.sources.versions import find_readable_dir

EVALUATION = "evaluation"


def read_scores(
    spark: SparkSession, weighted_path: str, undersampled_path: str
) -> dict[str, DataFrame]:
    """Read the score tables, keyed by approach.

    The weighted table is required, and is blended here if it contains only base model scores. The
    undersampled table is skipped if it is missing.
    """
    if not (table_dir := find_readable_dir(spark, weighted_path)):
        raise FileNotFoundError(f"Not found: weighted scores ({weighted_path})")
    weighted_df = spark.read.parquet(table_dir)
    score_dfs = {
        WEIGHTED: (
            weighted_df
            if SCORE in weighted_df.columns
            else checkpoint(rank_blend(weighted_df))
        )
    }
    if table_dir := find_readable_dir(spark, undersampled_path):
        score_dfs[UNDERSAMPLED] = spark.read.parquet(table_dir)
    return score_dfs


def read_workspace_scores(workspace: Workspace) -> dict[str, DataFrame]:
    """Read the workspace's score tables, keyed by approach."""
    paths = workspace.path(scores_path(WEIGHTED)), workspace.path(
        scores_path(UNDERSAMPLED)
    )
    return read_scores(workspace.spark, *paths)


def held_out_scores(
    score_dfs: Mapping[str, DataFrame], splits_df: DataFrame
) -> dict[str, DataFrame]:
    """Filter the score tables to the test split and recompute the rank blend on those rows only."""

    def get_test_scores(approach: str) -> DataFrame:
        test_df = _filter_test_split(score_dfs[approach], splits_df)
        return checkpoint(
            rank_blend(checkpoint(test_df)) if approach == WEIGHTED else test_df
        )

    return dict(
        zip(
            score_dfs,
            run_concurrently(
                splits_df.sparkSession,
                *(partial(get_test_scores, a) for a in score_dfs),
            ),
        )
    )


def calibrated_scores(
    score_dfs: Mapping[str, DataFrame], splits_df: DataFrame
) -> DataFrame:
    """Return scores per ``approach`` with exclusion probabilities calibrated on the test split."""

    def calibrate(df: DataFrame) -> DataFrame:
        calibrated_df = with_calibrated_probability(
            df, _filter_test_split(df, splits_df)
        )
        return calibrated_df.select(KEY, SCORE, PROBABILITY_COLUMN, LABEL)

    tables = run_concurrently(
        splits_df.sparkSession, *(partial(calibrate, df) for df in score_dfs.values())
    )
    return metrics.union_with_key(dict(zip(score_dfs, tables)), "approach")


def held_out_intervals(
    member_scores_df: DataFrame,
    bagged_scores_df: DataFrame,
    splits_df: DataFrame,
    n_resamples: int = bootstrap.N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap confidence intervals for all six models and the difference between the ensembles.

    Uses only test-split providers that have all five scores and the same label in both tables.
    """
    joined_df = _filter_test_split(member_scores_df, splits_df).join(
        bagged_scores_df.selectExpr(KEY, LABEL, f"{SCORE} AS bagged_score"),
        [KEY, LABEL],
    )
    blended_df = rank_blend(
        checkpoint(
            joined_df.select(KEY, LABEL, *BLEND_WEIGHTS, "bagged_score").dropna()
        )
    )
    ensembles = dict(zip(ENSEMBLE_NAMES.values(), (SCORE, "bagged_score")))
    models = {**MEMBER_SCORES, **ensembles}
    return bootstrap.bootstrap_confidence_intervals(
        blended_df, models, tuple(ensembles), n_resamples, seed
    )


def read_workspace_reports(workspace: Workspace) -> DataFrame:
    """Read the workspace's run reports into a DataFrame."""
    paths = {
        approach: workspace.path(report_path(approach)) for approach in ENSEMBLE_NAMES
    }
    return read_report_files(workspace.spark, paths)


def refresh_evaluation_tables(
    score_dfs: Mapping[str, DataFrame], workspace: Workspace, eval_dir: str = EVALUATION
) -> None:
    """Overwrite the PR curves and precision at k for all models, and the ensemble score histograms."""
    models = metrics.ScoredModels.of_approaches(score_dfs)

    def build_histograms() -> DataFrame:
        return metrics.union_with_key(
            {ENSEMBLE_NAMES[a]: score_histogram(df) for a, df in score_dfs.items()}
        )

    def get_table_path(name: str) -> str:
        return workspace.path(f"{eval_dir}/{name}")

    run_concurrently(
        workspace.spark,
        lambda: write_table(metrics.pr_curve(models), get_table_path("pr_curve")),
        lambda: write_table(
            metrics.precision_recall_at_k(models), get_table_path("precision_at_k")
        ),
        lambda: write_table(build_histograms(), get_table_path("histogram")),
    )


def evaluation_summary(workspace: Workspace, eval_dir: str = EVALUATION) -> DataFrame:
    """Return one summary row per model from the stored evaluation tables."""
    return metrics.curve_summary(
        workspace.read(f"{eval_dir}/pr_curve"),
        workspace.read(f"{eval_dir}/precision_at_k"),
    )


def write_run_report(
    approach: str,
    scores_df: DataFrame,
    workspace: Workspace,
    config: Mapping[str, Any],
    best_params: Mapping[str, Params] | None = None,
) -> None:
    """Overwrite an approach's report with the metrics and alert threshold from ``scores_df``."""
    models = metrics.ScoredModels.of_approaches({approach: scores_df})
    metric_rows, threshold_row = run_concurrently(
        workspace.spark,
        lambda: metrics.rounded_metrics(models).collect(),
        lambda: alert_thresholds({approach: scores_df}).first(),
    )
    entries = [
        row for model in models.each() for row in metric_rows if row.model == model
    ]
    path = workspace.path(report_path(approach))
    write_report(
        workspace.spark, path, entries, threshold_row.threshold, config, best_params
    )


def _filter_test_split(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    return df.join(splits_df.filter("split = 'test'").select(KEY), KEY, "left_semi")
