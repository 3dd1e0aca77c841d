"""Queries for run reports and the analyst dashboard."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import run_history
from peerlens.plans import dashboard, evaluation
from peerlens.plans.training import BAG_CONFIG, BLEND_CONFIG
from peerlens.queries import inputs
from peerlens.queries.scores import load_approach_scores, load_scores_and_splits
from peerlens.runtime import run_concurrently
from peerlens.schema import UNDERSAMPLED, WEIGHTED


def write_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report per approach from the stored scores, then read back their metrics."""
    scores = load_approach_scores(spark, data_dir)
    workspace = inputs.create_workspace(spark)

    def write_report(approach: str, config: dict) -> None:
        evaluation.write_run_report(approach, scores[approach], workspace, config)

    run_concurrently(
        spark,
        lambda: write_report(WEIGHTED, BLEND_CONFIG),
        lambda: write_report(UNDERSAMPLED, BAG_CONFIG),
    )
    reports = evaluation.read_workspace_reports(workspace)
    return run_history.report_metrics(reports).drop("report_id", "run_id")


def read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model metrics from all parseable reports as a single typed table."""
    return run_history.report_metrics(inputs.read_raw_reports(spark, data_dir))


def run_report_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's configuration and tuned hyperparameters, one numeric value per row."""
    return run_history.report_parameters(inputs.read_raw_reports(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's models with their held-out metrics."""
    reports = inputs.read_raw_reports(spark, data_dir)
    return run_history.leaderboard(
        run_history.current_reports(reports, ["run_id", "approach"])
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's two ensembles and report the winner for each metric."""
    return run_history.compare_approaches(inputs.read_raw_reports(spark, data_dir))


def model_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's ensemble AUROC and AUPRC for tracking performance over time."""
    reports = run_history.parse_reports(inputs.read_raw_reports(spark, data_dir))
    auc_metrics = run_history.ensemble_areas(reports)
    return auc_metrics.select(
        "report_id", "run_id", "written_at", "model", "auroc", "auprc"
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables and return the summary metrics."""
    scores = load_approach_scores(spark, data_dir)
    workspace = inputs.create_workspace(spark)
    dashboard.refresh_dashboard(
        scores, inputs.read_raw_reports(spark, data_dir), workspace
    )
    return workspace.read(dashboard.HEADLINES)


def refresh_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the comparison view and return the best approach for each metric."""
    member_scores, bagged_scores, splits = load_scores_and_splits(spark, data_dir)
    scores = {WEIGHTED: member_scores, UNDERSAMPLED: bagged_scores}
    workspace = inputs.create_workspace(spark)
    dashboard.refresh_comparison(
        scores, splits, inputs.read_raw_reports(spark, data_dir), workspace
    )
    return workspace.read(dashboard.COMPARISON)
