"""Weighted and undersampled training jobs. Each reads the feature table and has its own outputs."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from peerlens.models import attribution, bagging, boosting, logistic
from peerlens.models.bagging import (
    MAX_POSITIVES,
    N_BAGS,
    N_NEGATIVES,
    BaggedEnsemble,
    Bags,
)
from peerlens.models.boosting import BoostedSearch
from peerlens.models.inputs import TrainingData
from peerlens.models.ledger import Ledger
from peerlens.models.search import (
    Budget,
    Params,
    Trial,
    get_best_params,
    build_trials_table,
)
from peerlens.models.store import ModelStore
from peerlens.models.weighted import Members, member_scores, save_members
from peerlens.operators.blending import rank_blend
from peerlens.operators.sampling import N_FOLDS, TEST_FRACTION, sample_rows
from peerlens.plans.evaluation import refresh_evaluation_tables, write_run_report
from peerlens.plans.workspace import FEATURES, Workspace, models_path, scores_path
from peerlens.runtime import (
    checkpoint,
    run_concurrently,
    ensure_min_partitions,
    repartition_evenly,
)
from peerlens.schema import (
    BLEND_WEIGHTS,
    KEY,
    LABEL,
    SCORE,
    SEED,
    UNDERSAMPLED,
    WEIGHTED,
)
from peerlens.sources import files
from peerlens.sources.tables import write_table

FULL_BUDGETS = {
    WEIGHTED: Budget(boosting.SPACES, trials=40),
    UNDERSAMPLED: Budget(bagging.SPACES, trials=25),
}

# Quick runs use fewer trials, but still use all rows and the full search spaces.
QUICK_BUDGETS = {
    name: replace(budget, trials=2) for name, budget in FULL_BUDGETS.items()
}

BEST_PARAMS_PATH = f"{WEIGHTED}/best_settings.json"

# Static configuration recorded in each approach's run report.
BLEND_CONFIG = {
    "ensemble_weights": dict(
        zip((*boosting.SPACES, logistic.LOGISTIC), BLEND_WEIGHTS.values())
    )
}
BAG_CONFIG = {
    "n_iterations": N_BAGS,
    "n_negatives_per_iter": N_NEGATIVES,
    "base_learners": list(bagging.SPACES),
}


def get_model_store(workspace: Workspace, approach: str) -> ModelStore:
    return ModelStore(workspace.spark, workspace.path(models_path(approach)))


def get_ledger(workspace: Workspace, approach: str) -> Ledger:
    return Ledger(workspace.spark, workspace.path(f"{approach}/ledger"))


def train_weighted(
    workspace: Workspace, budget: Budget = FULL_BUDGETS[WEIGHTED], seed: int = SEED
) -> None:
    """Tune, fit and evaluate a rank blend of four class-weighted models, and score all providers.

    Ranks depend on the population, so the test set is blended separately for the report. An
    interrupted run resumes the hyperparameter search without repeating completed fits.
    """
    spark = workspace.spark
    store = get_model_store(workspace, WEIGHTED)
    data = TrainingData.prepare(workspace.read(FEATURES), seed)
    trials, members = tune_and_fit_members(data, budget, workspace)
    scores = member_scores(ensure_min_partitions(data.rows, KEY), members, "split")

    def evaluate() -> None:
        config = {
            "n_cv_folds": N_FOLDS,
            **BLEND_CONFIG,
            **_build_run_config(budget, data),
        }
        test_scores = checkpoint(rank_blend(scores.filter("split = 'test'")))
        _publish_evaluation(WEIGHTED, test_scores, trials, config, workspace)

    run_concurrently(
        spark,
        evaluate,
        lambda: save_members(store, data.encoder, members, data.recipe),
        lambda: write_table(rank_blend(scores), workspace.path(scores_path(WEIGHTED))),
        lambda: _publish_explanation(members[boosting.NOMINAL], data, workspace),
    )


def train_undersampled(
    workspace: Workspace,
    budget: Budget = FULL_BUDGETS[UNDERSAMPLED],
    seed: int = SEED,
    max_positives: int = MAX_POSITIVES,
) -> None:
    """Tune two learners, fit both on every bag, score all providers and evaluate the mean score.

    Each bag contains all training positives, or its own sample of ``max_positives`` if there are
    more. Completed trials are reused when resuming a run or increasing the trial budget.
    """
    data = TrainingData.prepare(workspace.read(FEATURES), seed)
    ledger = get_ledger(workspace, UNDERSAMPLED)
    trials = bagging.search_bagged(
        data, budget, max_positives=max_positives, ledger=ledger
    )
    store = get_model_store(workspace, UNDERSAMPLED)
    ensemble = _fit_bags(
        data, get_best_params(trials), store, [range(N_BAGS)], None, max_positives
    )
    scores = ensemble.score(repartition_evenly(data.rows, KEY)).select(
        KEY, SCORE, LABEL, "split"
    )
    write_table(scores, workspace.path(scores_path(UNDERSAMPLED)))
    test_scores = workspace.read(scores_path(UNDERSAMPLED)).filter("split = 'test'")
    config = {
        **BAG_CONFIG,
        "max_positives_per_iter": max_positives,
        **_build_run_config(budget, data),
    }
    _publish_evaluation(UNDERSAMPLED, test_scores, trials, config, workspace)


TRAINING_RUNS = {WEIGHTED: train_weighted, UNDERSAMPLED: train_undersampled}


def train_bagged_incrementally(
    workspace: Workspace,
    params: Mapping[str, Params],
    n_steps: int = 10,
    bags_per_step: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save the undersampled ensemble incrementally, and return test scores for each step.

    Rerunning with the same features and settings skips completed steps.
    """
    fingerprint = files.fingerprint_path(workspace.spark, workspace.path(FEATURES))
    resume_key = [fingerprint, params, n_steps, bags_per_step, seed]
    steps = [range(i * bags_per_step, (i + 1) * bags_per_step) for i in range(n_steps)]
    data = TrainingData.prepare(workspace.read(FEATURES), seed)
    ensemble = _fit_bags(
        data, params, get_model_store(workspace, UNDERSAMPLED), steps, resume_key
    )
    # "means" is never null or empty. A non-outer explode would score every row twice to check that.
    return (
        ensemble.with_running_means(repartition_evenly(data.test, KEY), bags_per_step)
        .select(KEY, LABEL, posexplode_outer("means").alias("step", SCORE))
        .selectExpr(f"(step + 1) * {bags_per_step} AS n_bags", KEY, SCORE, LABEL)
    )


def compute_feature_attributions(
    model: boosting.BoostedModel, data: TrainingData
) -> DataFrame:
    """Compute feature attributions for a fixed-size random sample of the test set."""
    sample = sample_rows(data.test, attribution.SAMPLE_SIZE, data.seed)
    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    return attribution.feature_attributions(
        sample.repartition(n_partitions, KEY), model.forest, data.encoder.names
    )


def tune_and_fit_linear(
    data: TrainingData, ledger: Ledger | None = None
) -> tuple[list[Trial], Members]:
    """Tune the logistic regression penalty, then refit on the full training set."""
    trials = logistic.search_penalty(data, ledger=ledger)
    problem = logistic.LogisticProblem(data.train, data.encoder)
    return trials, {
        name: problem.fit(**params) for name, params in get_best_params(trials).items()
    }


def load_boosted_search(
    data: TrainingData, budget: Budget, workspace: Workspace
) -> BoostedSearch:
    """Load the three boosted learners' hyperparameter search state from the workspace ledger."""
    return BoostedSearch(data, budget, get_ledger(workspace, WEIGHTED))


def tune_boosted(
    data: TrainingData, budget: Budget, workspace: Workspace
) -> list[Trial]:
    """Run the remaining search trials and save each boosted learner's best hyperparameters."""
    trials = load_boosted_search(data, budget, workspace).trials()
    files.write_json(
        workspace.spark, workspace.path(BEST_PARAMS_PATH), get_best_params(trials)
    )
    return trials


def tune_and_fit_members(
    data: TrainingData, budget: Budget, workspace: Workspace
) -> tuple[list[Trial], Members]:
    """Tune all four learners, then refit each with its best hyperparameters."""
    trials = tune_boosted(data, budget, workspace)
    boosted, (linear_trials, linear) = run_concurrently(
        workspace.spark,
        lambda: boosting.fit_learners(data, get_best_params(trials), budget.patience),
        lambda: tune_and_fit_linear(data, get_ledger(workspace, WEIGHTED)),
    )
    return [*trials, *linear_trials], linear | {
        name: boosted[name].model for name in budget.spaces
    }


def _fit_bags(
    data: TrainingData,
    params: Mapping[str, Params],
    store: ModelStore,
    steps: Sequence[range],
    resume_key: list | None,
    max_positives: int = MAX_POSITIVES,
) -> BaggedEnsemble:
    """Fit and save the bags in steps, skipping steps completed under ``resume_key`` if given."""
    bags_by_table = {f"bags_{bags[0]}_to_{bags[-1]}": bags for bags in steps}
    sampled_bags = Bags(data.train, data, steps[-1].stop, max_positives=max_positives)
    with store.saving(
        data.encoder, list(bags_by_table), resume_key, resume=resume_key is not None
    ) as artifacts:
        for table_name, bags in bags_by_table.items():
            if not artifacts.has_table(table_name):
                write_table(sampled_bags.fit(bags, params), artifacts.path(table_name))
    return BaggedEnsemble.load(artifacts)


def _build_run_config(budget: Budget, data: TrainingData) -> dict[str, float]:
    return {
        "random_state": data.seed,
        "n_partitions": data.n_partitions,
        "test_size": TEST_FRACTION,
        "n_trials_per_model": budget.trials,
    }


def _publish_evaluation(
    approach: str,
    test_scores: DataFrame,
    trials: list[Trial],
    config: dict,
    workspace: Workspace,
) -> None:
    spark = workspace.spark
    run_concurrently(
        spark,
        lambda: write_run_report(
            approach, test_scores, workspace, config, get_best_params(trials)
        ),
        lambda: refresh_evaluation_tables(
            {approach: test_scores}, workspace, f"{approach}/test"
        ),
        lambda: write_table(
            build_trials_table(spark, trials), workspace.path(f"{approach}/trials")
        ),
    )


def _publish_explanation(
    model: boosting.BoostedModel, data: TrainingData, workspace: Workspace
) -> None:
    write_table(
        compute_feature_attributions(model, data),
        workspace.path(f"{WEIGHTED}/attributions"),
    )
    importance = attribution.feature_importance(
        workspace.read(f"{WEIGHTED}/attributions")
    )
    write_table(importance, workspace.path(f"{WEIGHTED}/importance"))
