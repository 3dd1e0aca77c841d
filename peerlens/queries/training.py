"""Queries for model training, tuning, feature attribution and scoring.

Hyperparameter searches take a ``budget`` (the full budget by default); single fits take ``params``.
Training is seeded, so queries that fit the same model get identical results.
``models_dir`` is the workspace directory where a training query saves its models.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from peerlens.models import attribution, bagging, boosting, logistic
from peerlens.models.boosting import NOMINAL, ORDINAL, TARGET, UNTUNED
from peerlens.models.inputs import TrainingData
from peerlens.models.search import (
    EARLY_STOPPING_ROUNDS,
    Budget,
    Params,
    build_trials_table,
)
from peerlens.models.store import ModelStore
from peerlens.models.weighted import save_members
from peerlens.operators.cleaning import clean_exclusions
from peerlens.plans import preparation, retraining, scoring, training, upload_scoring
from peerlens.plans.training import FULL_BUDGETS, get_model_store
from peerlens.plans.workspace import FEATURES, Workspace, scores_path
from peerlens.queries import inputs
from peerlens.schema import (
    BLEND_WEIGHTS,
    KEY,
    LABEL,
    PEER_GROUP,
    SCORE,
    UNDERSAMPLED,
    WEIGHTED,
)


def train_weighted_ensemble(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = FULL_BUDGETS[WEIGHTED],
    models_dir: str | None = None,
) -> DataFrame:
    """Train the weighted ensemble and return the scores for all providers."""
    workspace = inputs.create_prior_year_workspace(spark, data_dir, models_dir)
    training.train_weighted(workspace, budget)
    return workspace.read(scores_path(WEIGHTED))


def train_undersampled_ensemble(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = FULL_BUDGETS[UNDERSAMPLED],
    models_dir: str | None = None,
) -> DataFrame:
    """Train the undersampled ensemble and return the scores for all providers."""
    workspace = inputs.create_prior_year_workspace(spark, data_dir, models_dir)
    training.train_undersampled(workspace, budget)
    return workspace.read(scores_path(UNDERSAMPLED))


def retrain_from_raw(
    spark: SparkSession, data_dir: str, budgets: Mapping[str, Budget] = FULL_BUDGETS
) -> DataFrame:
    """Retrain both approaches from the raw files and score current-year providers."""
    workspace = inputs.create_workspace(spark)
    retraining.retrain_from_raw(inputs.raw_inputs(data_dir), workspace, budgets)
    return retraining.scores_side_by_side(workspace)


def score_saved_ensemble(
    spark: SparkSession, data_dir: str, models_dir: str
) -> DataFrame:
    """Score prior-year providers with the four saved models and their rank blend."""
    workspace = inputs.create_prior_year_workspace(spark, data_dir)
    scoring.score_weighted(workspace, open_model_store(spark, models_dir, WEIGHTED))
    return workspace.read(scores_path(WEIGHTED))


def run_from_raw(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Score current-year providers from the raw files with the saved prior-year models."""
    store = open_model_store(spark, models_dir, WEIGHTED)
    workspace = inputs.create_workspace(spark)
    scoring.run_from_raw(inputs.raw_inputs(data_dir), workspace, store)
    return workspace.read(scores_path(WEIGHTED))


def save_scoring_model(spark: SparkSession, data_dir: str, models_dir: str) -> str:
    """Save prior-year learners, statistics, detectors and ranks as one model; return its path."""
    path = f"{models_dir}/{upload_scoring.SCORING_MODEL}"
    store = open_model_store(spark, models_dir, WEIGHTED)
    upload_scoring.save_scoring_model(
        inputs.read_prior_providers(spark, data_dir), store, path
    )
    return path


def score_uploads(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Use the saved model to independently score each uploaded billing record that has an ID."""
    uploads_df = inputs.table(spark, data_dir, inputs.UPLOADS)
    workspace = inputs.create_workspace(spark)
    watchlist_df = clean_exclusions(inputs.exclusions(spark, data_dir))
    upload_scoring.score_uploads(uploads_df, watchlist_df, model_path, workspace)
    feature_cols = PEER_GROUP, "sum_abs_z", "pct_total_payment", "pca_recon_error"
    scored_df = workspace.read(upload_scoring.SCORED_UPLOADS)
    return scored_df.select(
        "upload_id", "record_no", KEY, *feature_cols, SCORE, *BLEND_WEIGHTS, LABEL
    )


def score_saved_bags(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Score current-year providers with the saved prior-year undersampled ensemble."""
    workspace = inputs.create_workspace(spark)
    preparation.prepare(inputs.raw_inputs(data_dir), workspace)
    scoring.score_undersampled(
        workspace, open_model_store(spark, models_dir, UNDERSAMPLED)
    )
    return workspace.read(scores_path(UNDERSAMPLED))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted logistic baseline and return each provider's predicted probability."""
    store, data = _prepare_training_data(spark, data_dir)
    model = logistic.LogisticProblem(data.train, data.encoder).fit()
    save_members(store, data.encoder, {logistic.LOGISTIC: model}, data.recipe)
    return model.score(data.rows).select(KEY, LABEL, "split", model.column)


def fit_gbt_nominal(
    spark: SparkSession,
    data_dir: str,
    params: Params = UNTUNED[NOMINAL],
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Fit boosted trees on nominal categories with early stopping; return probabilities."""
    return _fit_boosted(spark, data_dir, NOMINAL, params, patience)


def fit_gbt_ordinal(
    spark: SparkSession, data_dir: str, params: Params = UNTUNED[ORDINAL]
) -> DataFrame:
    """Fit boosted trees with ordinal encoding and row/feature subsampling; return probabilities."""
    return _fit_boosted(spark, data_dir, ORDINAL, params)


def fit_gbt_target(
    spark: SparkSession, data_dir: str, params: Params = UNTUNED[TARGET]
) -> DataFrame:
    """Fit boosted trees with target encoding; return probabilities.

    A row's encoding never includes its own label, to avoid target leakage.
    """
    return _fit_boosted(spark, data_dir, TARGET, params)


def search_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic penalty by cross-validated average precision and save the best model."""
    store, data = _prepare_training_data(spark, data_dir)
    trials, members = training.tune_and_fit_linear(data)
    save_members(store, data.encoder, members, data.recipe)
    return build_trials_table(spark, trials).selectExpr(
        "trial", "params['penalty'] AS penalty", "fold_scores", "mean_score", "is_best"
    )


def search_boosting_params(
    spark: SparkSession, data_dir: str, budget: Budget = FULL_BUDGETS[WEIGHTED]
) -> DataFrame:
    """Tune the three class-weighted GBTs by cross-validated average precision; return trials."""
    _, data = _prepare_training_data(spark, data_dir)
    return build_trials_table(spark, boosting.search_boosted(data, budget))


def resume_stopped_search(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = FULL_BUDGETS[WEIGHTED],
    stop_after: int = 128,
) -> DataFrame:
    """Stop the boosting search after ``stop_after`` fits, resume it and return all fits.

    The two runs share only the workspace. ``reused`` flags fits the resumed run loaded from it.
    """
    workspace = inputs.create_prior_year_workspace(spark, data_dir)
    initial_data, resumed_data = (
        TrainingData.prepare(workspace.read(FEATURES)) for _ in range(2)
    )
    training.load_boosted_search(initial_data, budget, workspace).advance(stop_after)
    reused_fits = training.load_boosted_search(
        resumed_data, budget, workspace
    ).finished()
    return boosting.build_fits_table(
        spark, training.tune_boosted(resumed_data, budget, workspace), reused_fits
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    params: Params = UNTUNED[NOMINAL],
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Return the nominal GBT's learning curve up to early stopping and save its best iteration."""
    store, data = _prepare_training_data(spark, data_dir)
    fit_result = boosting.fit_learners(data, {NOMINAL: params}, patience)[NOMINAL]
    save_members(store, data.encoder, {NOMINAL: fit_result.model}, data.recipe)
    return fit_result.learning_curve(spark).withColumnRenamed(
        "validation_area", "validation_auprc"
    )


def search_bagged_params(
    spark: SparkSession, data_dir: str, budget: Budget = FULL_BUDGETS[UNDERSAMPLED]
) -> DataFrame:
    """Tune both bagged learners by the average precision of a 20-bag mean score; return trials."""
    _, data = _prepare_training_data(spark, data_dir)
    return build_trials_table(spark, bagging.search_bagged(data, budget))


def grow_bagged_ensemble(
    spark: SparkSession, data_dir: str, params: Mapping[str, Params] = bagging.UNTUNED
) -> DataFrame:
    """Train the ensemble in increments of ten bags and report how the test scores converge."""
    return training.train_bagged_incrementally(
        inputs.create_prior_year_workspace(spark, data_dir), params
    )


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    params: Params = UNTUNED[NOMINAL],
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Compute the nominal GBT's feature attributions for a sample of test providers."""
    _, data = _prepare_training_data(spark, data_dir)
    return training.compute_feature_attributions(
        boosting.fit_boosted(NOMINAL, data, params, patience), data
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    params: Params = UNTUNED[NOMINAL],
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Return the top 20 features by attribution magnitude."""
    return attribution.feature_importance(
        feature_attribution(spark, data_dir, params, patience)
    )


def open_model_store(spark: SparkSession, models_dir: str, approach: str) -> ModelStore:
    return get_model_store(Workspace(spark, models_dir), approach)


def _prepare_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[ModelStore, TrainingData]:
    workspace = inputs.create_prior_year_workspace(spark, data_dir)
    return get_model_store(workspace, WEIGHTED), TrainingData.prepare(
        workspace.read(FEATURES)
    )


def _fit_boosted(
    spark: SparkSession,
    data_dir: str,
    learner: str,
    params: Params,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    store, data = _prepare_training_data(spark, data_dir)
    model = boosting.fit_boosted(learner, data, params, patience)
    save_members(store, data.encoder, {learner: model}, data.recipe)
    return model.score(data.rows, out_of_fold=True).select(
        KEY, LABEL, "split", model.column
    )
