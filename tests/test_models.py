"""Tests for anomaly detectors, classifiers and explanations on a small synthetic dataset."""

import math
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr

from peerlens.models import boosting, search
from peerlens.models.inputs import TrainingData
from peerlens.models.isolation import average_path_length, with_isolation_scores
from peerlens.models.pca import Components
from peerlens.models.trees import Forest, Node, build_node_table
from peerlens.operators.sampling import LabelCounts
from peerlens.runtime import checkpoint, create_small_df
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    pairwise_auroc,
)

TREE_PARAMS = {
    "n_trees": 4,
    "max_depth": 3,
    "learning_rate": 0.3,
    "min_leaf_rows": 20,
    "l2": 1.0,
}


def single_trial_budget(learner, params):
    """Return a search budget for a single trial with fixed hyperparameters."""
    return search.Budget(
        {learner: {k: search.ParamRange(v, v) for k, v in params.items()}}, trials=1
    )


def held_out_auroc(model, data, score_col):
    scored = to_pandas(model.score(data.test))
    assert scored[score_col].between(0, 1).all()
    return pairwise_auroc(scored[score_col], scored.label)


def expected_output(forest, row, known_features, root, node):
    """Return a tree's expected output conditioned on ``known_features``."""
    if forest.left[node] < 0:
        return forest.value[node]
    left = root + forest.left[node]
    right = root + forest.right[node]
    weights = forest.cover[[left, right]] / forest.cover[node]
    if forest.feature[node] in known_features:
        value = row[forest.feature[node]]
        codes = forest.categories[node]
        goes_left = value <= forest.threshold[node] if codes is None else value in codes
        weights = [goes_left, not goes_left]
    outputs = [
        expected_output(forest, row, known_features, root, child)
        for child in (left, right)
    ]
    return np.dot(weights, outputs)


def test_isolation_forest_scores_injected_outlier_highest(spark):
    df = spark.range(2000).selectExpr(
        "id AS provider_id",
        "if(id = 7, 30, randn(1)) AS a",
        "floor(randn(2)) AS b",
        "1 AS c",
    )
    feature_sets = {"both": ["a", "b", "c"], "tied": ["b"], "flat": ["c"]}
    result = to_pandas(
        with_isolation_scores(df, feature_sets, n_trees=50), "provider_id"
    )
    assert (
        result.both.idxmax() == 7
        and 0 < result.both.median() < 0.5 < 0.75 < result.both[7] <= 1
    )
    assert result.groupby("b").tied.nunique().max() == 1
    np.testing.assert_allclose(result.flat, 0.5)
    assert [average_path_length(n) for n in (1, 2, 256)] == pytest.approx(
        [0, 1, 10.24477]
    )


@pytest.mark.parametrize("n", [0, 1, 2])
def test_detectors_accept_tiny_tables(spark, n):
    df = spark.range(n).selectExpr("id AS provider_id", "double(id) AS a", "5D AS b")
    residual = Components.fit(df, ["a", "b"]).residual()
    result = to_pandas(
        with_isolation_scores(df, {"score": ["a"]}, 5).withColumn("error", residual)
    )
    assert len(result) == n and result.score.between(0, 1, "right").all()
    np.testing.assert_allclose(result.error, 0, atol=1e-12)


def test_detectors_handle_numeric_overflow(spark):
    df = spark.range(50).selectExpr(
        "id AS provider_id",
        "randn(1) AS a",
        "if(id = 7, 1e308 / 1e-9, 0) AS b",
        "a * 1e300 AS c",
    )
    residual = Components.fit(df, ["a", "b", "c"]).residual()
    scored = with_isolation_scores(df, {"score": ["a", "b", "c"]}, 5)
    assert np.isfinite(to_pandas(scored.select("score", residual))).all(axis=None)


def test_pca_matches_numpy_svd(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 2)) @ rng.normal(size=(2, 5)) + rng.normal(
        0, 0.1, (500, 5)
    )
    pdf = pd.DataFrame(
        points * [1, 10, 1e6, 1e-3, 1] + 100, columns=list("abcde")
    ).assign(f=0.1)
    df = spark.createDataFrame(pa.table(pdf.reset_index()))
    components = Components.fit(df, list("abcdef"))

    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    _, singular_values, vt = np.linalg.svd(scaled, full_matrices=False)
    errors = ((scaled - scaled @ vt[:2].T @ vt[:2]) ** 2).sum(axis=1) / 6
    np.testing.assert_allclose(
        components.kept_shares, (singular_values**2 / sum(singular_values**2))[:2]
    )
    result = to_pandas(df.withColumn("error", components.residual()), "index")
    np.testing.assert_allclose(result.error, errors, rtol=1e-6)


def test_feature_vector_encodes_categories_and_fills_nulls_with_zero(data):
    pdf = to_pandas(data.rows)
    vectors = np.stack(pdf.features)
    assert data.encoder.names == ["state", "x", "noise", "constant"]
    assert data.encoder.categorical_places == [0]
    assert (vectors[pdf.state.isna(), 0] == 0).all() and np.isfinite(vectors).all()
    assert pdf[pdf.split == "test"].fold.isna().all()
    assert pdf.groupby("split").held_back.sum().to_dict() == {"test": 0, "train": 480}


@pytest.mark.parametrize("learner", boosting.SPACES)
def test_boosted_models_learn_synthetic_signal(data, learner):
    model = boosting.fit_boosted(learner, data, TREE_PARAMS, patience=2)
    assert held_out_auroc(model, data, model.column) > 0.75


def test_holdout_labels_do_not_leak_into_encoding_training_or_early_stopping(data):
    flipped_df = data.rows.withColumn(
        "label", expr("if(split = 'test', 1 - label, label)")
    )
    flipped_data = replace(data, rows=flipped_df)
    first, second = (
        boosting.fit_boosted("gbt_target", d, TREE_PARAMS, 2)
        for d in (data, flipped_data)
    )
    assert first.forest.nodes.equals(second.forest.nodes)
    assert first.rates.table.exceptAll(second.rates.table).isEmpty()


def test_search_skips_failed_trials_and_breaks_ties_by_trial_order(spark):
    df = create_small_df(spark, [(1.0, 0), (2.0, 1)], "x double, label int")

    def predict(trial, fold):
        return df.selectExpr(f"x / ({trial.params['a']} + {fold}) AS score", "label")

    candidates = {"m": [{"a": -1.0}, {"a": -5.0}, {"a": 1.0}, {"a": 2.0}]}
    trials = to_pandas(
        search.build_trials_table(
            spark, search.run_trials(spark, candidates, predict, 2)
        )
    )
    np.testing.assert_array_equal(trials.mean_score, [np.nan, 0.5, 1, 1])
    assert trials.is_best.tolist() == [False, False, True, False]
    with pytest.raises(RuntimeError, match="Every trial of m failed"):
        search.select_best_trials(
            search.run_trials(spark, {"m": [{"a": 0.0}]}, predict, 1)
        )


def test_candidates_are_reproducible_and_within_bounds():
    budget = search.Budget(boosting.SPACES, trials=200)
    space = boosting.SPACES["gbt_ordinal"]
    candidates = pd.DataFrame(budget.candidates(1)["gbt_ordinal"])
    assert candidates.equals(pd.DataFrame(budget.candidates(1)["gbt_ordinal"]))
    assert all(
        candidates[name].between(low, high).all()
        for name, (low, high, _) in space.items()
    )
    assert set(candidates.max_depth) == set(range(3, 11))


def test_fit_is_independent_of_parallelism_and_input_partitioning(
    features, monkeypatch
):
    monkeypatch.setattr("peerlens.models.inputs.MIN_ROWS_PER_TASK", 1000)
    scores = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        data = TrainingData.prepare(features.repartition(cores + 3))
        model = boosting.fit_boosted(
            "gbt_ordinal", data, TREE_PARAMS | {"row_share": 0.5}
        )
        scores.append(model.score(data.rows).select("provider_id", model.column))
    assert data.recipe == {"seed": 42, "n_partitions": 4}
    assert_same_rows(*scores)


def test_categories_stay_unordered_when_cardinality_exceeds_training_rows(spark):
    df = spark.range(900).selectExpr(
        "id AS provider_id",
        "string(if(id < 300, id % 6 * 150, id)) AS state",
        "int(id % 2) AS label",
    )
    data = TrainingData.prepare(df)
    subset = replace(data, rows=data.rows.where("provider_id < 300"))
    model = boosting.fit_boosted(
        "gbt_nominal", subset, TREE_PARAMS | {"n_trees": 1, "max_depth": 1}
    )
    scored = to_pandas(model.score(data.test.where("provider_id < 300")))
    assert pairwise_auroc(scored.gbt_nominal_score, scored.label) == 1


def test_training_rows_are_scored_with_out_of_fold_target_encoding(data):
    model = boosting.fit_boosted("gbt_target", data, TREE_PARAMS)
    scored = to_pandas(model.score(data.rows, out_of_fold=True)).fillna(
        {"state": "", "fold": -1}
    )
    train = scored[scored.split == "train"]
    vectors = np.stack(scored.features)
    for fold, fold_rows in scored.groupby("fold"):
        out_of_fold = train[train.fold != fold]
        labels = out_of_fold.groupby("state").label
        rates = (labels.sum() + out_of_fold.label.mean()) / (labels.size() + 1)
        vectors[fold_rows.index, 0] = fold_rows.state.map(rates)
    expected = 1 / (1 + np.exp(-model.forest.total(vectors.T)))
    np.testing.assert_allclose(scored.gbt_target_score, expected)


def test_min_leaf_weight_and_min_split_gain_each_prune_trees(data):
    problem = boosting.BoostingProblem(data)
    base_params = TREE_PARAMS | {"max_depth": 6, "n_trees": 1}
    overrides = {}, {"min_leaf_weight": 20}, {"min_split_gain": 50}
    fits = (
        problem.fit({"gbt_ordinal": base_params | override})["gbt_ordinal"]
        for override in overrides
    )
    unpruned, *pruned = (fitted.model.forest for fitted in fits)
    assert all(1 < len(forest.nodes) < len(unpruned.nodes) for forest in pruned)


def test_large_tree_traversal_reaches_every_leaf():
    nodes = []
    for level in range(300):
        nodes += [
            Node(0, 1, 0, level, None, 2 * level + 1, 2 * level + 2),
            Node(level, 1),
        ]
    forest = Forest(build_node_table([[*nodes, Node(300, 1)]]))
    assert forest.total(np.arange(301.0)[None]).tolist() == list(range(301))
