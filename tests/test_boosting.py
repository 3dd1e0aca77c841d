"""Tests for histogram-based boosting: trees, early stopping, shared passes and trial history."""

import time
from dataclasses import replace

import numpy as np
import pytest

from peerlens.models import boosting
from peerlens.models.boosting import NOMINAL, ORDINAL, BoostingProblem
from peerlens.models.inputs import TrainingData
from peerlens.models.search import Budget, ParamRange, select_best_trials
from peerlens.runtime import checkpoint
from tests.helpers import to_pandas

TREE_PARAMS = {"n_trees": 3, "max_depth": 2, "learning_rate": 0.3}
BUDGET = Budget(boosting.SPACES, trials=2).with_ranges(n_trees=ParamRange(3, 9))


def margins_by_round(model, pdf):
    return np.cumsum([*model.forest.outputs(np.stack(pdf.features).T)], axis=0)


def reference_tree_outputs(
    features, residuals, hessians, max_depth, l1, l2, min_leaf_rows
):
    """Return each row's leaf value from a tree built by exact greedy split search."""

    def soft_threshold_sum(mask):
        return np.sign(residuals[mask].sum()) * max(abs(residuals[mask].sum()) - l1, 0)

    def score_node(mask):
        return soft_threshold_sum(mask) ** 2 / (hessians[mask].sum() + l2)

    def compute_leaf_values(mask, remaining_depth):
        splits = [
            (mask & (x <= threshold), mask & (x > threshold))
            for x in features.T
            for threshold in np.unique(x)
        ]
        valid_splits = [
            split
            for split in splits
            if all(child.sum() >= min_leaf_rows for child in split)
        ]
        valid_splits = [
            split
            for split in valid_splits
            if all(hessians[child].sum() >= 1 for child in split)
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        is_impure = residuals[mask].min() < 0 < residuals[mask].max()
        if (
            remaining_depth
            and is_impure
            and best_split
            and sum(map(score_node, best_split)) - score_node(mask) > 1
        ):
            return sum(
                compute_leaf_values(child, remaining_depth - 1) for child in best_split
            )
        return mask * soft_threshold_sum(mask) / (hessians[mask].sum() + l2)

    return compute_leaf_values(np.ones(len(features), bool), max_depth)


def test_trees_match_exact_greedy_reference(spark):
    feature_exprs = (f"floor(rand({seed}) * 9) AS x{seed}" for seed in range(3))
    df = spark.range(1500).selectExpr(
        "id AS provider_id", "'s' AS state", *feature_exprs
    )
    df = df.selectExpr("*", "int(x0 * x1 + 4 * x2 + 9 * randn(7) > 66) AS label")
    data = TrainingData.prepare(df)
    params = TREE_PARAMS | {"max_depth": 4, "l1": 2.0, "l2": 3.0, "min_leaf_rows": 25}
    model = boosting.fit_boosted(ORDINAL, data, params)
    train_pdf = to_pandas(data.train)

    labels = train_pdf.label.to_numpy()
    margins = np.zeros(len(train_pdf))
    weights = np.where(labels, (1 - labels).sum() / labels.sum(), 1)
    for actual in margins_by_round(model, train_pdf):
        probs = 1 / (1 + np.exp(-margins))
        gradient_stats = weights * (labels - probs), weights * probs * (1 - probs)
        margins += 0.3 * reference_tree_outputs(
            np.stack(train_pdf.features), *gradient_stats, 4, 2.0, 3.0, 25
        )
        np.testing.assert_allclose(actual, margins, atol=1e-6)
    assert model.forest.cover.min() >= 25 and model.forest.cover.max() == len(train_pdf)


@pytest.mark.parametrize("kept", ["false", "label = 0", "label = 1"])
def test_empty_or_single_class_data_yields_constant_probability(data, kept):
    filtered_data = replace(data, rows=data.rows.where(kept))
    for name, fitted in boosting.fit_learners(
        filtered_data, dict.fromkeys(boosting.SPACES, TREE_PARAMS)
    ).items():
        scores = to_pandas(fitted.model.score(data.test))[f"{name}_score"]
        assert scores.nunique() == 1 and (scores[0] > 0.5) == (kept == "label = 1")


def test_search_continues_after_failed_trial(data):
    budget = Budget({ORDINAL: BUDGET.spaces[ORDINAL]}, 6).with_ranges(
        l2=ParamRange(-1.0, 1.0)
    )
    trials = boosting.search_boosted(data, budget)
    failed = [trial.mean_score is None for trial in trials]
    assert (
        failed == [trial.params["l2"] <= 0 for trial in trials] and 0 < sum(failed) < 6
    )
    assert (
        select_best_trials(trials)[ORDINAL].mean_score
        > 1.5 * to_pandas(data.train).label.mean()
    )
