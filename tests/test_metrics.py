"""Tests for ranking metrics, blends and score distributions.

Expected values are computed by hand or by brute force.
"""

import tracemalloc
from itertools import permutations, repeat
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from peerlens.operators import blending, distributions, metrics
from peerlens.runtime import create_small_df
from peerlens.schema import BLEND_WEIGHTS, MEMBER_SCORES
from tests.helpers import (
    to_pandas,
    pairwise_auroc,
    physical_plan,
    reference_average_precision,
)


def make_scores_df(spark, scores, labels, score_col="score"):
    rows = [(i, *pair) for i, pair in enumerate(zip(scores, labels))]
    return create_small_df(
        spark, rows, f"provider_id long, {score_col} double, label int"
    )


def make_scored_models(**model_dfs):
    return metrics.ScoredModels(
        [(df, {name: "score"}) for name, df in model_dfs.items()]
    )


@pytest.fixture(scope="module")
def members(spark):
    """Return scores for four models: heavily tied, skewed toward 0, partly null and pure noise."""
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "int(rand(1) < 0.04) AS y"
    )
    return df.selectExpr(
        "id AS provider_id",
        "floor(4 * rand(2) + y) / 5 AS gbt_nominal_score",
        "pow(rand(3), 40 - 25 * y) AS gbt_ordinal_score",
        "if(id % 50 = 0, NULL, pow(rand(4), 2 - y)) AS gbt_target_score",
        "rand(5) AS lr_score",
        "if(id % 70 = 0, NULL, y) AS label",
    ).cache()


def test_metrics_match_hand_computed_values(spark):
    models = make_scored_models(
        m=make_scores_df(spark, [0.9, 0.8, 0.8, 0.5, 0.3, 0.1], [1, 0, 1, 0, 1, 0])
    )
    metrics_df = metrics.rounded_metrics(models)
    assert "NestedLoop" not in physical_plan(metrics_df)
    assert metrics_df.first()[:7] == ("m", 0.722222, 0.755556, 3, 6, 0.06, 1)
    curve = to_pandas(metrics.pr_curve(models), "point_no")
    assert curve.n_flagged.tolist() == [0, 1, 3, 4, 5, 6]
    assert curve.curve_precision.tolist() == [1, 1, 2 / 3, 0.5, 0.6, 0.5]


def test_undefined_metrics_are_null_and_models_without_valid_rows_are_omitted(spark):
    models = make_scored_models(
        negatives=make_scores_df(spark, [0.1, 0.2], [0, 0]),
        positives=make_scores_df(spark, [0.1], [1]),
        nothing=make_scores_df(spark, [None, 0.3], [1, None]),
    )
    actual_df = metrics.rounded_metrics(models).select(
        "model", "auroc", "auprc", "r_at_50"
    )
    assert sorted(actual_df.collect()) == [
        ("negatives", None, None, 0),
        ("positives", None, 1, 1),
    ]


@pytest.mark.parametrize("positive_scores", [10, 100_000])
def test_auc_is_exact_below_and_above_max_positive_scores(
    members, monkeypatch, positive_scores
):
    monkeypatch.setattr(metrics, "MAX_POSITIVE_SCORES", positive_scores)
    models = metrics.ScoredModels([(members, MEMBER_SCORES)])
    actual = metrics.compute_auc_metrics(models.stacked()).collect()
    assert len(actual) == 4
    for row in actual:
        pdf = to_pandas(models.each()[row.model]).dropna()
        assert (row.n, row.n_pos) == (len(pdf), pdf.label.sum())
        assert row.auroc == pytest.approx(
            pairwise_auroc(pdf.score, pdf.label), abs=1e-12
        )
        assert row.auprc == pytest.approx(
            reference_average_precision(pdf.score, pdf.label), abs=1e-12
        )


def test_approximations_are_within_error_bounds(members):
    models = metrics.ScoredModels([(members, MEMBER_SCORES)])
    aurocs = dict(metrics.approx_auroc(models).select("model", "auroc").collect())
    thresholds = {
        row.model: row
        for row in distributions.approx_alert_thresholds(models).collect()
    }
    for model, df in models.each().items():
        pdf = to_pandas(df).dropna()
        scores = to_pandas(df).score.dropna()
        assert aurocs[model] == pytest.approx(
            pairwise_auroc(pdf.score, pdf.label), abs=0.005
        )
        _, n, threshold = thresholds[model]
        assert n == len(scores)
        assert (scores < threshold).sum() <= 0.991 * n + 1 and (
            scores > threshold
        ).sum() <= 0.011 * n + 1

    actual = to_pandas(blending.approx_rank_blend(members))
    exact = sum(
        weight * actual[name].rank(pct=True) for name, weight in BLEND_WEIGHTS.items()
    )
    np.testing.assert_allclose(actual.fraud_score, exact, rtol=0, atol=0.002)


def test_weight_tuning_matches_reference_hill_climbing(members):
    sample_df = members.where("provider_id < 2000")
    pdf = to_pandas(sample_df).dropna()
    ranks = pdf[list(BLEND_WEIGHTS)].rank().to_numpy()

    def compute_auprc(weights):
        return reference_average_precision(ranks @ weights, pdf.label)

    history = [np.array([1, 9, 8, 2])]
    basis = np.eye(4, dtype=int)
    while len(history) <= 3:
        candidates = [
            history[-1] - basis[a] + basis[b]
            for a, b in permutations(range(4), 2)
            if history[-1][a]
        ]
        if (
            compute_auprc(best := max(candidates, key=compute_auprc))
            <= compute_auprc(history[-1]) + 1e-9
        ):
            break
        history.append(best)

    actual = to_pandas(blending.tune_blend_weights(sample_df, max_moves=3), "round_no")
    assert len(history) > 1
    np.testing.assert_array_equal(actual.filter(like="_units"), history)
    np.testing.assert_allclose(
        actual.auprc, [compute_auprc(weights) for weights in history]
    )
    assert blending.tune_blend_weights(sample_df.where("label = 0")).isEmpty()


def test_alert_thresholds_interpolate_and_keep_empty_approaches(spark):
    approaches = {
        "some": make_scores_df(
            spark, [10.0, 20.0, 20.0, 40.0, None], [0] * 5, "fraud_score"
        ),
        "none": make_scores_df(spark, [], [], "fraud_score"),
    }
    actual = sorted(distributions.alert_thresholds(approaches).collect())
    assert actual == [("none", 0, None), ("some", 4, pytest.approx(39.4))]


def test_score_summary_returns_one_row_for_empty_input(spark):
    actual = distributions.score_summary(
        make_scores_df(spark, [], [], "fraud_score")
    ).collect()
    assert actual == [(0, 0, None, None, None, None)]


def test_deciles_break_ties_by_id_and_require_100_rows(spark):
    df = make_scores_df(spark, [0.5] * 105, [0] * 94 + [1] * 11, "fraud_score")
    actual = to_pandas(distributions.score_deciles(df), "decile")
    assert actual.n_providers.tolist() == [11, 10, 11, 10, 11, 10, 10, 11, 10, 11]
    assert actual.positive_pct.tolist() == [0] * 9 + [100]
    assert distributions.score_deciles(df.where("provider_id < 99")).isEmpty()


def test_histogram_includes_max_score_and_pads_zero_width_range(spark):
    df = make_scores_df(spark, [0.0, 0.1, 1.0, 0.7], [0, 0, 0, 1], "fraud_score")
    actual = to_pandas(distributions.score_histogram(df, (4, 2)), "label", "bin_no")
    assert actual.n_providers.tolist() == [2, 0, 0, 1, 0, 1]
    np.testing.assert_allclose(actual.bin_low, [0, 0.25, 0.5, 0.75, 0.2, 0.7])


def test_label_counting_memory_is_bounded_by_batch_size():
    mock_df = Mock(dtypes=[("model", "string")])
    metrics._count_labels_by_range(
        mock_df, "model", pa.table({"model": ["a", "b"], "score": [1.0, 1.0]})
    )
    count_partition, _ = mock_df.select().mapInArrow.call_args.args
    models = np.repeat(["a", "b", "c"], 3000)
    scores = np.tile([0.0, 1.0, 2.0], 3000)
    labels = ((scores == 1) & (models != "c")).astype(np.int32)
    batch = pa.record_batch({"model": models, "score": scores, "label": labels})
    tracemalloc.start()
    counts = pa.Table.from_batches(count_partition(repeat(batch, 100)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * 2**20
    totals = counts.to_pandas().groupby(["model", "score_range"]).sum()
    assert totals.n.tolist() == [100_000] * 6 + [300_000]
    assert totals.n_pos.tolist() == [0, 100_000, 0] * 2 + [0]
