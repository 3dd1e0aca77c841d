"""Tests for estimators and evaluators with Spark ML tuning, saved rankings, and calibration."""

import numpy as np
import pytest
from peerlens.plans.evaluation import calibrated_scores
from peerlens.runtime import checkpoint, create_small_df
from tests.helpers import to_pandas


def test_calibration_matches_isotonic_regression_on_holdout_providers(spark):
    rng = np.random.default_rng(0)
    schema = "provider_id long, fraud_score double, label int"
    scores = rng.integers(0, 300, 900) / 300
    labels = (rng.random(900) < scores**2).astype(int)
    rows = [
        *zip(range(900), scores.tolist(), labels.tolist()),
        (900, None, 1),
        (903, 0.5, None),
    ]
    splits = [
        (provider_id, "train" if provider_id % 3 else "test")
        for provider_id in range(904)
    ]
    scored = {"weighted": rows, "undersampled": rows[1:3]}
    scored = {
        name: create_small_df(spark, records, schema).repartition(3)
        for name, records in scored.items()
    }
    result = calibrated_scores(
        scored, create_small_df(spark, splits, "provider_id long, split string")
    )
    probabilities = to_pandas(result, "approach", "provider_id").listed_probability

    unique_scores, inverse = np.unique(scores[::3], return_inverse=True)
    cum_pos, cum_count = (
        np.cumsum([0, *np.bincount(inverse, w)]) for w in (labels[::3], None)
    )
    rates = [
        max(
            (
                (cum_pos[i + 1 :] - cum_pos[j]) / (cum_count[i + 1 :] - cum_count[j])
            ).min()
            for j in range(i + 1)
        )
        for i in range(len(unique_scores))
    ]
    expected = np.interp([np.nan, np.nan, *scores, np.nan, 0.5], unique_scores, rates)
    np.testing.assert_allclose(probabilities, expected, atol=1e-12)
