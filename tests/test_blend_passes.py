"""Tests for blend weight tuning when the candidates' positive-label scores need multiple passes."""

import numpy as np

from peerlens.operators import blending, metrics
from peerlens.schema import BLEND_WEIGHTS


def test_multi_pass_tuning_matches_single_pass_without_sort_fallback(
    spark, monkeypatch
):
    score_exprs = (f"rand({seed}) AS {name}" for seed, name in enumerate(BLEND_WEIGHTS))
    df = spark.range(400).selectExpr(
        "id AS provider_id", "int(id < 40) AS label", *score_exprs
    )
    expected = blending.tune_blend_weights(df, max_moves=1).collect()
    for module in (blending, metrics):
        monkeypatch.setattr(module, "MAX_POSITIVE_SCORES", 200)
    monkeypatch.delattr(metrics, "_distinct_levels")
    actual = blending.tune_blend_weights(df, max_moves=1).collect()
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
