"""Tests for peer statistics: known values, single-task vs. distributed results, and sketches."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from peerlens.operators import peers, sketches
from peerlens.operators.scaling import standardize
from peerlens.runtime import create_small_df
from tests.helpers import assert_same_rows, to_pandas

SCHEMA = "provider_id long, provider_type string, x double"
PERCENTILE_COLUMNS = {"pct_x": "x", "pct_y": "y"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data with a hot specialty (a third of rows), tiny and missing ones, and many ties."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id AS provider_id",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id = 1 THEN '' WHEN id = 2 THEN NULL
            ELSE string(floor(log2(id))) END AS provider_type""",
        "exp(3 * randn(1)) - 1 AS x",
        "if(rand(2) < 0.4, 0D, floor(rand(3) * 50)) AS y",
    )


def test_peer_scores_match_hand_computed_values(spark):
    groups = {
        "a": [1, 2, 3, 4, 100],
        "b": [5, 5, 5, 900],
        "c": [7],
        "": [1, 9],
        None: [3],
    }
    records = [(group, float(x)) for group, values in groups.items() for x in values]
    df = create_small_df(
        spark, [(i, *record) for i, record in enumerate(records)], SCHEMA
    )
    result = to_pandas(peers.with_peer_scores(df, ["x"], {"pct": "x"}), "provider_id")
    assert result.z_x.tolist() == [-2, -1, 0, 1, 97] + [0] * 8
    assert result.pct[:10].tolist() == [0.2, 0.4, 0.6, 0.8, 1, 0.5, 0.5, 0.5, 1, 1]
    assert result.pct[10:].isna().all()


def test_distributed_stats_for_large_groups_exactly_match_single_task_stats(
    skewed, monkeypatch
):
    scores = peers.with_peer_scores(skewed, ["x", "y"], PERCENTILE_COLUMNS).toArrow()
    baseline = peers.compute_peer_baseline(skewed, ["x", "y"]).toArrow()
    original_median_and_mad = peers._median_and_mad

    def median_and_mad_with_size_check(values):
        assert len(values) <= 1000
        return original_median_and_mad(values)

    monkeypatch.setattr(peers, "MAX_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(peers, "_median_and_mad", median_and_mad_with_size_check)
    assert_same_rows(
        peers.with_peer_scores(skewed, ["x", "y"], PERCENTILE_COLUMNS),
        scores,
        tolerance=0,
    )
    assert_same_rows(
        peers.compute_peer_baseline(skewed, ["x", "y"]), baseline, tolerance=0
    )


def test_outlier_summary_thresholds_are_exclusive(spark):
    df = create_small_df(spark, [(-2.0, 3.0, -3.5)], "a double, b double, c double")
    assert peers.with_outlier_summary(df, df.columns).first()[3:] == (2, 1, 3.5, 8.5)


def test_baseline_zscores_are_zero_for_unseen_specialties(spark):
    reference_df = create_small_df(
        spark, [(i, "a", float(i)) for i in range(5)], SCHEMA
    )
    current_df = create_small_df(spark, [(1, "a", 12.0), (2, "new", 12.0)], SCHEMA)
    result = peers.with_baseline_zscores(
        current_df, peers.compute_peer_baseline(reference_df, ["x"]), ["x"]
    )
    assert sorted(result.select("has_baseline", "z_x").collect()) == [
        (False, 0),
        (True, 10),
    ]


def test_standardize_uses_population_stddev(spark):
    df = create_small_df(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, constant double"
    )
    result = to_pandas(standardize(df, df.columns), "x")
    np.testing.assert_allclose(result.x, [-1.224745, 0, 1.224745], atol=1e-6)
    assert (result.constant == 0).all()


def test_approx_median_rank_error_is_within_one_percent(skewed):
    groups = dict(
        list(
            to_pandas(skewed.where(col("provider_type") != "")).groupby("provider_type")
        )
    )
    baseline = sketches.approx_peer_baseline(skewed, measures=["x", "y"]).collect()
    assert len(baseline) == 2 * len(groups)
    for group, measure, n, median, mad in baseline:
        values = groups[group][measure]
        assert n == len(values)
        for sample, estimate in ((values, median), ((values - median).abs(), mad)):
            assert max((sample < estimate).mean(), (sample > estimate).mean()) <= 0.51


def test_approx_peer_percentiles_are_within_tolerance_and_monotonic(skewed):
    result = to_pandas(
        sketches.with_approx_peer_percentiles(skewed, PERCENTILE_COLUMNS, 0.01)
    )
    result["provider_type"] = result.provider_type.replace("", None)
    for rank_col, value_col in PERCENTILE_COLUMNS.items():
        groups = result.sort_values(value_col).groupby("provider_type")
        np.testing.assert_allclose(
            result[rank_col], groups[value_col].rank(pct=True).sort_index(), 0, 0.01
        )
        assert groups[rank_col].is_monotonic_increasing.all()
        assert (
            result.groupby(["provider_type", value_col])[rank_col].nunique().max() == 1
        )


@pytest.mark.parametrize("n", [0, 1, 7, 30_000])
def test_approx_global_percentile_ranks_are_within_tolerance(skewed, n):
    df = skewed.where(col("provider_id") < n).withColumn("y", nullif("y", lit(7.0)))
    result = to_pandas(
        sketches.with_approx_percentile_ranks(df, PERCENTILE_COLUMNS, 0.002)
    )
    for rank_col, value_col in PERCENTILE_COLUMNS.items():
        np.testing.assert_allclose(
            result[rank_col], result[value_col].rank(pct=True), 0, 0.002
        )
        assert result.sort_values(value_col)[rank_col].dropna().is_monotonic_increasing
