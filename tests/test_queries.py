"""Compare queries with no SQL equivalent to single-node references on the smallest dataset."""

import numpy as np
import pandas as pd
import pytest

from peerlens.queries import (
    datasets,
    datasets_sql,
    peers,
    peers_sql,
    scores,
    scores_sql,
)
from tests.helpers import data_dir, to_pandas, run_sql


@pytest.fixture
def folder():
    return data_dir("sf0.001")


def query_by_provider(sql, folder):
    return run_sql(sql, folder).to_pandas().set_index("provider_id").sort_index()


def reference_isolation_scores(points, n_trees=100, sample_size=512):
    rng = np.random.default_rng(1)

    def average_path_length(m):
        return m - 1 if m <= 2 else 2 * (np.log(m - 1) + 0.5772157) - 2 * (m - 1) / m

    def path_lengths(sample, rows, depth):
        splittable_cols = np.flatnonzero(np.ptp(sample, axis=0))
        lengths = np.full(len(rows), float(depth + average_path_length(len(sample))))
        if depth < 9 and len(splittable_cols):
            column = rng.choice(splittable_cols)
            threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
            for op in (np.less_equal, np.greater):
                sample_mask = op(sample[:, column], threshold)
                row_mask = op(rows[:, column], threshold)
                lengths[row_mask] = path_lengths(
                    sample[sample_mask], rows[row_mask], depth + 1
                )
        return lengths

    lengths_by_tree = [
        path_lengths(rng.choice(points, sample_size, replace=False), points, 0)
        for _ in range(n_trees)
    ]
    return pd.Series(
        2 ** (-np.mean(lengths_by_tree, axis=0) / average_path_length(sample_size))
    )


@pytest.mark.parametrize(
    ("query", "inputs"),
    [
        (peers.isolation_score, peers_sql.STANDARDIZED_MEASURES),
        (peers.peer_isolation_score, peers_sql.PEER_ZSCORES),
    ],
    ids=["population", "specialty"],
)
def test_isolation_scores_match_reference_implementation(spark, folder, query, inputs):
    result = to_pandas(query(spark, folder), "provider_id").iloc[:, 1]
    expected = reference_isolation_scores(
        query_by_provider(inputs, folder).select_dtypes(float).to_numpy()
    )
    assert (result - expected).abs().mean() < 0.02
    assert result.rank().corr(expected.rank()) > 0.9


def test_billing_pca_matches_numpy_svd(spark, folder):
    points = query_by_provider(peers_sql.STANDARDIZED_MEASURES, folder).to_numpy()
    _, singular_values, vt = np.linalg.svd(points, full_matrices=False)
    cumulative_variance_ratio = np.cumsum(singular_values**2) / np.sum(
        singular_values**2
    )
    components = vt[: np.argmax(cumulative_variance_ratio > 0.95) + 1]
    result = to_pandas(peers.pca_variance(spark, folder), "component")
    np.testing.assert_allclose(
        result.cumulative_share, cumulative_variance_ratio[: len(components)]
    )
    errors = to_pandas(peers.pca_residual(spark, folder), "provider_id").pca_recon_error
    np.testing.assert_allclose(
        errors, ((points - points @ components.T @ components) ** 2).mean(axis=1)
    )


@pytest.mark.parametrize(
    ("query", "exact", "error"),
    [
        (peers.approx_peer_percentiles, peers_sql.PEER_PERCENTILES, 0.01),
        (scores.approx_rank_blend, scores_sql.RANK_BLEND, 0.002),
    ],
    ids=["percentiles", "blend"],
)
def test_approx_queries_match_exact_values_within_tolerance(
    spark, folder, query, exact, error
):
    result = to_pandas(query(spark, folder), "provider_id").select_dtypes(float)
    np.testing.assert_allclose(
        result, query_by_provider(exact, folder)[result.columns], 0, error
    )


def test_model_input_contains_category_codes_and_features_in_column_order(
    spark, folder
):
    df = datasets.model_input(spark, folder)
    metadata = df.schema["features"].metadata
    result = pd.DataFrame(
        np.stack(to_pandas(df, "provider_id").features), columns=metadata["names"]
    )
    assert (
        metadata["categorical"] == ["state", "provider_type"] and result.shape[1] == 57
    )

    expected = query_by_provider(peers_sql.PEER_PERCENTILES, folder)
    vocabulary = run_sql(datasets_sql.CATEGORY_VOCABULARY, folder).to_pandas()
    codes = vocabulary[vocabulary.feature == "provider_type"].set_index("category").code
    expected["provider_type"] = [
        codes[name or "nan"] for name in expected.provider_type
    ]
    np.testing.assert_allclose(result[expected.columns], expected.fillna(0))


def test_sampling_queries_are_mutually_consistent(spark, folder):
    split = to_pandas(datasets.stratified_split(spark, folder), "provider_id")
    sample = to_pandas(datasets.explanation_sample(spark, folder), "provider_id")
    assert (
        sample.provider_id.tolist() == split[split.split == "test"].provider_id.tolist()
    )
    folds = to_pandas(datasets.stratified_folds(spark, folder), "provider_id").fold
    assert folds.equals(
        to_pandas(datasets.target_encode_categories(spark, folder), "provider_id").fold
    )
    assert datasets.balanced_bags(spark, folder).count() == 100 * (
        split.label.sum() + 200
    )
