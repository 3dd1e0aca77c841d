"""Tests that histogram bin totals match counts computed separately for each feature."""

import numpy as np
import pytest

from peerlens.models.histograms import build_exact_histograms


@pytest.mark.parametrize("n_rows", [0, 1, 2500, 40_000])
@pytest.mark.parametrize("n_bins", [32, 256])
def test_chunked_and_paired_feature_histograms_match_bincount(n_rows, n_bins):
    rng = np.random.default_rng(0)
    columns = rng.integers(0, n_bins, (19, 50_000), np.uint8)
    row_indices = np.sort(rng.permutation(50_000)[:n_rows])
    weights = rng.integers(-99, 99, n_rows) / 64
    expected = [
        [np.bincount(column[row_indices], w, n_bins) for column in columns]
        for w in (weights, None)
    ]
    assert np.array_equal(
        build_exact_histograms(columns, row_indices, (weights, None), n_bins), expected
    )


def test_joint_bins_are_cached_across_tree_nodes():
    columns = np.random.default_rng(0).integers(0, 8, (5, 3000), np.uint8)
    cache = {}
    row_indices = np.arange(1, 3000, 3)
    expected = build_exact_histograms(columns, row_indices, [None], 8)
    build_exact_histograms(columns, np.arange(3000), [None], 8, cache)
    zeroed_columns = np.zeros_like(columns)
    assert np.array_equal(
        build_exact_histograms(zeroed_columns, row_indices, [None], 8, cache), expected
    )
