"""Weighted histograms per feature and bin, the inner loop of both boosters.

A weight of None produces row counts. A complex weight packs two weights into its real and imaginary
parts so that both are summed in one pass.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np

QUANTISATION_STEP = 2.0**-24
# Limits the features processed per step so that the working set fits in one core's cache.
_CELLS_PER_STEP = 2**14
_ROWS_PER_JOINT_BIN = 3
# Sized so that a batch's moments stay in that cache while all features are processed.
_ROWS_PER_BATCH = 24_000

Weights = Sequence[np.ndarray | None]


def take_rows(values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Select values at ascending ``row_indices``. Contiguous indices return a zero-copy view."""
    if len(row_indices) and row_indices[-1] - row_indices[0] == len(row_indices) - 1:
        return values[..., row_indices[0] : row_indices[-1] + 1]
    return values.take(row_indices, axis=-1, mode="wrap")


def sum_by_group(groups: np.ndarray, weight: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the weights per group, accumulating in row order."""
    totals = np.zeros(n_groups, weight.dtype)
    np.add.at(totals, groups, weight)
    return totals


def build_histograms(
    bins: np.ndarray, weights: Weights, n_bins: int, offsets: np.ndarray | None = None
) -> list[np.ndarray]:
    """Sum each weight per feature and bin, accumulating in row order.

    ``bins`` has one row per feature. ``offsets`` are added to the rows' bin indices in every
    feature to keep groups of rows separate.
    """
    n_features, n_rows = bins.shape
    block_size = min(n_features, _CELLS_PER_STEP // (n_rows + 1) + 1)
    if block_size > 1:
        offsets = n_bins * np.arange(block_size)[:, None] + (0 if offsets is None else offsets)
        weights = [w if w is None else w[None].repeat(block_size, axis=0).ravel() for w in weights]
    histograms = _zeros(weights, n_features * n_bins)
    for start in range(0, n_features, block_size):
        bin_ids = bins[start : start + block_size].astype(np.intp, order="C")
        if offsets is not None:
            bin_ids += offsets[: len(bin_ids)] if block_size > 1 else offsets
        block, bin_ids = slice(start * n_bins, (start + len(bin_ids)) * n_bins), bin_ids.ravel()
        for hist, weight in zip(histograms, weights):
            if weight is None:
                hist[block] = np.bincount(bin_ids, minlength=block.stop - block.start)
            else:
                np.add.at(hist[block], bin_ids, weight[: len(bin_ids)])
    return [hist.reshape(n_features, n_bins) for hist in histograms]


def build_exact_histograms(
    columns: np.ndarray,
    row_indices: np.ndarray,
    weights: Weights,
    n_bins: int,
    joint_bin_cache: dict[int, np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Build histograms over ascending ``row_indices`` for weights that sum exactly in any order.

    Large inputs are accumulated into the joint bins of two features at a time, halving the work.
    ``joint_bin_cache`` stores the joint bin indices for later calls on the same columns.
    """
    if len(row_indices) < _ROWS_PER_JOINT_BIN * n_bins**2:
        return build_histograms(take_rows(columns, row_indices), weights, n_bins)
    n_features, joint_bin_cache = len(columns), {} if joint_bin_cache is None else joint_bin_cache
    histograms = _zeros(weights, n_features + 1, n_bins)
    for block in batched(range(0, n_features, 2), _CELLS_PER_STEP // n_bins**2 + 1):
        joint_histograms = _zeros(weights, len(block), n_bins**2)
        for pair_idx, feature in enumerate(block):
            if feature not in joint_bin_cache:
                joint_bin_cache[feature] = columns[feature] * np.uint16(n_bins)
                joint_bin_cache[feature] += columns[min(feature + 1, n_features - 1)]
            bin_ids = take_rows(joint_bin_cache[feature], row_indices).astype(np.intp)
            for joint, weight in zip(joint_histograms, weights):
                np.add.at(joint[pair_idx], bin_ids, 1 if weight is None else weight)
        for hist, joint in zip(histograms, joint_histograms):
            hist, joint = hist[block[0] : block[-1] + 2], joint.reshape(-1, n_bins, n_bins)
            hist[::2], hist[1::2] = joint.sum(axis=2), joint.sum(axis=1)
    return [hist[:n_features] for hist in histograms]


def build_moment_histograms(
    columns: np.ndarray,
    row_indices: np.ndarray,
    moments: np.ndarray,
    n_bins: int,
    with_counts: bool,
    joint_bin_cache: dict[int, np.ndarray],
) -> np.ndarray:
    """Build histograms of both parts of complex ``moments``, plus row counts if ``with_counts``.

    Both parts must be multiples of ``QUANTISATION_STEP``, and the imaginary part non-negative. When
    a double has spare precision below that step, counts are packed into its low-order bits to avoid
    a separate pass.
    """
    histograms = np.zeros((2 + with_counts, len(columns), n_bins))
    n_batches = len(row_indices) // max(_ROWS_PER_BATCH, 16 * n_bins**2) + 1
    for i in range(n_batches):
        batch = slice(i * len(row_indices) // n_batches, (i + 1) * len(row_indices) // n_batches)
        batch_rows, weight = row_indices[batch], moments[batch]
        count_unit = QUANTISATION_STEP / 2 ** len(batch_rows).bit_length()
        if with_counts and weight.imag.sum() + QUANTISATION_STEP < count_unit * 2**53:
            (sums,) = build_exact_histograms(columns, batch_rows, [weight + count_unit * 1j], n_bins, joint_bin_cache)
            imag_sums = np.floor(sums.imag / QUANTISATION_STEP) * QUANTISATION_STEP
            histograms += sums.real, imag_sums, (sums.imag - imag_sums) / count_unit
        else:
            weights = [weight] + [None] * with_counts
            sums, *counts = build_exact_histograms(columns, batch_rows, weights, n_bins, joint_bin_cache)
            histograms += sums.real, sums.imag, *counts
    return histograms


def _zeros(weights: Weights, *shape: int) -> list[np.ndarray]:
    return [np.zeros(shape, np.intp if weight is None else weight.dtype) for weight in weights]
