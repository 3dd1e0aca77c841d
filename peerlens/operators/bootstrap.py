"""Bootstrap confidence intervals for AUROC and average precision.

Both metrics depend only on the per-label row counts at and between the positive-class scores. Rows
are hash-partitioned into blocks by id; each block draws its part of every resample and emits only
those counts. Both metrics are also sums over the positives, so a large positive class is processed
in multiple passes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, pmod, posexplode, xxhash64

from peerlens.runtime import checkpoint, create_small_df
from peerlens.schema import KEY, LABEL, SEED

N_RESAMPLES = 1000
BLOCK_ROWS = 2**15
# Approximate number of positive-class scores per model collected and sent to tasks in each pass.
POSITIVES_PER_PASS = 1_000_000
DIFFERENCE = "Difference"
_COUNTS_PER_BATCH = 2**22
_INTERVALS_SCHEMA = """model string, metric string, n long, n_pos long,
    estimate double, ci_low double, ci_high double"""


def bootstrap_confidence_intervals(
    df: DataFrame,
    models: Mapping[str, str],
    model_pair: tuple[str, str],
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact ``estimate`` and 95% percentile interval for each model and metric.

    ``models`` maps names to score columns, and ``Difference`` is the first of ``model_pair`` minus
    the second. All models use the same resamples, each the size of the input. Rows with nulls and
    single-class resamples are excluded. The result is empty unless both classes are present.
    """
    spark = df.sparkSession
    columns = list(models.values())
    df = checkpoint(df.select(KEY, LABEL, *columns).dropna())
    n, n_pos = df.selectExpr("count(*)", f"count_if({LABEL} = 1)").first()
    if not 0 < n_pos < n:
        return create_small_df(spark, [], _INTERVALS_SCHEMA)
    passes = _positive_scores(df, columns, math.ceil(n_pos / POSITIVES_PER_PASS))
    contributions = (
        _resampled_aucs(df, n, columns, edges, n_resamples, seed) for edges in passes
    )
    aucs = dict(zip(models, sum(contributions)))
    aucs[DIFFERENCE] = aucs[model_pair[0]] - aucs[model_pair[1]]
    intervals = []
    for model, (estimates, *resampled) in aucs.items():
        valid_aucs = [pair for pair in resampled if np.isfinite(pair).all()] or [
            estimates
        ]
        bounds = np.percentile(valid_aucs, [2.5, 97.5], axis=0, method="inverted_cdf")
        for metric, *stats in zip(("auroc", "auprc"), estimates, *bounds):
            intervals.append((model, metric, n, n_pos, *stats))
    return create_small_df(spark, intervals, _INTERVALS_SCHEMA)


def _positive_scores(
    df: DataFrame, columns: Sequence[str], n_passes: int
) -> Iterator[list[np.ndarray]]:
    """Yield each column's sorted, distinct positive-class scores, hash-partitioned into passes."""
    scores = posexplode(array(*(col(name).cast("double") + 0.0 for name in columns)))
    positives = df.filter(f"{LABEL} = 1").select(scores.alias("model", "score"))
    for pass_idx in range(n_passes):
        pass_scores = positives.filter(
            pmod(xxhash64("score"), n_passes) == pass_idx
        ).distinct()
        model_ids, values = (
            column.to_numpy() for column in pass_scores.toArrow().columns
        )
        yield [np.sort(values[model_ids == model]) for model in range(len(columns))]


def _resampled_aucs(
    df: DataFrame,
    n: int,
    columns: Sequence[str],
    bin_edges: Sequence[np.ndarray],
    n_resamples: int,
    seed: int,
) -> np.ndarray:
    """Return both metrics' contributions from the positives at ``bin_edges``, by model and sample.

    Sample 0 is the original data. The resamples do not depend on the bin edges.
    """
    n_bins = 4 * (max(map(len, bin_edges)) + 1)
    n_blocks = n // BLOCK_ROWS + 1
    batch_size = min(max(_COUNTS_PER_BATCH // n_bins, 1), 64)
    blocks = df.withColumn("block", pmod(xxhash64(KEY), n_blocks)).groupBy("block")
    sizes = np.bincount(*blocks.count().toArrow().columns, minlength=n_blocks).astype(
        np.int64
    )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches).sort_by(KEY)
        block_id = block["block"][0].as_py()
        labels = block[LABEL].to_numpy()
        draws = _count_block_draws(sizes, block_id, n_resamples + 1, seed)
        rng = np.random.default_rng([seed, 0, block_id])
        bins_by_model = [
            np.unique(
                2 * _bucketize_scores(block[name].to_numpy(), edges) + labels,
                return_inverse=True,
            )
            for name, edges in zip(columns, bin_edges)
        ]
        for start in range(0, len(draws), batch_size):
            samples = [
                rng.integers(len(block), size=draws[i]) if i else np.arange(len(block))
                for i in range(start, min(start + batch_size, len(draws)))
            ]
            for model, (bins, inverse) in enumerate(bins_by_model):
                counts = [
                    np.bincount(inverse[sample], minlength=len(bins))
                    for sample in samples
                ]
                yield pa.record_batch(
                    {"model": [model], "first": [start], "cells": [bins.tobytes()]}
                    | {"counts": [np.array(counts, np.int32).tobytes()]}
                )

    def compute_aucs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((batch_size, n_bins))
        for row in (row for batch in batches for row in batch.to_pylist()):
            bins = np.frombuffer(row["cells"], np.int64)
            counts = np.frombuffer(row["counts"], np.int32).reshape(-1, len(bins))
            totals[: len(counts), bins] += counts
        aucs = _auc_contributions(
            totals[: len(counts), 0::2], totals[: len(counts), 1::2]
        )
        key = {"model": [row["model"]], "first": [row["first"]]}
        yield pa.record_batch(key | {"areas": [aucs.tobytes()]})

    aucs_df = (
        blocks.applyInArrow(
            build_histograms, "model long, first long, cells binary, counts binary"
        )
        .groupBy("model", "first")
        .applyInArrow(compute_aucs, "model long, first long, areas binary")
    )
    flat_aucs = np.frombuffer(b"".join(row.areas for row in sorted(aucs_df.collect())))
    return flat_aucs.reshape(len(columns), n_resamples + 1, 2)


def _count_block_draws(
    sizes: np.ndarray, block_id: int, n_samples: int, seed: int
) -> np.ndarray:
    """Return the number of rows each sample draws from the given block.

    Draws are allocated by recursively bisecting the blocks with binomial splits. Each split has its
    own deterministic seed, so all blocks compute the same allocation without coordination.
    """
    draws = np.full(n_samples, sizes.sum())
    low = 0
    high = len(sizes)
    while high - low > 1:
        mid = (low + high) // 2
        p_left = sizes[low:mid].sum() / sizes[low:high].sum()
        n_left = np.random.default_rng([seed, high, low]).binomial(draws, p_left)
        draws, low, high = (
            (n_left, low, mid) if block_id < mid else (draws - n_left, mid, high)
        )
    return draws


def _bucketize_scores(scores: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map scores to ascending bin indices: odd for scores equal to an edge, even otherwise."""
    return edges.searchsorted(scores) + edges.searchsorted(scores, "right")


def _auc_contributions(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Sum the odd bins' AUROC and AUPRC terms from counts by sample and bin; NaN if undefined."""
    edge_positives = positives * (np.arange(positives.shape[1]) % 2)
    concordant_pairs = (
        edge_positives * (negatives.cumsum(axis=1) - negatives / 2)
    ).sum(axis=1)
    tp, fp = (counts[:, ::-1].cumsum(axis=1) for counts in (positives, negatives))
    precision_sum = (edge_positives[:, ::-1] * tp / np.maximum(tp + fp, 1)).sum(axis=1)
    with np.errstate(invalid="ignore"):
        return np.column_stack(
            [concordant_pairs / (tp[:, -1] * fp[:, -1]), precision_sum / tp[:, -1]]
        )
