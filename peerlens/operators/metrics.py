"""Exact ranking metrics for imbalanced binary classification.

Rows with a null score or label are ignored, and models with no rows are omitted from the output.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    stack,
)

from peerlens.functions.arithmetic import double_array
from peerlens.operators.ordering import (
    top_rows,
    top_rows_per_group,
    with_ranges,
    with_running_totals,
)
from peerlens.runtime import checkpoint
from peerlens.schema import ENSEMBLE_NAMES, KEY, LABEL, MEMBER_SCORES, SCORE, WEIGHTED

REPORT_KS = (50, 100, 200, 500)
CURVE_KS = (50, 100, 200, 500, 1000)
RECALL_TARGETS = (10, 25, 50, 75, 90)
MAX_POSITIVE_SCORES = 1_000_000
_CELLS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ScoredModels:
    """Tables of ids, labels and scores, each with a mapping from model name to score column."""

    tables: Sequence[tuple[DataFrame, Mapping[str, str]]]

    @classmethod
    def of_approaches(cls, scored_dfs: Mapping[str, DataFrame]) -> "ScoredModels":
        """Build from each approach's scored table, listing members before their ensemble."""
        tables = []
        for approach, df in scored_dfs.items():
            members = MEMBER_SCORES if approach == WEIGHTED else {}
            tables.append((df, {**members, ENSEMBLE_NAMES[approach]: SCORE}))
        return cls(tables)

    def each(self) -> dict[str, DataFrame]:
        """Return a DataFrame of id, ``score`` and label for each model."""
        return {
            model: df.selectExpr(KEY, f"`{column}` AS score", LABEL)
            for df, columns in self.tables
            for model, column in columns.items()
        }

    def stacked(self) -> DataFrame:
        """Unpivot all models into ``model``, ``score`` and label, scanning each table once."""
        unpivoted_dfs = []
        for df, columns in self.tables:
            pairs = (
                item
                for model, column in columns.items()
                for item in (lit(model), column)
            )
            scores = stack(lit(len(columns)), *pairs).alias("model", "score")
            unpivoted_dfs.append(df.select(scores, LABEL))
        return reduce(DataFrame.union, unpivoted_dfs)


def union_with_key(
    tables: Mapping[str | int, DataFrame], key_col: str = "model"
) -> DataFrame:
    """Union the tables by name, adding each table's key as the first column."""
    # With one table, a literal key would be constant-folded out of join and window keys.
    dfs = (
        df.select(explode(lit([key])).alias(key_col), "*") for key, df in tables.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def labeled(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(f"score IS NOT NULL AND {LABEL} IS NOT NULL")


def compute_auc_metrics(scored_df: DataFrame, group_col: str = "model") -> DataFrame:
    """Compute ``n``, ``n_pos``, ``baseline``, ``auroc`` and ``auprc`` per non-null group.

    ``auroc`` counts a tied pair as one half. ``auprc`` is step-wise average precision, which
    differs from MLlib's interpolated area. Each is null if a class it requires is absent.

    Both depend only on the ranks of the positives. When these have few distinct scores, the other
    rows are binned by those scores and counted before the shuffle, which avoids sorting them.
    Above ``MAX_POSITIVE_SCORES``, this falls back to sorting all distinct scores range by range.
    """
    scored_df = labeled(scored_df)
    splits_df = checkpoint(
        scored_df.filter(f"{LABEL} = 1").select(group_col, "score").distinct()
    )
    if splits_df.count() > MAX_POSITIVE_SCORES:
        return _aggregate_aucs(_distinct_levels(scored_df, group_col), group_col)
    return _aggregate_aucs(
        _cumulative_range_counts(
            _count_labels_by_range(scored_df, group_col, splits_df.toArrow()), group_col
        ),
        group_col,
    )


def approx_auroc(models: ScoredModels, error: float = 0.005) -> DataFrame:
    """Approximate AUROC to within ``error``, using a bin count independent of the data size.

    Bins are quantiles of the positives' scores. Only pairs in the same bin can be miscounted,
    each by one half.
    """
    num_bins = math.ceil(1 / error)
    probabilities = double_array(i / num_bins for i in range(num_bins + 1))
    scored_df = labeled(models.stacked())
    quantiles_df = (
        scored_df.filter(f"{LABEL} = 1")
        .groupBy("model")
        .agg(percentile_approx("score", probabilities, 4 * num_bins))
    )
    splits = [split for _, quantiles in quantiles_df.collect() for split in quantiles]
    counts_df = _count_labels(
        with_ranges(scored_df, {"score": splits}), "model", "score_range"
    )
    return _aggregate_aucs(_cumulative_range_counts(counts_df, "model"), "model").drop(
        "baseline", "auprc"
    )


def pr_curve(models: ScoredModels) -> DataFrame:
    """Compute precision and recall at every distinct score, plus the end point at recall 0.

    ``new_hits`` counts the positives at exactly that score, which determines the recall increment.
    """
    counts_df = _distinct_levels(labeled(models.stacked()), "model")
    point = """struct(
        level_running AS point_no, score AS threshold, n_running AS n_flagged,
        n_pos_running AS n_hits, n_pos_running / n_running AS curve_precision,
        try_divide(n_pos_running, n_pos_total) AS curve_recall, n_pos AS new_hits)"""
    end_point = """struct(
        0L AS point_no, double(NULL) AS threshold, 0L AS n_flagged,
        0L AS n_hits, 1D AS curve_precision, 0D AS curve_recall, 0L AS new_hits)"""
    return counts_df.selectExpr(
        "model",
        f"inline(if(level_running = 1, array({end_point}, {point}), array({point})))",
        "n_pos_total / n_total AS baseline",
    )


def curve_summary(
    curve_df: DataFrame, at_k_df: DataFrame, ks: Sequence[int] = CURVE_KS
) -> DataFrame:
    """Summarize each model's precision-recall curve and precision at k in one row."""
    totals_df = curve_df.groupBy("model").agg(
        expr("max(n_flagged) AS n"),
        expr("max(n_hits) AS n_pos"),
        expr("max(baseline) AS baseline"),
        expr("try_divide(sum(new_hits * curve_precision), max(n_hits)) AS auprc"),
        expr("count(*) AS curve_points"),
    )
    precisions = (
        expr(f"max(precision_at_k) FILTER (WHERE k = {k}) AS p_at_{k}") for k in ks
    )
    return totals_df.join(at_k_df.groupBy("model").agg(*precisions), "model")


def precision_recall_at_k(
    models: ScoredModels, ks: Sequence[int] = CURVE_KS
) -> DataFrame:
    """Compute precision and recall at k per model. Precision divides by k even with fewer rows."""
    totals_df = (
        labeled(models.stacked()).groupBy("model").agg(F.sum(LABEL).alias("n_pos"))
    )
    pairs = ", ".join(f"{k}, hits_{k}" for k in ks)
    return (
        totals_df.join(_count_hits_at_k(models, ks), "model")
        .selectExpr("model", "n_pos", f"stack({len(ks)}, {pairs}) AS (k, n_hits)")
        .selectExpr(
            "model",
            "k",
            "n_hits",
            "n_hits / k AS precision_at_k",
            "n_hits / greatest(n_pos, 1) AS recall_at_k",
        )
    )


def exact_metrics(models: ScoredModels, ks: Sequence[int] = REPORT_KS) -> DataFrame:
    """Return the unrounded run report metrics, one row per model."""
    at_k_exprs = []
    for k in ks:
        at_k_exprs += (
            f"hits_{k} / {k} AS p_at_{k}",
            f"hits_{k} / greatest(n_pos, 1) AS r_at_{k}",
        )
    metrics_df = compute_auc_metrics(models.stacked()).join(
        _count_hits_at_k(models, ks), "model"
    )
    return metrics_df.selectExpr("model", "auroc", "auprc", "n_pos", "n", *at_k_exprs)


def rounded_metrics(models: ScoredModels, ks: Sequence[int] = REPORT_KS) -> DataFrame:
    """Return ``exact_metrics`` rounded for reporting."""
    decimals = {"auroc": 6, "auprc": 6} | {
        f"{prefix}_at_{k}": 4 for k in ks for prefix in "pr"
    }
    return exact_metrics(models, ks).withColumns(
        {c: bround(c, n) for c, n in decimals.items()}
    )


def workload_for_recall(
    models: ScoredModels, targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the fewest rows each model must flag to reach each target recall percentage."""
    recall_steps_df = pr_curve(models).filter("new_hits > 0")
    return (
        recall_steps_df.withColumn("target_pct", explode(lit(list(targets))))
        .filter("curve_recall >= target_pct / 100")
        .groupBy("model", "target_pct")
        .agg(
            expr("max(threshold) AS threshold"),
            expr("min(n_flagged) AS n_flagged"),
            expr("min(n_hits) AS n_hits"),
            expr("min(n_hits) / min(n_flagged) / max(baseline) AS lift"),
        )
    )


def join_future_labels(scored_df: DataFrame, future_df: DataFrame) -> DataFrame:
    """Inner join the providers labeled negative at scoring time to their future labels.

    These labels cannot have leaked into training, so they measure out-of-time performance.
    """
    return (
        scored_df.filter(f"{LABEL} = 0")
        .drop(LABEL)
        .join(future_df.select(KEY, LABEL), KEY)
    )


def top_scores(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by non-null score, then ascending id, ranked in ``place``."""
    return top_rows(scored_df.filter("score IS NOT NULL"), "score", KEY, k, "place")


def _count_hits_at_k(models: ScoredModels, ks: Sequence[int]) -> DataFrame:
    """Count the positives in each model's top k rows as ``hits_<k>``, scanning each table once."""
    schema = f"{KEY} long, score double, {LABEL} int, model string"
    candidate_dfs = (
        df.selectExpr(
            f"bigint({KEY}) AS {KEY}",
            f"int({LABEL}) AS {LABEL}",
            *(
                f"double(`{column}`) + 0D AS `{model}`"
                for model, column in columns.items()
            ),
        ).mapInArrow(partial(_top_k_in_partition, max(ks)), schema)
        for df, columns in models.tables
    )
    candidates_df = reduce(DataFrame.union, candidate_dfs)
    top_k_df = top_rows_per_group(
        candidates_df, "model", "score", KEY, max(ks), "place"
    )
    hit_counts = (
        expr(f"count_if({LABEL} = 1 AND place <= {k}) AS hits_{k}") for k in ks
    )
    return top_k_df.groupBy("model").agg(*hit_counts)


def _top_k_in_partition(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``k`` labeled rows for each score column after id and label."""
    top_k: dict[str, pa.Table] = {}
    sort_keys = [("score", "descending"), (KEY, "ascending")]
    for batch in batches:
        for model in batch.column_names[2:]:
            rows = pa.table(
                {KEY: batch[KEY], "score": batch[model], LABEL: batch[LABEL]}
            )
            rows = pa.concat_tables(
                [rows.drop_null(), top_k.get(model, rows[:0])]
            ).combine_chunks()
            top_k[model] = (
                rows.take(pc.select_k_unstable(rows, k, sort_keys))
                if len(rows) > k
                else rows
            )
    for model, rows in top_k.items():
        yield from rows.append_column("model", pa.repeat(model, len(rows))).to_batches()


def _count_labels(scored_df: DataFrame, group_col: str, level: str) -> DataFrame:
    return scored_df.groupBy(group_col, level).agg(
        count("*").alias("n"), F.sum(LABEL).alias("n_pos")
    )


def _distinct_levels(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Return counts per distinct score, with running totals in descending score order."""
    counts_df = checkpoint(_count_labels(scored_df, group_col, "score")).withColumn(
        "level", lit(1)
    )
    return with_running_totals(counts_df, [group_col], "score", ["n", "n_pos", "level"])


def _count_labels_by_range(
    scored_df: DataFrame, group_col: str, splits: pa.Table
) -> DataFrame:
    """Count rows and positives at and between each group's split points, by ``score_range``.

    Each task holds only one batch of rows and two counters per range, regardless of partition size.
    """
    known_groups = pc.unique(splits[group_col])

    def get_group_ids(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return pc.index_in(rows[group_col], known_groups).fill_null(-1).to_numpy()

    def encode_keys(
        group_ids: np.ndarray, scores: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        """Encode (group id, score) pairs as complex sort keys.

        Complex numbers sort by their real part first, so one binary search covers all groups.
        """
        keys = np.empty(len(group_ids), complex)
        keys.real, keys.imag = group_ids, scores
        # Spark ranks NaN highest within its group, whereas NumPy would sort it after all groups.
        keys.imag[np.isnan(keys.imag)] = np.inf
        return keys

    bin_edges = np.append(
        np.sort(encode_keys(get_group_ids(splits), splits["score"])), np.inf
    )
    output_cols = [group_col, "score_range", "n", "n_pos"]

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A group's last range has the same index as the next group's first, so offset by group id.
        n, n_pos, bin_group_ids = np.zeros(
            (3, 2 * len(bin_edges) + len(known_groups)), np.int64
        )
        for batch in batches:
            group_ids = get_group_ids(batch)
            if (no_splits := group_ids < 0).any():
                groups, counts = pc.value_counts(
                    batch[group_col].filter(no_splits)
                ).flatten()
                zeros = np.zeros(len(groups), np.int64)
                yield pa.record_batch([groups, zeros, counts, zeros], output_cols)
                batch = batch.filter(~no_splits)
                group_ids = group_ids[~no_splits]
            search_keys = encode_keys(group_ids, batch["score"])
            edge_indices = bin_edges.searchsorted(search_keys)
            bin_ids = (
                2 * edge_indices + (bin_edges[edge_indices] == search_keys) + group_ids
            )
            bin_group_ids[bin_ids] = group_ids
            np.add.at(n, bin_ids, 1)
            np.add.at(n_pos, bin_ids, np.asarray(batch[LABEL], np.int64))
        for start in range(0, len(n), _CELLS_PER_BATCH):
            if len(
                bin_ids := start + np.flatnonzero(n[start : start + _CELLS_PER_BATCH])
            ):
                range_keys = (
                    known_groups.take(bin_group_ids[bin_ids]),
                    bin_ids - bin_group_ids[bin_ids],
                )
                yield pa.record_batch(
                    [*range_keys, n[bin_ids], n_pos[bin_ids]], output_cols
                )

    schema = f"`{group_col}` {dict(scored_df.dtypes)[group_col]}, score_range long, n long, n_pos long"
    return (
        scored_df.select(group_col, "score", LABEL)
        .mapInArrow(count_in_partition, schema)
        .groupBy(group_col, "score_range")
        .agg(F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos"))
    )


def _cumulative_range_counts(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Add running and group totals by ``score_range``. The number of ranges bounds window size."""
    desc_window = Window.partitionBy(group_col).orderBy(desc("score_range"))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.select(
        "*",
        *(
            F.sum(column).over(running_window).alias(f"{column}_running")
            for column in ("n", "n_pos")
        ),
        *(
            F.sum(column).over(total_window).alias(f"{column}_total")
            for column in ("n", "n_pos")
        ),
    )


def _aggregate_aucs(counts_df: DataFrame, group_col: str) -> DataFrame:
    lower_negatives = "(n_total - n_pos_total) - (n_running - n_pos_running)"
    return (
        counts_df.groupBy(group_col)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n_pos) AS n_pos"),
            expr(f"sum(n_pos * ({lower_negatives} + (n - n_pos) / 2)) AS pairs_won"),
            expr("sum(n_pos * (n_pos_running / n_running)) AS precision_sum"),
        )
        .selectExpr(
            f"`{group_col}`",
            "n",
            "n_pos",
            "n_pos / n AS baseline",
            "try_divide(pairs_won, double(n_pos) * (n - n_pos)) AS auroc",
            "try_divide(precision_sum, n_pos) AS auprc",
        )
    )
