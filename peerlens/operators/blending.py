"""Rank-based model blending, for combining scores that are calibrated differently."""

from collections.abc import Mapping, Sequence
from itertools import batched, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, posexplode

from peerlens.operators.metrics import MAX_POSITIVE_SCORES, compute_auc_metrics
from peerlens.operators.ordering import compute_percentile_ranks
from peerlens.operators.sketches import with_approx_percentile_ranks
from peerlens.runtime import checkpoint, create_small_df
from peerlens.schema import BLEND_WEIGHTS, KEY, LABEL, SCORE

WEIGHT_STEP = 0.05
MIN_GAIN = 1e-9


def percentile_rank_names(scores: Sequence[str]) -> dict[str, str]:
    """Map each percentile rank column to its score column, e.g. ``lr_share`` to ``lr_score``."""
    return {f"{score.removesuffix('_score')}_share": score for score in scores}


def with_percentile_ranks(
    rows: DataFrame, scores: Sequence[str] = tuple(BLEND_WEIGHTS)
) -> DataFrame:
    """Add each score's percentile rank: its average rank divided by its column's score count."""
    return compute_percentile_ranks(
        rows, KEY, percentile_rank_names(scores), carry=rows.drop(KEY).columns
    )


def rank_blend(
    rows: DataFrame, weights: Mapping[str, float] = BLEND_WEIGHTS
) -> DataFrame:
    """Add ``fraud_score``, the weighted sum of the scores' percentile ranks, after the key column.

    It is null if any score is null. It is not a probability and depends on which rows are ranked.
    """
    other_cols = [name for name in rows.columns if name not in (KEY, SCORE)]
    return with_percentile_ranks(rows, list(weights)).select(
        KEY, weighted_sum(weights), *other_cols
    )


def approx_rank_blend(
    rows: DataFrame, weights: Mapping[str, float] = BLEND_WEIGHTS, error: float = 0.002
) -> DataFrame:
    """Blend approximate percentile ranks, each within ``error``, without shuffling the rows."""
    other_cols = [name for name in rows.columns if name not in (KEY, SCORE)]
    ranked = with_approx_percentile_ranks(
        rows, percentile_rank_names(list(weights)), error
    )
    return ranked.select(KEY, weighted_sum(weights), *other_cols)


def tune_blend_weights(
    rows: DataFrame, start: Mapping[str, float] = BLEND_WEIGHTS, max_moves: int = 10
) -> DataFrame:
    """Hill-climb from ``start``, moving one weight unit at a time to improve average precision.

    Returns the initial weights and those after each move. Scores are ranked once, over rows with no
    nulls. Each round's candidates are evaluated in batches sized to keep their positive-class scores
    within ``MAX_POSITIVE_SCORES``, which avoids sorting the blended scores.
    """
    scores = list(start)
    ranks = _doubled_ranks(rows.select(KEY, LABEL, *scores).dropna(), scores)
    n_positives = ranks.filter(f"{LABEL} = 1").count()
    batch_size = max(1, MAX_POSITIVE_SCORES // max(n_positives, 1))
    auprcs: dict[tuple[int, ...], float | None] = {}
    history = [tuple(round(weight / WEIGHT_STEP) for weight in start.values())]
    while True:
        current = history[-1]
        neighbors = _candidate_moves(current) if len(history) <= max_moves else []
        unevaluated = [units for units in [current, *neighbors] if units not in auprcs]
        for candidates in batched(unevaluated, batch_size):
            auprcs |= _average_precisions(ranks, candidates)
        if auprcs[current] is None or not neighbors:
            break
        max_auprc = max(auprcs[units] for units in neighbors)
        best = next(
            units for units in neighbors if max_auprc - auprcs[units] <= MIN_GAIN
        )
        if auprcs[best] - auprcs[current] <= MIN_GAIN:
            break
        history.append(best)
    units_schema = ", ".join(f"{_short_name(score)}_units int" for score in scores)
    return create_small_df(
        rows.sparkSession,
        [
            (i, *units, auprcs[units])
            for i, units in enumerate(history)
            if auprcs[units] is not None
        ],
        f"round_no int, {units_schema}, auprc double",
    )


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Compute ``fraud_score`` from the columns named by :func:`percentile_rank_names`."""
    rank_cols = percentile_rank_names(list(weights))
    terms = (
        f"{float(weights[score])!r}D * `{name}`" for name, score in rank_cols.items()
    )
    return expr(f"{' + '.join(terms)} AS {SCORE}")


def _short_name(score: str) -> str:
    return score.removeprefix("gbt_").removesuffix("_score")


def _doubled_ranks(rows: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Return doubled average ranks. These are integers, so their sums preserve ties exactly."""
    rank_cols = list(percentile_rank_names(scores))
    ranked = checkpoint(with_percentile_ranks(rows, scores).select(LABEL, *rank_cols))
    scale = 2 * ranked.count()
    rank_exprs = (
        f"bigint(rint(`{name}` * {scale})) AS r{i}" for i, name in enumerate(rank_cols)
    )
    return ranked.selectExpr(LABEL, *rank_exprs)


def _candidate_moves(units: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Return all weight vectors reachable by moving one unit, ordered by source, then target."""
    return [
        tuple(weight - (i == source) + (i == target) for i, weight in enumerate(units))
        for source, target in permutations(range(len(units)), 2)
        if units[source]
    ]


def _average_precisions(
    ranks: DataFrame, candidates: Sequence[tuple[int, ...]]
) -> dict[tuple[int, ...], float | None]:
    blends = (
        " + ".join(f"{w} * r{i}" for i, w in enumerate(units)) for units in candidates
    )
    scores = array(*(expr(f"double({blend})") for blend in blends))
    scored = ranks.select(LABEL, posexplode(scores).alias("candidate", "score"))
    auprcs = dict(
        compute_auc_metrics(scored, "candidate").select("candidate", "auprc").collect()
    )
    return {units: auprcs.get(i) for i, units in enumerate(candidates)}
