"""Peer group statistics that compare each provider with others in the same specialty.

Group sizes are computed first. A group of at most ``MAX_ROWS_PER_TASK`` rows is shuffled to a single
task, which computes its medians and ranks from one Arrow batch. Larger groups stay distributed and
use histogram passes for medians and range-partitioned sorts for ranks. Both paths are exact and
return identical doubles. Measures must be non-null, which the cleaning stage guarantees.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from peerlens.operators.lookup import LookupTable
from peerlens.operators.measures import MEASURES
from peerlens.operators.ordering import compute_percentile_ranks
from peerlens.operators.quantiles import exact_quantiles
from peerlens.runtime import checkpoint, run_concurrently, get_shuffle_partitions
from peerlens.schema import KEY, PEER_GROUP

MAX_ROWS_PER_TASK = 200_000
TARGET_ROWS_PER_TASK = 40_000

# Maps each percentile feature to its source measure.
PERCENTILES = {
    "pct_total_payment": "total_payment",
    "pct_charge_to_allowed": "charge_to_allowed_ratio",
    "pct_services_per_bene": "services_per_beneficiary",
    "pct_hcpcs_diversity": "hcpcs_diversity_ratio",
    "pct_payment_gap": "payment_charge_gap",
    "pct_payment_per_risk": "payment_per_risk",
}
Z_SCORES = tuple(f"z_{measure}" for measure in MEASURES)
OUTLIER_SUMMARY = ("n_extreme_z2", "n_extreme_z3", "max_abs_z", "sum_abs_z")


def has_peer_group(group_col: str) -> Column:
    """Return a predicate that is true when the group name is neither null nor empty."""
    return expr(f"coalesce(`{group_col}`, '') != ''")


def compute_peer_baseline(
    rows: DataFrame, measures: Sequence[str] = MEASURES, group_col: str = PEER_GROUP
) -> DataFrame:
    """Compute the count, exact median and median absolute deviation (MAD) per group and measure."""

    def summarize_group(peers: pa.Table) -> pa.Table:
        medians, mads = zip(
            *(_median_and_mad(peers[name].to_numpy()) for name in measures)
        )
        columns = [peers[group_col][:1], [len(peers)], [list(medians)], [list(mads)]]
        return pa.table(columns, names=[group_col, "n_providers", "medians", "mads"])

    small_groups, large_groups_df = _split_by_size(
        rows.select(group_col, *measures), group_col
    )
    packed_df = small_groups.applyInArrow(
        summarize_group,
        f"`{group_col}` string, n_providers long, medians array<double>, mads array<double>",
    )
    if large_groups_df is not None:
        packed_df = packed_df.unionByName(
            _large_group_baseline(large_groups_df, measures, group_col)
        )
    return unpack_baseline(packed_df, measures, group_col)


def with_peer_scores(
    rows: DataFrame,
    measures: Sequence[str] = (),
    percentiles: Mapping[str, str] | None = None,
    group_col: str = PEER_GROUP,
    key: str = KEY,
) -> DataFrame:
    """Add ``z_<measure>`` for each of ``measures`` and a percentile rank for each of ``percentiles``.

    The z-score is (value - median) / MAD within the group, or 0 if the MAD is 0. The percentile is
    the average rank divided by the group size. Rows with no group get z-scores 0 and null percentiles.
    """
    percentiles = dict(percentiles or {})
    z_cols = [f"z_{measure}" for measure in measures]
    score_cols = [*z_cols, *percentiles]

    def score_group(peers: pa.Table) -> pa.Table:
        z_scores = [_z_scores(peers[name].to_numpy()) for name in measures]
        pct_ranks = [
            _percentile_ranks(peers[name].to_numpy()) for name in percentiles.values()
        ]
        return pa.table(
            [*peers.columns, *z_scores, *pct_ranks],
            names=peers.column_names + score_cols,
        )

    small_groups, large_groups_df = _split_by_size(rows, group_col)
    schema = StructType(
        [*rows.schema, *(StructField(name, DoubleType()) for name in score_cols)]
    )
    defaults = dict.fromkeys(z_cols, lit(0.0)) | dict.fromkeys(
        percentiles, expr("double(NULL)")
    )
    scored_dfs = [
        small_groups.applyInArrow(score_group, schema.toNullable()),
        rows.filter(~has_peer_group(group_col)).withColumns(defaults),
    ]
    if large_groups_df is not None:
        scored_dfs.append(
            _score_large_groups(large_groups_df, measures, percentiles, group_col, key)
        )
    return reduce(DataFrame.unionByName, scored_dfs)


def with_baseline_zscores(
    rows: DataFrame,
    baseline_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    group_col: str = PEER_GROUP,
) -> DataFrame:
    """Add ``has_baseline`` and z-scores against a baseline. Groups missing from it get z-scores 0."""
    joined_df = _baseline_lookup(baseline_df, measures, group_col).attach_to(rows)
    return _with_zscores(
        joined_df.withColumn("has_baseline", isnotnull("medians")), measures
    )


def with_outlier_summary(
    rows: DataFrame, z_cols: Sequence[str] = Z_SCORES
) -> DataFrame:
    """Add the counts of absolute z-scores above 2 and 3, and the max and sum of absolute z-scores."""
    abs_z_exprs = [f"abs(`{name}`)" for name in z_cols]
    return rows.selectExpr(
        "*",
        f"{' + '.join(f'int({abs_z} > 2)' for abs_z in abs_z_exprs)} AS n_extreme_z2",
        f"{' + '.join(f'int({abs_z} > 3)' for abs_z in abs_z_exprs)} AS n_extreme_z3",
        f"greatest(0D, {', '.join(abs_z_exprs)}) AS max_abs_z",
        f"{' + '.join(abs_z_exprs)} AS sum_abs_z",
    )


def outlier_reasons(
    rows: DataFrame,
    baseline_df: DataFrame,
    limit: float | None = 3.0,
    measures: Sequence[str] = MEASURES,
    group_col: str = PEER_GROUP,
    key: str = KEY,
) -> DataFrame:
    """Rank each provider's measures by absolute z-score, keeping only those above ``limit`` if set."""
    outlier_condition = (
        "true" if limit is None else f"reason.strength < -{float(limit)}D"
    )
    sorted_reasons = expr(f"""sort_array(filter(
            transform(z, (x, i) -> struct(-abs(x) AS strength, names[i] AS measure, i)),
            reason -> {outlier_condition}))""")
    return (
        _baseline_lookup(baseline_df, measures, group_col)
        .attach_to(rows)
        .select(
            key,
            group_col,
            "medians",
            "mads",
            lit(list(measures)).alias("names"),
            array(*measures).alias("measured"),
            array(*(expr(_z_sql(name, i)) for i, name in enumerate(measures))).alias(
                "z"
            ),
        )
        .select("*", posexplode(sorted_reasons).alias("place", "reason"))
        .selectExpr(
            f"`{key}`",
            f"`{group_col}`",
            "reason.measure",
            "measured[reason.i] AS measure_value",
            "medians[reason.i] AS peer_median",
            "mads[reason.i] AS peer_mad",
            "z[reason.i] AS z",
            "place + 1 AS reason_rank",
        )
    )


def baseline_drift(
    prior_df: DataFrame, current_df: DataFrame, group_col: str = PEER_GROUP
) -> DataFrame:
    """Compute the change in each group's medians between two baselines, in units of the prior MAD.

    ``drift`` is null if the prior MAD is 0 or the group is in only one of the baselines.
    """
    renamed_df = prior_df.withColumnsRenamed(
        {
            "n_providers": "prior_providers",
            "peer_median": "prior_median",
            "peer_mad": "prior_mad",
        }
    )
    joined_df = renamed_df.join(
        current_df.drop("peer_mad"), [group_col, "measure"], "full"
    )
    return joined_df.selectExpr(
        "*", "try_divide(peer_median - prior_median, prior_mad) AS drift"
    )


def unpack_baseline(
    packed_df: DataFrame, measures: Sequence[str], group_col: str
) -> DataFrame:
    """Explode each group's ``medians`` and ``mads`` arrays into one row per measure."""
    return packed_df.select(
        "*", posexplode(lit(list(measures))).alias("i", "measure")
    ).selectExpr(
        f"`{group_col}`",
        "measure",
        "n_providers",
        "medians[i] AS peer_median",
        "mads[i] AS peer_mad",
    )


def _baseline_lookup(
    baseline_df: DataFrame, measures: Sequence[str], group_col: str
) -> LookupTable:
    def to_array_sql(column: str) -> str:
        return f"transform(names, name -> by_measure[name].{column})"

    entry = struct("measure", struct("peer_median", "peer_mad"))
    packed_df = (
        baseline_df.groupBy(group_col)
        .agg(map_from_entries(collect_list(entry)).alias("by_measure"))
        .withColumn("names", lit(list(measures)))
        .selectExpr(
            f"`{group_col}`",
            f"{to_array_sql('peer_median')} AS medians",
            f"{to_array_sql('peer_mad')} AS mads",
        )
    )
    return LookupTable(packed_df, [group_col])


def _split_by_size(
    rows: DataFrame, group_col: str
) -> tuple[GroupedData, DataFrame | None]:
    """Return the groups that fit in one task and the rows of any larger groups (otherwise None)."""
    rows = rows.filter(has_peer_group(group_col))
    sizes_df = checkpoint(rows.groupBy(group_col).agg(count("*").alias("_size")))
    is_large = f"_size > {MAX_ROWS_PER_TASK}"
    has_large_groups, n_small_rows = sizes_df.selectExpr(
        f"any({is_large})", f"zeroifnull(sum(if({is_large}, 0, _size)))"
    ).first()
    small_df, large_df = rows, None
    if has_large_groups:
        joined_df = LookupTable(sizes_df.filter(is_large), [group_col]).attach_to(rows)
        is_small = isnull("_size")
        small_df = joined_df.filter(is_small).drop("_size")
        large_df = joined_df.filter(~is_small).drop("_size")
    # Group sizes are skewed, so many short tasks utilise the cores better than one long task per core.
    n_partitions = n_small_rows // TARGET_ROWS_PER_TASK
    if n_partitions > get_shuffle_partitions(rows.sparkSession):
        small_df = small_df.repartition(n_partitions, group_col)
    return small_df.groupBy(group_col), large_df


def _large_group_baseline(
    rows: DataFrame, measures: Sequence[str], group_col: str
) -> DataFrame:
    rows = rows.withColumn("_values", array(*measures))
    probabilities = [0.5] * len(measures)
    medians_df = exact_quantiles(rows, group_col, "_values", probabilities).selectExpr(
        f"`{group_col}`", "counts[0] AS n_providers", "quantiles AS medians"
    )
    joined_df = LookupTable(medians_df, [group_col]).attach_to(rows)
    mads_df = exact_quantiles(
        joined_df, group_col, "_values", probabilities, around="medians"
    )
    return medians_df.join(
        mads_df.selectExpr(f"`{group_col}`", "quantiles AS mads"), group_col
    )


def _score_large_groups(
    rows: DataFrame,
    measures: Sequence[str],
    percentiles: Mapping[str, str],
    group_col: str,
    key: str,
) -> DataFrame:
    def add_ranks() -> DataFrame:
        return rows.join(
            compute_percentile_ranks(rows, key, percentiles, [group_col]), key, "left"
        )

    def build_baseline() -> LookupTable:
        return LookupTable(
            _large_group_baseline(rows, measures, group_col).drop("n_providers"),
            [group_col],
        )

    if not measures:
        return add_ranks()
    if not percentiles:
        return _with_zscores(build_baseline().attach_to(rows), measures)
    ranked_df, lookup = run_concurrently(rows.sparkSession, add_ranks, build_baseline)
    return _with_zscores(lookup.attach_to(ranked_df), measures)


def _with_zscores(joined_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    z_exprs = (f"{_z_sql(name, i)} AS `z_{name}`" for i, name in enumerate(measures))
    return joined_df.selectExpr("* EXCEPT (medians, mads)", *z_exprs)


def _z_sql(measure: str, index: int) -> str:
    return f"coalesce(try_divide(`{measure}` - medians[{index}], mads[{index}]), 0D)"


def _median_and_mad(values: np.ndarray) -> tuple[float, float]:
    median = np.median(values)
    return median, np.median(np.abs(values - median))


def _z_scores(values: np.ndarray) -> np.ndarray:
    median, mad = _median_and_mad(values)
    return (values - median) / mad if mad else np.zeros(len(values))


def _percentile_ranks(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[inverse] / len(values)
