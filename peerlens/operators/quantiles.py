"""Exact quantiles per group, without sorting a group or collecting it into one task.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. Here each pass
builds a histogram, which is partially aggregated before the shuffle, and finds the bin containing
the target rank. The next pass refines only that bin. Two passes are enough for groups of up to a
few hundred thousand values, and each further pass raises that limit a thousandfold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from peerlens.functions.arithmetic import double_array
from peerlens.operators.lookup import LookupTable

BINS_PER_DOUBLING = 8
BINS_PER_BRACKET = 1024
MAX_VALUES_TO_ORDER = 32_768


def exact_quantiles(
    rows: DataFrame,
    group_col: str,
    values_col: str,
    probabilities: Sequence[float],
    around: str | None = None,
) -> DataFrame:
    """Compute the ``probabilities[i]`` quantile of array element ``values_col[i]`` per group.

    Returns ``group_col`` with the arrays ``quantiles`` and ``counts``. Each quantile is linearly
    interpolated at position ``probability * (n - 1)`` of the sorted non-null values, or is null if
    there are none. Rows with a null group are excluded. If ``around`` names a second array column,
    quantiles are computed over the absolute deviations from its elements.
    """
    value_expr = f"abs(element - `{around}`[slot])" if around else "element"

    def explode_values(df: DataFrame, *extra_exprs: str) -> DataFrame:
        exploded_df = df.selectExpr(
            "*", f"posexplode_outer(`{values_col}`) AS (slot, element)"
        )
        return exploded_df.selectExpr(
            "grp", "slot", f"{value_expr} AS value", *extra_exprs
        )

    rows = rows.withColumnRenamed(group_col, "grp").filter("grp IS NOT NULL")
    binned_df = _bin_by_magnitude(explode_values(rows))
    n_unresolved = "count_if(exists(brackets, b -> b.n > 0 AND b.answer IS NULL))"
    while True:
        brackets = LookupTable(
            _bracket_target_ranks(binned_df, probabilities),
            ["grp"],
            unsettled=n_unresolved,
        )
        if not brackets.figures.unsettled:
            return brackets.table.selectExpr(
                f"grp AS `{group_col}`",
                "brackets.answer AS quantiles",
                "brackets.n AS counts",
            )
        binned_df = _bin_within_bracket(
            explode_values(brackets.attach_to(rows), "brackets[slot] AS b")
        )


def _bin_by_magnitude(cells: DataFrame) -> DataFrame:
    """Assign logarithmic bins, which need no prior statistics and suit heavy-tailed data."""
    # Adding 1075 makes the binary logarithm of every non-zero double positive.
    magnitude = f"rint({BINS_PER_DOUBLING} * (1075 + ln(abs(value)) / ln(2)))"
    return cells.selectExpr(
        "*",
        f"coalesce(signum(value) * {magnitude}, 0) AS bin",
        "CAST(NULL AS bigint) AS n",
        "0L AS skipped",
        "CAST(NULL AS double) AS answer",
    )


def _bin_within_bracket(cells: DataFrame) -> DataFrame:
    """Filter to each bracket ``b`` and re-bin. Small brackets get one bin per distinct value."""
    return cells.filter("(value >= b.low AND value <= b.high) OR b.n = 0").selectExpr(
        "grp",
        "slot",
        "value",
        f"""CASE WHEN b.answer IS NOT NULL THEN 0
            WHEN b.size <= {MAX_VALUES_TO_ORDER} THEN value
            ELSE rint((value - b.low) / (b.high - b.low) * {BINS_PER_BRACKET}) END AS bin""",
        "b.n",
        "b.skipped",
        "b.answer",
    )


def _bracket_target_ranks(
    binned_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per group with the bracket for each target rank and its quantile, if resolved.

    ``skipped`` counts the values below a bracket. The quantile (``answer``) is resolved once the two
    values around the target rank fall in a bin of equal values, or at the adjacent ends of two bins.
    """
    target_bins_df = (
        binned_df.groupBy("grp", "slot", "bin", "n", "skipped", "answer")
        .agg(expr("count(value) size"), expr("min(value) low"), expr("max(value) high"))
        .repartition("grp")
        .selectExpr(
            "* EXCEPT (n, skipped)",
            "coalesce(n, sum(size) OVER (PARTITION BY grp, slot)) AS n",
            "skipped - size + sum(size) OVER (PARTITION BY grp, slot ORDER BY bin) AS skipped",
        )
        .withColumn("place", get(double_array(probabilities), "slot") * (col("n") - 1))
        .filter("(skipped + size > floor(place) AND skipped <= ceil(place)) OR n = 0")
    )
    bracket_expr = """named_struct(
        'slot', slot, 'n', n, 'skipped', min(skipped), 'size', sum(size),
        'low', min(low), 'high', max(high),
        'answer', CASE
            WHEN answer IS NOT NULL THEN answer
            WHEN min(low) = max(high) THEN min(low)
            WHEN count(*) = 2 THEN min(high) * (1 - place % 1) + max(low) * (place % 1)
        END)"""
    return (
        target_bins_df.groupBy("grp", "slot", "n", "place", "answer")
        .agg(expr(f"{bracket_expr} AS bracket"))
        .groupBy("grp")
        .agg(expr("sort_array(collect_list(bracket)) AS brackets"))
    )
