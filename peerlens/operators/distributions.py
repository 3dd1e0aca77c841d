"""Score distribution statistics: thresholds, summaries, histograms and deciles."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, lit, percentile_approx

from peerlens.operators.metrics import ScoredModels, union_with_key
from peerlens.operators.ordering import with_row_index
from peerlens.operators.quantiles import exact_quantiles
from peerlens.runtime import create_small_df
from peerlens.schema import KEY, LABEL, SCORE

ALERT_QUANTILE = 0.99
MIN_ROWS_FOR_DECILES = 100

# Number of bins for label 0 and label 1.
HISTOGRAM_BINS = (100, 20)
DENSITY_BINS = (80, 40)


def alert_thresholds(
    approaches: Mapping[str, DataFrame], quantile: float = ALERT_QUANTILE
) -> DataFrame:
    """Compute each approach's alert threshold as an exact quantile; null if it has no scores."""
    scores = union_with_key(
        {name: df.select(SCORE) for name, df in approaches.items()}, "approach"
    )
    # Add one null score per approach so that empty inputs still appear in the result.
    approach_names_df = create_small_df(
        scores.sparkSession, list(zip(approaches)), "approach string"
    )
    scores = scores.unionByName(approach_names_df, allowMissingColumns=True)
    quantiles_df = exact_quantiles(
        scores.withColumn("scores", array(SCORE)), "approach", "scores", [quantile]
    )
    return quantiles_df.selectExpr(
        "approach", "counts[0] AS n", "quantiles[0] AS threshold"
    )


def approx_alert_thresholds(
    models: ScoredModels, quantile: float = ALERT_QUANTILE, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each model's alert threshold in a single pass, with rank error up to ``rank_error``."""
    threshold = percentile_approx("score", quantile, math.ceil(4 / rank_error)).alias(
        "threshold"
    )
    count = F.count("score").alias("n")
    return union_with_key(
        {
            model: scored_df.agg(count, threshold)
            for model, scored_df in models.each().items()
        }
    )


def score_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with counts, positive rate, median score per label and the negatives' p99."""
    # The third element is never null, so its count is the row count per label.
    score_arrays = scored_df.fillna(-1, [LABEL]).selectExpr(
        LABEL, f"array({SCORE}, {SCORE}, 0D) AS scores"
    )
    label_quantiles = exact_quantiles(score_arrays, LABEL, "scores", [0.5, 0.99, 0.0])
    return label_quantiles.selectExpr(
        "zeroifnull(sum(counts[2])) AS n",
        f"zeroifnull(sum(counts[2]) FILTER (WHERE {LABEL} = 1)) AS n_pos",
        f"100 * sum(if({LABEL} = 1, counts[2], 0)) / sum(counts[2]) FILTER (WHERE {LABEL} >= 0)"
        " AS pos_rate_pct",
        f"max(quantiles[0]) FILTER (WHERE {LABEL} = 1) AS median_pos",
        f"max(quantiles[0]) FILTER (WHERE {LABEL} = 0) AS median_neg",
        f"max(quantiles[1]) FILTER (WHERE {LABEL} = 0) AS p99_neg",
    )


def score_histogram(
    scored_df: DataFrame, bins: tuple[int, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Count scores in equal-width bins over each label's score range, including empty bins."""
    return _bin_scores(scored_df, bins).drop("density")


def score_density(
    scored_df: DataFrame, bins: tuple[int, int] = DENSITY_BINS
) -> DataFrame:
    """Return the histogram normalized to unit area per label, so the labels are comparable."""
    return _bin_scores(scored_df, bins).drop("n_providers")


def score_deciles(scored_df: DataFrame) -> DataFrame:
    """Compute the positive rate per score decile, where decile 10 has the highest risk.

    Ties are broken by id. The result is empty for fewer than ``MIN_ROWS_FOR_DECILES`` rows.
    """
    ranked_df, n_rows = with_row_index(
        _filter_valid_scores(scored_df).select(SCORE, KEY, LABEL),
        [SCORE, KEY],
        "position",
    )
    max_index = max(n_rows - 1, 1)
    return (
        ranked_df.filter(lit(n_rows >= MIN_ROWS_FOR_DECILES))
        .groupBy(
            expr(
                f"int(greatest(1, (10 * position + {max_index - 1}) div {max_index})) AS decile"
            )
        )
        .agg(F.count("*").alias("n_providers"), F.sum(LABEL).alias("n_pos"))
        .selectExpr("*", "100 * n_pos / n_providers AS positive_pct")
    )


def _filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(f"{SCORE} IS NOT NULL AND {LABEL} IN (0, 1)")


def _bin_scores(scored_df: DataFrame, bins: tuple[int, int]) -> DataFrame:
    valid_df = _filter_valid_scores(scored_df)
    margin = f"if(min({SCORE}) = max({SCORE}), 0.5D, 0D)"
    # Safe to broadcast: at most two rows, one per label.
    ranges = broadcast(
        valid_df.groupBy(LABEL).agg(
            expr("count(*) AS n"),
            expr(f"min({SCORE}) - {margin} AS low"),
            expr(f"max({SCORE}) + {margin} AS high"),
            expr(f"if({LABEL} = 0, {bins[0]}, {bins[1]}) AS n_bins"),
        )
    )
    normalized_score = f"({SCORE} - low) / (high - low)"
    bin_no = expr(
        f"int(least(n_bins, 1 + floor({normalized_score} * n_bins))) AS bin_no"
    )
    return (
        valid_df.join(ranges, LABEL)
        .groupBy(*ranges.columns, bin_no)
        .count()
        .groupBy(*ranges.columns)
        .agg(expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts"))
        .selectExpr(
            "*",
            "(high - low) / n_bins AS width",
            "explode(sequence(1, n_bins)) AS bin_no",
        )
        .selectExpr(
            LABEL,
            "bin_no",
            "low + (bin_no - 1) * width AS bin_low",
            "low + bin_no * width AS bin_high",
            "zeroifnull(counts[bin_no]) AS n_providers",
            "zeroifnull(counts[bin_no]) / (n * width) AS density",
        )
    )
