"""Isotonic calibration of ranking scores into probabilities of being listed."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, zeroifnull

from peerlens.runtime import checkpoint
from peerlens.schema import LABEL, SCORE

PROBABILITY_COLUMN = "listed_probability"


def with_calibrated_probability(
    scored_df: DataFrame, calibration_df: DataFrame
) -> DataFrame:
    """Add a probability column using an isotonic regression fitted on ``calibration_df``.

    The probability is non-decreasing in the score, linearly interpolated between calibration scores
    and constant outside their range. It is null if the score is null or no calibration row has both
    a score and a label. Tied scores are aggregated before the shuffle, and MLlib pools each score
    range in its own task, so only the remaining breakpoints are collected.
    """
    rates_df = calibration_df.dropna(subset=[SCORE, LABEL]).groupBy(
        (col(SCORE) + 0.0).alias("_point")
    )
    rates_df = checkpoint(rates_df.agg(avg(LABEL).alias("rate"), count("*").alias("n")))
    if rates_df.isEmpty():
        return scored_df.withColumn(PROBABILITY_COLUMN, lit(None).cast("double"))
    regression = IsotonicRegression(
        featuresCol="_point",
        labelCol="rate",
        weightCol="n",
        predictionCol=PROBABILITY_COLUMN,
    )
    # Adding zero normalises -0.0 to 0.0; the breakpoint search would treat them as distinct.
    input_df = scored_df.withColumn("_point", zeroifnull(SCORE) + 0.0)
    probability = expr(
        f"if({SCORE} IS NULL, NULL, least(greatest({PROBABILITY_COLUMN}, 0D), 1D))"
    )
    return (
        regression.fit(rates_df)
        .transform(input_df)
        .withColumn(PROBABILITY_COLUMN, probability)
        .drop("_point")
    )
