"""Feature standardisation using the mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, posexplode_outer, stddev_pop

# Relative tolerance: merging partial means can give a constant column a tiny non-zero stddev.
_MERGE_TOLERANCE = 1e-14


def as_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, replacing nulls with 0."""
    return expr(
        f"array({', '.join(f'coalesce(double(`{name}`), 0D)' for name in columns)})"
    )


@dataclass(frozen=True)
class Scaling:
    """The mean and inverse standard deviation of each feature.

    Both are 0 for a feature that is constant or whose variance overflows.
    """

    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, features: Column, width: int) -> "Scaling":
        """Fit to an array column. MLlib's own scaler would divide by n - 1 instead of n."""
        exploded_df = rows.select(posexplode_outer(features).alias("i", "value"))
        stats_df = exploded_df.groupBy("i").agg(avg("value"), stddev_pop("value"))
        means, stddevs = np.zeros(width), np.zeros(width)
        for i, mean, stddev in stats_df.collect():
            means[i], stddevs[i] = mean, stddev
        valid_mask = np.isfinite(stddevs) & (stddevs > _MERGE_TOLERANCE * np.abs(means))
        factors = np.divide(1.0, stddevs, out=np.zeros(width), where=valid_mask)
        return cls(np.where(valid_mask, means, 0.0), factors)

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Standardise a matrix of shape (n_features, n_samples)."""
        factors = self.factors[:, None]
        return np.where(factors > 0, inputs - self.means[:, None], 0.0) * factors


def standardize(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace columns with (value - mean) / stddev over all rows. Constant columns become 0."""
    scaling = Scaling.fit(rows, as_array(columns), len(columns))
    return rows.withColumns(
        {
            name: (col(name) - mean) * factor if factor else lit(0.0)
            for name, mean, factor in zip(
                columns, scaling.means.tolist(), scaling.factors.tolist()
            )
        }
    )
