"""PCA of billing features and per-provider reconstruction error."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from peerlens.models.batches import make_batch_udf
from peerlens.operators.scaling import Scaling, as_array
from peerlens.runtime import create_small_df
from peerlens.sources import files

EXPLAINED_VARIANCE_TARGET = 0.95


@dataclass(frozen=True)
class Components:
    """Fitted PCA: variance ratios of the retained components and eigenvectors of the rest."""

    columns: Sequence[str]
    scaling: Scaling
    kept_shares: np.ndarray
    dropped: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        variance_target: float = EXPLAINED_VARIANCE_TARGET,
    ) -> "Components":
        """Fit PCA on the standardised columns.

        Retains the fewest components whose cumulative variance ratio exceeds ``variance_target``.
        """
        scaling = Scaling.fit(rows, as_array(columns), len(columns))
        if not scaling.factors.any():
            return cls(columns, scaling, np.zeros(0), np.zeros((0, len(columns))))
        eigenvalues, eigenvectors = np.linalg.eigh(
            _compute_gram_matrix(rows, columns, scaling)
        )
        variance_ratios = eigenvalues[::-1] / eigenvalues.sum()
        n_components = (
            np.searchsorted(np.cumsum(variance_ratios), variance_target, side="right")
            + 1
        )
        return cls(
            columns,
            scaling,
            variance_ratios[:n_components],
            eigenvectors.T[::-1][n_components:],
        )

    def residual(self) -> Column:
        """Return each row's mean squared reconstruction error using the retained components."""
        return make_batch_udf(self._mean_square)(as_array(self.columns))

    def variance_table(self, spark: SparkSession) -> DataFrame:
        variance_ratios = zip(
            self.kept_shares.tolist(), np.cumsum(self.kept_shares).tolist()
        )
        return create_small_df(
            spark,
            [
                (component_no, *ratios)
                for component_no, ratios in enumerate(variance_ratios, 1)
            ],
            "component int, variance_share double, cumulative_share double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = vars(self.scaling) | {
            "kept_shares": self.kept_shares,
            "dropped": self.dropped,
        }
        payload = {name: values.tolist() for name, values in arrays.items()}
        files.write_json(
            spark, f"{path}/model.json", {"columns": list(self.columns), **payload}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Components":
        payload = files.require_json(
            spark, f"{path}/model.json", "principal components"
        )
        scaling = Scaling(np.array(payload["means"]), np.array(payload["factors"]))
        dropped = np.reshape(payload["dropped"], (-1, len(payload["columns"])))
        return cls(
            payload["columns"], scaling, np.array(payload["kept_shares"]), dropped
        )

    def _mean_square(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike matmul, this keeps the summation order independent of a row's batch position.
        residuals = sum(map(np.outer, self.dropped.T, self.scaling.apply(inputs)))
        return sum(residuals**2, np.zeros(inputs.shape[1])) / len(inputs)


def _compute_gram_matrix(
    rows: DataFrame, columns: Sequence[str], scaling: Scaling
) -> np.ndarray:
    """Compute the Gram matrix of the standardised columns. Each task emits one partial matrix."""
    n_features = len(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_features, n_features))
        for batch in batches:
            scaled = scaling.apply(np.array(batch.columns, dtype=float))
            gram += scaled @ scaled.T
        yield pa.record_batch(
            {"cell": np.arange(n_features**2), "product": gram.ravel()}
        )

    partials_df = rows.select(*columns).mapInArrow(
        aggregate_partition, "cell long, product double"
    )
    totals = sorted(partials_df.groupBy("cell").sum("product").collect())
    return np.reshape([total for _, total in totals], (n_features, n_features))
