"""PCA whitening of embeddings: project onto principal components and scale to unit variance.

Spark aggregates the vector sums, then the outer products of the centred vectors. The resulting
scatter matrix, whose size depends only on the embedding dimension, is factored by pivoted Cholesky,
and one-sided Jacobi rotations orthogonalise the factor's columns. Their squared norms are the
eigenvalues and their directions are the components. This preserves the relative accuracy of small
eigenvalues, even when dimensions differ greatly in scale (Demmel and Veselic, 1992).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, arrow_udf, col, posexplode, when

from peerlens.llm.vectors import is_finite, matrix_to_list_array, vectors_to_matrix

# A dimension is linearly dependent once at most this fraction of its variance is unexplained.
RANK_TOLERANCE = 1e-12
MAX_SWEEPS = 60
# Rounding error in the mean can give a constant dimension this relative standard deviation.
_MEAN_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening transform: vector count and sums, plus covariance trace and eigenpairs.

    ``variances`` is in descending order, with one unit-length row in ``components`` per variance.
    Covariances are normalised by ``n``.
    """

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, n_components: int | None = None, column: str = "embedding"
    ) -> "Whitening":
        """Fit on all rows, including duplicates, in two scans. Other columns are ignored.

        Null vectors and vectors with a null or non-finite entry are skipped. Shorter vectors are
        zero-padded. Zero-variance directions cannot be whitened and are dropped, so an empty table
        or a table of identical vectors has no components. Repeated eigenvalues get an arbitrary
        orthonormal basis, and each component's largest-magnitude entry is positive.
        """
        vectors_df = _select_finite_vectors(rows, column)
        exploded_df = vectors_df.select(posexplode(array_prepend("vector", 1.0)))
        totals = [
            total
            for _, total in sorted(exploded_df.groupBy("pos").sum("col").collect())
        ]
        n = int(sum(totals[:1]))
        sums = np.array(totals[1:])
        scatter = _sum_outer_products(
            vectors_df, len(sums), lambda batch: _centre_vectors(batch, n, sums)
        )
        has_variance = n * scatter.diagonal() > (_MEAN_TOLERANCE * sums) ** 2
        factor = orthogonalise(
            pivoted_cholesky(scatter * np.outer(has_variance, has_variance))
        )
        norms = np.linalg.norm(factor, axis=0)
        top_indices = np.argsort(-norms, kind="stable")[:n_components]
        components = (factor / norms).T[top_indices]
        for component in components:
            component *= np.sign(component[np.abs(component).argmax()])
        return cls(
            n,
            sums,
            scatter.trace() / max(n, 1),
            norms[top_indices] ** 2 / n,
            components,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whitened(self, vector: Column) -> Column:
        """Centre, project and scale a vector to unit variance. Invalid vectors yield null."""
        whiten_udf = arrow_udf(
            lambda batch: matrix_to_list_array(self._coordinates(batch)),
            "array<double>",
        )
        return when(is_finite(vector), whiten_udf(vector.cast("array<double>")))

    def identity_error(self, rows: DataFrame, column: str = "embedding") -> float:
        """Return ``max(abs(C - I))``, where ``C`` is the whitened covariance of the fitted rows."""
        dim = len(self.variances)
        scatter = _sum_outer_products(
            _select_finite_vectors(rows, column), dim, self._coordinates
        )
        return float(np.abs(scatter / self.n - np.eye(dim)).max(initial=0))

    def _coordinates(self, vectors: pa.Array) -> np.ndarray:
        return (
            _centre_vectors(vectors, self.n, self.sums)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor a positive semi-definite matrix as ``L @ L.T`` and return ``L``.

    ``L`` has as many columns as the matrix's rank. Each step pivots on the largest residual
    diagonal entry, so ``L`` is triangular in pivot order.
    """
    factor = np.zeros(matrix.shape)
    residual = matrix.diagonal().copy()
    for rank in range(len(matrix)):
        residual[residual <= RANK_TOLERANCE * matrix.diagonal()] = 0
        pivot = residual.argmax()
        if not residual[pivot]:
            return factor[:, :rank]
        column = matrix[pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(residual > 0, column, 0) / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        residual[pivot] = 0
    return factor


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns with Jacobi rotations, preserving ``factor @ factor.T``.

    Each sweep visits every column pair once in round-robin order, so disjoint pairs can be rotated
    in one vectorised step.
    """
    columns, n_cols = factor.T.copy(), factor.shape[1]
    order = np.arange(n_cols + n_cols % 2)
    tolerance = 4 * len(factor) * np.finfo(float).eps
    for _ in range(MAX_SWEEPS):
        n_rotations = 0
        for _ in range(len(order) - 1):
            pairs = np.stack([order, order[::-1]])[:, : len(order) // 2]
            n_rotations += _apply_jacobi_rotations(
                columns, pairs[:, (pairs < n_cols).all(axis=0)], tolerance
            )
            order[1:] = np.roll(order[1:], 1)
        if not n_rotations:
            return columns.T
    raise ArithmeticError(f"Jacobi rotations did not settle in {MAX_SWEEPS} sweeps")


def _apply_jacobi_rotations(
    columns: np.ndarray, pairs: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair in place using the smaller angle, and return the rotation count."""
    a, b = columns[pairs]
    aa = np.vecdot(a, a)
    bb = np.vecdot(b, b)
    ab = np.vecdot(a, b)
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    angle = (
        np.arctan2(2 * ab * np.where(aa < bb, -1, 1), np.abs(aa - bb))
        / 2
        * needs_rotation
    )
    cos = np.cos(angle)[:, None]
    sin = np.sin(angle)[:, None]
    columns[pairs] = cos * a + sin * b, cos * b - sin * a
    return np.count_nonzero(needs_rotation)


def _select_finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    vectors_df = rows.select(col(column).cast("array<double>").alias("vector"))
    return vectors_df.filter(is_finite(col("vector")))


def _centre_vectors(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean. The subtraction is exact for integer values, even with a large mean."""
    return (n * vectors_to_matrix(vectors, len(sums)) - sums) / n


def _sum_outer_products(
    vectors_df: DataFrame, dim: int, transform: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum the outer products of the transformed vectors. Each task emits one partial matrix."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for matrix in (transform(batch["vector"]) for batch in batches):
            total += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.triu(total))
        yield pa.record_batch(
            {"cell": flat_indices, "product": total.take(flat_indices)}
        )

    partials_df = vectors_df.mapInArrow(
        aggregate_partition, "cell long, product double"
    )
    flat_indices, products = (
        partials_df.groupBy("cell").sum("product").toArrow().columns
    )
    upper = np.zeros((dim, dim))
    upper.flat[flat_indices.to_numpy()] = products.to_numpy()
    return upper + np.triu(upper, 1).T
