"""Tests for whitening against NumPy's eigenvectors, including singular or badly scaled covariance."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from peerlens.llm import queries
from peerlens.llm.whitening import Whitening, orthogonalise, pivoted_cholesky
from peerlens.runtime import create_small_df
from tests.helpers import data_dir, to_pandas
from tests.llm.helpers import with_conflicting_columns

INVALID_VECTORS = [None, [1.0, None], [np.nan, 1.0], [-np.inf]]


def make_embeddings_df(spark, vectors):
    df = create_small_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return with_conflicting_columns(df.repartition(3))


def whitened(spark, vectors, directory):
    make_embeddings_df(spark, vectors).write.parquet(f"{directory}/embeddings.parquet")
    return to_pandas(
        queries.whitened_embeddings(spark, str(directory)), "vec_id", "component"
    )


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (2, 2), (7, 7), (64, 64), (30, 5), (4, 0)]
)
def test_orthogonalised_cholesky_factor_yields_eigenpairs(size, rank):
    random_factor = np.random.default_rng(size).normal(size=(size, rank))
    matrix = random_factor @ random_factor.T
    factor = pivoted_cholesky(matrix)
    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(size, size - rank, -1)
    )
    columns = orthogonalise(factor)
    eigenvalues = (columns**2).sum(axis=0)
    np.testing.assert_allclose(
        np.sort(eigenvalues), np.linalg.eigvalsh(matrix)[size - rank :]
    )
    np.testing.assert_allclose(matrix @ columns, columns * eigenvalues, atol=1e-9)


def test_small_eigenvalues_retain_relative_accuracy():
    random_factor = np.random.default_rng(0).normal(size=(8, 40))
    scales = 10.0 ** np.arange(-14, 10, 3)
    well_scaled = random_factor @ random_factor.T
    eigenvalues = (
        orthogonalise(pivoted_cholesky(well_scaled * np.outer(scales, scales))) ** 2
    ).sum(0)
    inverse = np.linalg.inv(well_scaled) / np.outer(scales, scales)
    assert eigenvalues.min() * np.linalg.eigvalsh(inverse)[-1] == pytest.approx(
        1, rel=1e-12
    )


def test_query_matches_numpy_fit_on_deduplicated_vectors(spark, tmp_path):
    embeddings = to_pandas(
        spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    ).embedding
    vectors = np.stack([*embeddings, *[embeddings[0]] * 300]).astype(float) + 1000
    actual = whitened(spark, [*vectors.tolist(), *INVALID_VECTORS], tmp_path)
    assert actual.vec_id.tolist() == np.arange(len(vectors)).repeat(4).tolist()
    assert actual.component.tolist() == [1, 2, 3, 4] * len(vectors)

    quantized = np.floor(256 * vectors).astype(int)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-5:-1]
    projections = actual.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        projections, expected * np.sign(expected[0] * projections[0]), atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained[:4], eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
    )
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert actual.deviation[::4].tolist() == deviations.tolist() and set(actual.n) == {
        len(distinct)
    }
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-12


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[1.0, 2.0]] * 3 + INVALID_VECTORS, 0),
        ([[], [1.0, 1.0, 0.0], [2.0, 2.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, vectors, n_components):
    actual = whitened(spark, vectors, tmp_path)
    projections = actual.whitened.to_numpy().reshape(len(vectors), n_components)
    np.testing.assert_allclose(
        projections.T @ projections, len(vectors) * np.eye(n_components), atol=1e-12
    )


def test_fitted_model_whitens_all_non_constant_dimensions_of_float_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 3)) @ [
        [1, 5, 0],
        [0, 1, 0],
        [0, 3, 1e-6],
    ]
    df = make_embeddings_df(
        spark, [*([*vector, 0.1] for vector in vectors.tolist()), *INVALID_VECTORS]
    )
    model = Whitening.fit(df)
    projections = to_pandas(
        df.withColumn("place", model.whitened(col("embedding"))), "vec_id"
    ).place
    assert projections[200:].isna().all() and model.explained.sum() == pytest.approx(1)
    np.testing.assert_allclose(
        np.cov(np.stack(projections[:200]).T, bias=True), np.eye(3), atol=1e-9
    )
