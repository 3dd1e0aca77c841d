"""Validation, quantisation and Arrow/NumPy conversion helpers for embedding columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

QUANTISATION_SCALE = 256


def is_finite(vector: Column) -> Column:
    """Return false if the vector is null or has a null, infinite or NaN component."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < np.inf), lit(False)
    )


def quantise(vector: Column, scale: float = QUANTISATION_SCALE) -> Column:
    """Quantise each component to ``floor(scale * x)``.

    Returns null unless every scaled component is finite and fits in a long.
    """
    fits_in_long = forall(vector, lambda x: F.abs(x.cast("double") * scale) < 2.0**63)
    return when(
        fits_in_long, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``dim``. Null vectors become zero rows."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), max(dim, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
