"""Batch inference on array columns using Arrow UDFs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per element and one column per array."""
    flat = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    return np.array(flat.reshape(len(arrays), -1).T, order="C")


def make_batch_udf(
    batch_fn: Callable[[np.ndarray], np.ndarray], return_type: str = "double"
) -> Callable:
    """Create an Arrow UDF that applies ``batch_fn`` to each batch of an ``array<double>`` column.

    ``batch_fn`` receives a matrix of shape ``(n_elements, n_rows)``. It returns one value per
    DataFrame row or, if ``return_type`` is ``array<double>``, a matrix laid out like its input.
    """

    def process_batch(arrays: pa.Array) -> pa.Array:
        result = batch_fn(as_matrix(arrays))
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(len(arrays) + 1, dtype=np.int32) * len(result)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    return arrow_udf(process_batch, return_type)
