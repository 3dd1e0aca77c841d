"""Arrow and NumPy helpers for code that runs in Spark tasks."""

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 10_000

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's memory pool and, on glibc, from malloc."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def with_memory_release(task: Task) -> Task:
    """Wrap a task to call ``release_memory`` when it finishes.

    Spark keeps more Python workers than cores, and each idle worker would otherwise retain its
    last task's peak memory.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a flat NumPy array and their offsets in it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array of the slices ``flat[offsets[i]:offsets[i + 1]]``."""
    data = np.ascontiguousarray(flat[offsets[0] : offsets[-1]])
    byte_offsets = ((offsets - offsets[0]) * flat.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def split_by_size(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of total size at most ``limit``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a non-null column to bound a task's working memory."""
    for batch in batches:
        for start, end in split_by_size(unpack(batch[column])[1], SLICE_BYTES):
            yield batch.slice(start, end - start)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of bounded size."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*buffer))), schema=schema)

    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if n_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
            yield build_batch(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
