"""An index of one-bit codes on shared storage, with the original vectors stored separately.

Vectors are sorted by dimension, coarse cell and id, then split into shards and blocks, so a skewed
cell spans many of them. ``codes/<shard>`` is Parquet with one row group per block, and
``vectors/<shard>`` stores the original vectors as doubles; a search reads only a few of its rows.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from peerlens.llm import arrays, storage
from peerlens.llm.bit_codes import CodedBlock
from peerlens.llm.vectors import is_finite, vectors_to_matrix
from peerlens.sources import files

BLOCK_ROWS = 1024
SHARD_VALUES = 2**26
# Estimation error scales as 1 / sqrt(bits), so codes for low-dimensional vectors are lengthened.
MIN_CODE_BITS = 256
# Centroids are fitted on a sample of at most this many components. They only affect block layout.
SAMPLE_VALUES = 2**22
SEED = 42
_SAMPLE_ROWS_PER_CELL = 64
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class CodeIndex:
    """Index metadata: the rotation seed, cell centroids and each shard's last (dimension, cell)."""

    folder: str
    seed: int
    centroids: list[list[float]]
    shards: list[int]
    last_cells: list[list[int]]

    @classmethod
    def write(
        cls,
        embeddings: DataFrame,
        folder: str,
        seed: int = SEED,
        block_rows: int = BLOCK_ROWS,
        sample_values: int = SAMPLE_VALUES,
    ) -> "CodeIndex":
        """Deduplicate the rows from :func:`select_valid_vectors` and index them in a new folder."""
        spark = embeddings.sparkSession
        valid_df = select_valid_vectors(embeddings)
        agg_exprs = (
            "count(*)",
            "zeroifnull(sum(dimension))",
            "ifnull(mode(dimension, true), 1)",
        )
        n_rows, n_values, width = valid_df.selectExpr(*agg_exprs).first()
        n_blocks = n_rows // block_rows + 1
        n_sampled = min(
            n_blocks * _SAMPLE_ROWS_PER_CELL, max(sample_values // width, 1)
        )
        is_sampled = pmod(xxhash64("id", lit(seed)), lit(n_rows + 1)) < n_sampled
        sample = (
            valid_df.filter(is_sampled)
            .select(F.slice("vector", 1, width))
            .limit(n_sampled)
        )
        centroids = _fit_centroids(vectors_to_matrix(sample.toArrow()[0], width), seed)

        folder = files.create_empty_dir(spark, folder)
        for subdir in ("codes", "vectors"):
            files.create_empty_dir(spark, f"{folder}/{subdir}")
        index = cls(folder, seed, centroids.tolist(), [], [])
        sort_keys = ["dimension", "cell", "id"]
        parallelism = spark.sparkContext.defaultParallelism
        n_shards = max(math.ceil(n_values / SHARD_VALUES), min(n_blocks, parallelism))
        written_shards = sorted(
            valid_df.distinct()
            .withColumn("cell", index.cell())
            .repartitionByRange(n_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(index._write_shard, block_rows), "shard long, last array<long>"
            )
            .collect()
        )
        shards = [row.shard for row in written_shards]
        last_cells = [row.last for row in written_shards]
        index = replace(index, shards=shards, last_cells=last_cells)
        files.write_json(spark, f"{folder}/_index.json", asdict(index))
        return index

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CodeIndex":
        metadata = files.require_json(spark, f"{folder}/_index.json", "code index")
        return cls(**metadata | {"folder": files.qualify_path(spark, folder)})

    def cell(self) -> Column:
        """Return the index of the nearest centroid for the ``vector`` column."""
        centroids = np.array(self.centroids)

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _assign_to_centroids(
                    vectors_to_matrix(vectors, centroids.shape[1]), centroids
                )
            )

        return arrow_udf(assign_cells, "long")("vector")

    def path(self, subdir: str, shard: int) -> str:
        return f"{self.folder}/{subdir}/{shard:06}"

    def _write_shard(
        self, block_rows: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        blocks = _split_into_blocks(batches, block_rows)
        if (first_block := next(blocks, None)) is None:
            return
        with (
            storage.create_file(self.path("vectors", shard)) as vectors_file,
            storage.create_file(self.path("codes", shard)) as codes_file,
            pq.ParquetWriter(
                codes_file, Shard.SCHEMA, write_statistics=False
            ) as writer,
        ):
            for block in chain([first_block], blocks):
                last_key = [block[name][0].as_py() for name in ("dimension", "cell")]
                vectors = vectors_to_matrix(block["vector"], last_key[0])
                encoded = CodedBlock.of(vectors, self.seed, MIN_CODE_BITS)
                fields = (
                    encoded.centre,
                    encoded.codes,
                    encoded.norms,
                    encoded.alignments,
                )
                fields += block["id"].to_numpy(), _number_duplicates(vectors)
                row = (
                    vectors_file.tell(),
                    encoded.norms.max(),
                    *(field.tobytes() for field in fields),
                )
                writer.write_table(
                    pa.table([[value] for value in row], schema=Shard.SCHEMA)
                )
                vectors_file.write(vectors.tobytes())
        yield pa.record_batch({"shard": [shard], "last": [last_key]})


class Shard:
    """Shard reader for use inside tasks. ``balls`` holds each block's centre and radius."""

    SCHEMA = pa.schema(
        {"offset": pa.int64(), "radius": pa.float64()}
        | dict.fromkeys(
            ("centre", "codes", "norms", "alignments", "ids", "copies"), pa.binary()
        )
    )
    # Requested rows within this many bytes of each other are coalesced into one read.
    _GAP_BYTES = 2**13

    def __init__(
        self, codes_file: pa.NativeFile, vectors_file: pa.NativeFile, seed: int
    ):
        self._codes = pq.ParquetFile(codes_file)
        self._originals = vectors_file
        self._seed = seed
        metadata = self._codes.read(
            ["offset", "centre", "radius"], use_threads=False
        ).to_pydict()
        self._offsets = metadata["offset"]
        self.balls = list(
            zip(map(np.frombuffer, metadata["centre"]), metadata["radius"])
        )

    def coded(self, block: int) -> tuple[CodedBlock, np.ndarray, np.ndarray]:
        """Read a block's codes, ascending ids and each vector's count of earlier duplicates in it."""
        (row,) = self._codes.read_row_group(block, use_threads=False).to_pylist()
        ids = np.frombuffer(row["ids"], np.int64)
        duplicate_ranks = np.frombuffer(row["copies"], np.int32)
        codes = np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1)
        scalars = np.frombuffer(row["norms"]), np.frombuffer(row["alignments"])
        return (
            CodedBlock(self._seed, self.balls[block][0], codes, *scalars),
            ids,
            duplicate_ranks,
        )

    def originals(self, block: int, row_indices: np.ndarray) -> np.ndarray:
        """Read original vectors from a block. ``row_indices`` must be non-empty and ascending."""
        row_bytes, parts = self.balls[block][0].nbytes, []
        for run in np.split(
            row_indices,
            np.flatnonzero(np.diff(row_indices) * row_bytes > self._GAP_BYTES) + 1,
        ):
            n_rows = run[-1] - run[0] + 1
            content = self._originals.read_at(
                n_rows * row_bytes, self._offsets[block] + run[0] * row_bytes
            )
            parts.append(np.frombuffer(content).reshape(n_rows, -1)[run - run[0]])
        return np.concatenate(parts)


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` as ``id``, ``embedding`` as ``vector`` and its size as ``dimension``.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite component. Other columns are ignored.
    """
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter(is_finite(col("vector")))
        .selectExpr("*", "size(vector) AS dimension")
    )


def _fit_centroids(sample: np.ndarray, seed: int) -> np.ndarray:
    """Run k-means with k-means++ initialisation on the sample's distinct vectors."""
    points = np.unique(sample, axis=0)
    rng = np.random.default_rng(seed)
    n_cells = math.ceil(len(points) / _SAMPLE_ROWS_PER_CELL)
    if n_cells < 2:
        return np.zeros((1, sample.shape[1]))
    scaled = points / np.abs(points).max()
    init_indices = [rng.integers(len(points))]
    min_sq_dists = np.inf
    while len(init_indices) < n_cells:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(scaled - scaled[init_indices[-1]]).sum(axis=1)
        )
        init_indices.append(
            (min_sq_dists / rng.exponential(size=len(min_sq_dists))).argmax()
        )
    centroids = points[init_indices]
    for _ in range(_KMEANS_ITERATIONS):
        cells = _assign_to_centroids(points, centroids)
        centroids = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return centroids


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // BLOCK_ROWS + 1)
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Yield blocks of at most ``size`` consecutive rows with the same dimension and cell."""
    buffer = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        offsets = arrays.run_offsets(
            table["dimension"].to_numpy(), table["cell"].to_numpy()
        )
        starts = [start for run in pairwise(offsets) for start in range(*run, size)]
        yield from (table[start:end] for start, end in pairwise(starts))
        buffer = table[starts[-1] :].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _number_duplicates(vectors: np.ndarray) -> np.ndarray:
    seen = {}
    duplicate_ranks = np.empty(len(vectors), np.int32)
    for row, key in enumerate(map(np.ndarray.tobytes, vectors)):
        duplicate_ranks[row] = seen[key] = seen.get(key, -1) + 1
    return duplicate_ranks
