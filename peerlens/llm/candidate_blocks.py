"""Store labelled integer vectors as Hilbert-ordered Parquet blocks, with a zone map per block.

A folder contains ``blocks/<shard>.parquet``, with one row group per block, and ``zones/``, with
each block's labels and per-dimension min and max. Interval arithmetic on that bounding box bounds
the inner product of any vector with every row in the block, so a search can prune whole blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    lit,
    posexplode,
    stddev_pop,
)

from peerlens.llm import arrays, storage
from peerlens.llm.hilbert import curve_keys
from peerlens.llm.vectors import QUANTISATION_SCALE, vectors_to_matrix, quantise
from peerlens.sources import files

BLOCK_ROWS = 512
SHARD_ROWS = 2**20
CURVE_BITS = 4
# The Hilbert grid spans this many standard deviations on each side of the mean. It only affects
# block layout.
_GRID_HALF_WIDTH = 3
_MIN_BLOCKS_PER_SHARD = 4


@dataclass(frozen=True)
class CandidateBlocks:
    """Metadata for a block store: its shards, quantisation scale and Hilbert grid."""

    folder: str
    scale: float
    centre: list[float]
    radius: float
    shards: list[int]

    @classmethod
    def write(
        cls,
        embeddings: DataFrame,
        folder: str,
        scale: float = QUANTISATION_SCALE,
        block_rows: int = BLOCK_ROWS,
    ) -> "CandidateBlocks":
        """Write the rows from :func:`select_valid_embeddings` to a new folder.

        Identical vectors are spread across partitions by id.
        """
        spark = embeddings.sparkSession
        valid_df = select_valid_embeddings(embeddings, scale)
        by_dimension = valid_df.select(posexplode("vector")).groupBy("pos")
        stats = sorted(
            by_dimension.agg(count("*"), avg("col"), stddev_pop("col")).collect()
        )
        _, counts, means, stddevs = zip(*stats or [(0, 0, 0.0, 0.0)])
        folder = files.create_empty_dir(spark, folder)
        for subdir in ("blocks", "zones"):
            files.create_empty_dir(spark, f"{folder}/{subdir}")
        store = cls(folder, scale, list(means), _GRID_HALF_WIDTH * max(stddevs) + 1, [])

        max_useful_tasks = counts[0] // (_MIN_BLOCKS_PER_SHARD * block_rows) + 1
        parallelism = spark.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(counts[0] / SHARD_ROWS), min(max_useful_tasks, parallelism)
        )
        written_shards = (
            valid_df.distinct()
            .withColumn("key", store.curve_key())
            .repartitionByRange(n_shards, "key", "vec_id")
            .sortWithinPartitions("key", "vec_id")
            .drop("key")
            .mapInArrow(partial(store._write_shard, block_rows), "shard long")
        )
        store = replace(
            store, shards=sorted(shard for (shard,) in written_shards.collect())
        )
        files.write_json(spark, f"{folder}/_index.json", asdict(store))
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CandidateBlocks":
        metadata = files.require_json(
            spark, f"{folder}/_index.json", "candidate blocks"
        )
        return cls(**metadata | {"folder": files.qualify_path(spark, folder)})

    @property
    def width(self) -> int:
        return len(self.centre)

    def curve_key(self) -> Column:
        """Return the Hilbert curve sort key for the ``vector`` column."""

        def compute_keys(vectors: pa.Array) -> pa.Array:
            normalised = (
                (vectors_to_matrix(vectors, self.width) - self.centre) / self.radius + 1
            ) / 2
            keys = curve_keys(
                (normalised * 2**CURVE_BITS).clip(0, 2**CURVE_BITS - 1), CURVE_BITS
            )
            return arrays.pack(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

        return arrow_udf(compute_keys, "binary")("vector")

    def path(self, subdir: str, shard: int) -> str:
        return f"{self.folder}/{subdir}/{shard:06}.parquet"

    def zone_maps(self, shard: int) -> pa.Table:
        """Read ``low``, ``high`` and ``labels`` for each block of a shard. For use inside tasks."""
        with storage.open_seekable(self.path("zones", shard)) as file:
            return pq.ParquetFile(file).read(use_threads=False)

    def _write_shard(
        self, block_rows: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        blocks = _rebatch(batches, block_rows)
        zones = []
        if (first_block := next(blocks, None)) is None:
            return
        with (
            storage.create_file(self.path("blocks", shard)) as file,
            pq.ParquetWriter(file, first_block.schema, compression="zstd") as writer,
        ):
            for block in chain([first_block], blocks):
                writer.write_table(block.sort_by("vec_id"), row_group_size=block_rows)
                vectors, labels = vectors_to_matrix(
                    block["vector"], self.width
                ), np.unique(block["label"])
                zones.append(
                    {"low": vectors.min(0), "high": vectors.max(0), "labels": labels}
                )
        with storage.create_file(self.path("zones", shard)) as file:
            pq.write_table(pa.Table.from_pylist(zones), file)
        yield pa.record_batch({"shard": [shard]})


def select_valid_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Select ``vec_id``, ``label`` and the quantised ``embedding`` as ``vector``, dropping nulls.

    The squared norm must fit in a long, so the inner product of two vectors cannot overflow.
    """
    # A generator keeps Spark from repeating the quantisation in each of the filters below.
    quantised = explode(array(quantise(col("embedding"), scale))).alias("vector")
    df = embeddings.select(
        col("vec_id").cast("long"), col("label").cast("long"), quantised
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.dropna().filter(squared_norm < 0.99 * 2**63)


def score_bounds(vectors: np.ndarray, zones: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product for each block-vector pair."""
    low, high = (
        vectors_to_matrix(zones[bound], vectors.shape[1]).astype(float)
        for bound in ("low", "high")
    )
    positive = np.maximum(vectors.T, 0.0)
    negative = np.minimum(vectors.T, 0.0)
    tolerance = 1e-9 * np.maximum(-low, high) @ (positive - negative)
    return (
        low @ positive + high @ negative - tolerance,
        high @ positive + low @ negative + tolerance,
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        full_blocks_end = len(table) - len(table) % size
        yield from (
            table.slice(start, size) for start in range(0, full_blocks_end, size)
        )
        buffer = [
            remainder
            for remainder in table.slice(full_blocks_end).to_batches()
            if len(remainder)
        ]
    if buffer:
        yield pa.Table.from_batches(buffer)
