"""Helpers for checkpointing, shared scratch storage and parallelism.

Lineage is only truncated by writing to ``spark.checkpoint.dir``, so losing an executor costs
only a task retry.
"""

import operator
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlens.session import get_local_checkpoint_dir

MAX_CONCURRENT_JOBS = 8
# With at least this many tasks per core, waiting for stragglers adds little runtime.
SUFFICIENT_TASKS_PER_CORE = 4


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory on storage shared by all executors."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        sc.setCheckpointDir(get_local_checkpoint_dir(spark))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/peerlens-{sc.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_dir(spark)}/{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class RollingCheckpoint:
    """Checkpoints that each replace the previous one, so at most two are stored at a time.

    A new checkpoint may be derived from the previous one. Once the new one is written, the
    previous directory is deleted and must not be read again.
    """

    def __init__(self) -> None:
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet, which gives the planner accurate size statistics."""
        spark = rows.sparkSession
        path = new_scratch_path(spark)
        rows.write.parquet(path)
        self._move_on(spark, path)
        return spark.read.schema(rows.schema).parquet(path)

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, preserving the existing partitioning."""
        checkpointed_df = checkpoint(rows)
        path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._move_on(rows.sparkSession, path)
        return checkpointed_df

    def cache(self, spark: SparkSession, rdd: RDD) -> RDD:
        """Checkpoint an RDD of Python objects and cache their pickled bytes for repeated reads.

        The caller must unpersist the RDD. Lost cache blocks are reloaded from shared storage.
        """
        get_shared_dir(spark)
        rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        rdd.count()
        self._move_on(spark, rdd.getCheckpointFile())
        return rdd

    def _move_on(self, spark: SparkSession, new_path: str) -> None:
        if self._latest is not None:
            old_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._latest)
            old_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                old_path, True
            )
        self._latest = new_path


def create_small_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def ensure_min_partitions(rows: DataFrame, *keys: str) -> DataFrame:
    """Ensure at least one partition per core, shuffling only if there are too few.

    Use before expensive per-row work on a table stored in few files.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores, *keys)
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a multiple of the core count, before work that costs far more than a shuffle.

    Having one more partition than cores would double the runtime. The shuffle is skipped if there
    are already enough partitions per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(rows.rdd.getNumPartitions() // num_cores, 1)
    return (
        rows
        if tasks_per_core >= SUFFICIENT_TASKS_PER_CORE
        else rows.repartition(tasks_per_core * num_cores, *keys)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Actions inherit the caller's job group. On error, actions that have not started are canceled.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(
            pool.map(
                operator.call, [inheritable_thread_target(spark)(a) for a in actions]
            )
        )
