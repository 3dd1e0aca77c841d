from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from peerlens.runtime import (
    SUFFICIENT_TASKS_PER_CORE,
    RollingCheckpoint,
    checkpoint,
    repartition_evenly,
)


@pytest.mark.parametrize(
    "keep", [RollingCheckpoint.store, RollingCheckpoint.checkpoint]
)
def test_previous_checkpoint_is_deleted_only_after_next_write_succeeds(spark, keep):
    def list_part_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/part-*"))

    checkpointer = RollingCheckpoint()
    source_df = checkpoint(spark.range(3))
    existing_files = list_part_files()
    first_df = keep(checkpointer, source_df)
    first_files = list_part_files() - existing_files
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        keep(checkpointer, first_df.filter("if(id = 2, raise_error('stopped'), true)"))
    assert first_files and first_files <= list_part_files()

    second_df = keep(checkpointer, first_df.selectExpr("id * 2 AS id"))
    assert sorted(row.id for row in second_df.collect()) == [0, 2, 4]
    assert first_files.isdisjoint(list_part_files()) and source_df.count() == 3


def test_repartition_evenly_balances_rows_across_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    df = repartition_evenly(
        spark.range(1000 * cores, numPartitions=2 * cores - 1), "id"
    )
    sizes = df.rdd.glom().map(len).collect()
    assert (
        sizes == pytest.approx([1000] * cores, rel=0.2) and sum(sizes) == 1000 * cores
    )

    many_partitions_df = spark.range(
        1000, numPartitions=SUFFICIENT_TASKS_PER_CORE * cores + 1
    )
    assert repartition_evenly(many_partitions_df, "id") is many_partitions_df
