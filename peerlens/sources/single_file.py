"""Parallel writing of sorted lines to a single file of any size."""

import shutil
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from peerlens.runtime import new_scratch_path, create_small_df
from peerlens.sources import files

_MOUNTED = "file:"


def write_lines(lines: DataFrame, order: str, path: str) -> None:
    """Write the ``text`` column to a new file at ``path``, sorted by ``order`` ascending, nulls first.

    Each task sorts and writes one range partition. On a shared mount, tasks then copy the part
    files to their offsets in the output file. Other filesystems allow only one writer per file, so
    the part files are streamed into it sequentially through a small buffer.
    """
    spark = lines.sparkSession
    staging_dir = new_scratch_path(lines.sparkSession)
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    lines.repartitionByRange(order).sortWithinPartitions(order).select(
        "text"
    ).write.text(staging_dir)
    parts = sorted(
        files.glob_paths(spark, f"{staging_dir}/part-*"),
        key=lambda part: (len(part), part),
    )
    path = files.qualify_path(spark, path)
    if all(uri.startswith(_MOUNTED) for uri in (path, *parts)):
        _copy_to_offsets(spark, parts, path)
    else:
        files.concatenate_files(spark, parts, path)


def _copy_to_offsets(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    target = Path(path.removeprefix(_MOUNTED))
    target.parent.mkdir(parents=True, exist_ok=True)
    target.touch(exist_ok=False)
    offsets = accumulate((files.size(spark, part) for part in parts), initial=0)
    offsets_df = create_small_df(
        spark, list(zip(parts, offsets)), "part string, offset long"
    )
    offsets_df.foreachPartition(partial(_copy_parts, str(target)))


def _copy_parts(path: str, placed: Iterator[Row]) -> None:
    for part, offset in placed:
        with open(part.removeprefix(_MOUNTED), "rb") as source, open(
            path, "r+b"
        ) as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)
