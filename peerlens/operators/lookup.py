"""Skew-aware joins of a lookup table, such as group statistics, to a large DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from peerlens.runtime import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
_WORD_BYTES = 8


class LookupTable:
    """A checkpointed table with one row per key that selects its join strategy by size.

    It is broadcast only if its estimated size is within ``MAX_BROADCAST_BYTES``. Otherwise it
    uses a shuffle join, with hot keys salted to keep partitions balanced.
    Additional aggregates are computed in the same pass as the size and stored in ``figures``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **agg_exprs: str):
        row_size_sql = " + ".join(
            _estimated_size_sql(f"`{f.name}`", f.dataType) for f in df.schema
        )
        agg_exprs["n_bytes"] = f"zeroifnull(sum({row_size_sql}))"
        self.keys = list(keys)
        self.table = checkpoint(df)
        self.figures = self.table.selectExpr(
            *(f"{v} AS {k}" for k, v in agg_exprs.items())
        ).first()

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``rows``."""
        if self.figures.n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self.keys, "left")
        if rows.isStreaming:
            # A stream's keys cannot be counted up front; the micro-batch size bounds each task.
            return rows.join(self.table, self.keys, "left")
        return salted_left_join(rows, self.table, self.keys)


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join with a shuffle, salting each hot key in ``rows`` across several partitions."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    rows_per_partition = rows.count() // n_partitions + 1
    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / rows_per_partition).alias("_salts")
    )
    # Safe to broadcast: hot keys exceed the mean partition size, so they number under n_partitions.
    hot_keys = broadcast(checkpoint(salt_counts.filter("_salts > 1")))
    # Null keys never match, so their rows can be spread across all partitions.
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    n_salts = F.expr(f"coalesce(_salts, if({has_null_key}, {n_partitions}, 1))")
    salted_df = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*rows.columns), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined_df = salted_df.drop("_salts").join(
        replicated_df.drop("_salts"), [*keys, "_salt"], "left"
    )
    return joined_df.drop("_salt")


def _estimated_size_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the bytes a value occupies in a row."""
    if isinstance(kind, StringType):
        return f"{2 * _WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, ArrayType):
        elements_size_sql = f"aggregate({expr}, 0L, (total, x) -> total + {_estimated_size_sql('x', kind.elementType)})"
        return f"{3 * _WORD_BYTES} + coalesce({elements_size_sql}, 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _estimated_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in kind
        )
    return str(_WORD_BYTES)
