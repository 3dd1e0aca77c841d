"""Exact ranks, running totals and top-k selection without moving a whole group into one task.

A window partitioned by group sorts each group in a single task. These operators instead split
the values into ranges with similar row counts, sort each range independently, and add offsets
from a small table of per-range totals. Split points only affect load balancing; results are exact.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    posexplode,
    rank,
    shiftright,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from peerlens.operators.lookup import LookupTable
from peerlens.runtime import checkpoint, get_shuffle_partitions

RANGES_PER_TASK = 4
MIN_RANGES = 256
TOP_K_BUCKETS = 256
_ROW_ID_BITS = 33


def compute_range_splits(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Compute split points that divide each column into ranges much smaller than a partition."""
    n_ranges = max(
        RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MIN_RANGES
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    return dict(
        zip(columns, rows.approxQuantile(list(columns), probabilities, 0.5 / n_ranges))
    )


def with_ranges(rows: DataFrame, splits: Mapping[str, Iterable[float]]) -> DataFrame:
    """Add ``<column>_range``: the ascending index of the range containing the value, or null.

    Each split point gets its own range, which isolates high-frequency values.
    """
    input_cols = [f"_point{i}" for i in range(len(splits))]
    bucket_cols = [f"_bucket{i}" for i in range(len(splits))]
    bucketizer = Bucketizer(
        splitsArray=[range_edges(column_splits) for column_splits in splits.values()],
        inputCols=input_cols,
        outputCols=bucket_cols,
        handleInvalid="keep",
    )
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
    rows = rows.selectExpr(
        "*",
        *(
            f"`{name}` + 0D AS {input_col}"
            for name, input_col in zip(splits, input_cols)
        ),
    )
    return bucketizer.transform(rows).selectExpr(
        f"* EXCEPT ({', '.join(input_cols + bucket_cols)})",
        *(
            f"int({bucket_col}) AS `{name}_range`"
            for name, bucket_col in zip(splits, bucket_cols)
        ),
    )


def range_edges(splits: Iterable[float]) -> list[float]:
    """Return sorted range boundaries, where range ``i`` is ``[edges[i], edges[i + 1])``."""
    edges = {-math.inf, 0.0, math.inf}
    for split in filter(math.isfinite, splits):
        edges.update((split, math.nextafter(split, math.inf)))
    return sorted(edges)


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add per-group sums ``<weight>_running`` (by descending ``order_col``) and ``<weight>_total``.

    ``order_col`` must be unique within each group. ``rows`` is scanned three times, so checkpoint
    it first if it is expensive to compute.
    """
    bucketed_df = with_ranges(rows, compute_range_splits(rows, [order_col]))
    bucketed_df = bucketed_df.withColumnRenamed(f"{order_col}_range", "_range")
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy(desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
        .select(
            *group_cols,
            "_range",
            *(
                zeroifnull(F.sum(w).over(offset_window)).alias(f"{w}_running")
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols),
        )
    )
    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = bucketed_df.withColumns(
        {f"_{w}": F.sum(w).over(running_window) for w in weight_cols}
    )
    return (
        LookupTable(offsets, [*group_cols, "_range"])
        .attach_to(partial_sums)
        .withColumns(
            {f"{w}_running": col(f"{w}_running") + col(f"_{w}") for w in weight_cols}
        )
        .drop("_range", *(f"_{w}" for w in weight_cols))
    )


def compute_percentile_ranks(
    rows: DataFrame,
    key_col: str,
    columns: Mapping[str, str],
    group_cols: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute percentile ranks (ascending rank / group count) for each unique ``key_col``.

    ``columns`` maps output names to input columns. Ties get their average rank. Nulls are not
    counted and get a null rank; all-null rows are dropped unless ``carry`` lists passthrough
    columns. Group keys must not be null. All columns are ranked in the same two shuffles.
    """
    input_cols = list(columns.values())
    passthrough_df = rows.select(key_col, *carry)
    rows = rows.select(key_col, *group_cols, *input_cols)
    rows = with_ranges(rows, compute_range_splits(rows, input_cols))
    structs_sql = ", ".join(
        f"named_struct('_slot', {col_index}, '_range', `{input_col}_range`, '_value', double(`{input_col}`))"
        for col_index, input_col in enumerate(input_cols)
    )
    unpivoted_df = rows.select(
        key_col, *group_cols, expr(f"inline(array({structs_sql}))")
    ).filter("_value IS NOT NULL")

    range_keys = ["_range", "_slot", *group_cols]
    column_window = Window.partitionBy("_slot", *group_cols)
    range_stats = (
        unpivoted_df.groupBy(*range_keys)
        .agg(expr("count(*) AS _size"), expr("min(_value) = max(_value) AS _all_equal"))
        .select(
            *range_keys,
            expr("if(_all_equal, _size, NULL) AS _ties"),
            (F.sum("_size").over(column_window.orderBy("_range")) - col("_size")).alias(
                "_below"
            ),
            F.sum("_size").over(column_window).alias("_n"),
        )
    )
    # A range of equal values needs no sorting, so its rows can be salted across partitions.
    salt_sql = f"if(_ties IS NULL, 0, pmod(hash(`{key_col}`), {get_shuffle_partitions(rows.sparkSession)}))"
    unpivoted_df = (
        LookupTable(range_stats, range_keys)
        .attach_to(unpivoted_df)
        .selectExpr("*", f"{salt_sql} AS _lane")
    )

    range_window = Window.partitionBy(*range_keys, "_lane").orderBy("_value")
    min_plus_max_rank = rank().over(range_window) + count("*").over(range_window)
    ranks_df = unpivoted_df.withColumn("_twice_rank", min_plus_max_rank).selectExpr(
        f"`{key_col}`",
        "_slot",
        "(_below + coalesce(_ties + 1, _twice_rank) / 2) / _n AS _share",
    )
    pivot_cols = (
        expr(f"max(if(_slot = {i}, _share, NULL)) AS `{c}`")
        for i, c in enumerate(columns)
    )
    if carry:
        ranks_df = ranks_df.unionByName(passthrough_df, allowMissingColumns=True)
    passthrough_cols = (any_value(name, True).alias(name) for name in carry)
    # A key's values span partitions, so partial aggregation would only widen the shuffled rows.
    return (
        ranks_df.repartition(key_col)
        .groupBy(key_col)
        .agg(*passthrough_cols, *pivot_cols)
    )


def with_row_index(
    rows: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index by a unique sort key; return the DataFrame and its row count."""
    sorted_df = checkpoint(
        rows.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_row_id", monotonically_increasing_id())
    )
    # The upper bits of a row id hold the partition id; the lower bits hold the index within it.
    partition_id = shiftright("_row_id", _ROW_ID_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(p, 0)
            for p in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    indexed_df = sorted_df.withColumn(
        output_col, partition_offset + col("_row_id") % 2**_ROW_ID_BITS
    )
    return indexed_df.drop("_row_id"), offsets[-1]


def top_rows(
    rows: DataFrame, order_col: str, key_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the ``k`` rows with the largest ``order_col``, ranked from 1 in a leading ``rank_col``.

    Nulls sort last, and ties are broken by the unique ``key_col``.
    """
    sort_struct = expr(
        f"struct(`{order_col}` IS NULL, -`{order_col}`, `{key_col}`, struct(*) AS row)"
    )
    top_k_df = (
        rows.orderBy(desc(order_col), key_col)
        .limit(k)
        .select(sort_struct.alias("entry"))
    )
    ranked_df = top_k_df.select(posexplode(sort_array(collect_list("entry"))))
    return ranked_df.selectExpr(f"pos + 1 AS `{rank_col}`", "col.row.*")


def top_rows_per_group(
    rows: DataFrame, group_col: str, order_col: str, key_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``k`` rows, ranked as in :func:`top_rows`, with ``rank_col`` last.

    Input partitions are assigned to buckets that each keep a local top ``k``, so the final stage
    reads at most ``k`` rows per bucket, regardless of group size.
    """
    bucketed_df = rows.withColumn("_lane", spark_partition_id() % TOP_K_BUCKETS)
    for partition_cols in ([group_col, "_lane"], [group_col]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(order_col), key_col)
        )
        bucketed_df = bucketed_df.withColumn(rank_col, row_number).filter(
            col(rank_col) <= k
        )
    return bucketed_df.drop("_lane")


def first_per_key(rows: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``. Null keys form one group.

    Spark plans this as a partial window group limit before the shuffle: each input task emits one
    row per key, so even heavily skewed keys do not cause shuffle skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")
