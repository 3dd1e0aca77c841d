"""Tests for ranks, quantiles and joins against NumPy and pandas on skewed data with many ties."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, count, spark_partition_id

from peerlens.operators import lookup, ordering, quantiles
from peerlens.runtime import create_small_df
from tests.helpers import assert_same_rows, to_pandas, physical_plan


@pytest.fixture(scope="module")
def values():
    """Return data with tiny groups, plus a hot key and a tied value in a third of the rows each."""
    rng = np.random.default_rng(0)
    n = 3000
    return pd.DataFrame(
        {
            "id": rng.permutation(n),
            "g": [
                "single",
                "pair",
                "pair",
                *rng.choice(["hot"] * 3 + list("abcdef"), n - 3),
            ],
            "tied": np.where(rng.random(n) < 1 / 3, 0.25, rng.normal(size=n).round(1)),
            "wide": rng.choice([-1, 1], n) * 10 ** rng.uniform(-300, 300, n),
            "crowded": 1e9 + rng.integers(0, 5000, n) * 2.0**-23,
            "gappy": np.where(
                (rng.random(n) < 0.3) | (np.arange(n) < 3), np.nan, rng.random(n)
            ),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(pa.table(values)).repartition(5).cache()


def test_quantiles_are_exact_after_several_passes(rows, values, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_TO_ORDER", 8)
    monkeypatch.setattr(quantiles, "BINS_PER_BRACKET", 16)
    quantile_specs = [
        ("tied", 0.5),
        ("wide", 0.5),
        ("crowded", 0.5),
        ("gappy", 0.99),
        ("wide", 1.0),
    ]
    names, probabilities = zip(*quantile_specs)
    result = quantiles.exact_quantiles(
        rows.withColumn("v", array(*names)), "g", "v", probabilities
    )
    result = to_pandas(result).set_index("g")
    assert len(result) == values.g.nunique()
    for group, group_rows in values.groupby("g"):
        expected = [
            group_rows[name].quantile(probability)
            for name, probability in quantile_specs
        ]
        np.testing.assert_allclose(result.quantiles[group], expected, rtol=1e-15)
        assert result.quantiles[group][2] == group_rows.crowded.median()
        assert list(result.counts[group]) == [
            group_rows[name].count() for name in names
        ]


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_percentile_ranks_average_ties(rows, values, groups):
    columns = {f"{name}_share": name for name in ("tied", "wide", "crowded", "gappy")}
    result = to_pandas(
        ordering.compute_percentile_ranks(rows, "id", columns, groups), "id"
    )
    sorted_pdf = values.sort_values("id")
    for rank_col, value_col in columns.items():
        rank_input = (
            sorted_pdf.groupby(groups)[value_col] if groups else sorted_pdf[value_col]
        )
        np.testing.assert_array_equal(result[rank_col], rank_input.rank(pct=True))


def test_ranges_that_require_sorting_are_not_skewed(rows):
    bucketed_df = ordering.with_ranges(
        rows, ordering.compute_range_splits(rows, ["tied"])
    )
    range_stats = (
        to_pandas(bucketed_df).groupby("tied_range").tied.agg(["size", "nunique"])
    )
    assert (
        range_stats[range_stats["nunique"] > 1]["size"].max()
        < len(to_pandas(rows)) / 10
    )


def test_running_totals(rows):
    counts_df = rows.groupBy("g", "tied").agg(count("*").alias("n"))
    result = to_pandas(
        ordering.with_running_totals(counts_df, ["g"], "tied", ["n"]), "tied"
    )[::-1]
    assert result.n_running.equals(result.groupby("g").n.cumsum())
    assert result.n_total.equals(result.groupby("g").n.transform("sum"))


def test_row_index_is_contiguous_across_partitions(spark, rows, values):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        indexed_df, n_rows = ordering.with_row_index(rows, ["tied", "id"], "position")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert n_rows == len(values)
    assert to_pandas(indexed_df, "tied", "id").position.tolist() == list(range(n_rows))


def test_top_rows_per_group(rows, values):
    top_df = ordering.top_rows_per_group(rows, "g", "tied", "id", 7, "place")
    sorted_pdf = values.sort_values(["g", "tied", "id"], ascending=[True, False, True])
    assert (
        to_pandas(top_df, "g", "place").id.tolist()
        == sorted_pdf.groupby("g").head(7).id.tolist()
    )


def test_first_per_key_deduplicates_before_shuffle(rows, values):
    deduped_df = ordering.first_per_key(rows, "g", "id")
    assert "row_number(), 1, Partial" in physical_plan(deduped_df)
    assert (
        to_pandas(deduped_df, "g").id.tolist() == values.groupby("g").id.min().tolist()
    )


def test_large_lookup_uses_salted_join_to_distribute_hot_key(
    spark, values, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.createDataFrame(pa.table(values[["id", "g"]]))
    lookup_df = create_small_df(
        session, [("hot", 1), ("a", 2), ("unused", 3)], "g string, code int"
    )
    broadcast_df = lookup.LookupTable(lookup_df, ["g"]).attach_to(df)
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10)
    salted_df = lookup.LookupTable(lookup_df, ["g"]).attach_to(df)
    assert "SortMergeJoin" in physical_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)
    result = to_pandas(salted_df.withColumn("task", spark_partition_id()))
    assert result[result.g == "hot"].task.nunique() > 1
