"""Helpers for building and comparing DataFrames, plus single-machine reference ranking metrics."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from peerlens.runtime import create_small_df
from peerlens.schema import Field
from peerlens.sources.raw import raw_schema


def make_raw_df(
    spark: SparkSession, fields: Sequence[Field], *records: dict
) -> DataFrame:
    """Build a raw DataFrame from partial records; ``row_ord`` defaults to each record's index."""
    schema = raw_schema(fields)
    rows = [
        tuple(map(({"row_ord": i} | r).get, schema.names))
        for i, r in enumerate(records)
    ]
    return create_small_df(spark, rows, schema.toDDL())


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Sequence
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = create_small_df(
        spark, list(enumerate(texts)), "i int, text string"
    ).repartition(2)
    return [row[1] for row in sorted(df.select("i", function(df.text)).collect())]


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
):
    """Assert equal column names, types and rows, ignoring row order; floats use a relative tolerance."""
    tables = [t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)]
    actual_fields, expected_fields = (
        [(field.name, field.type.id) for field in t.schema] for t in tables
    )
    assert actual_fields == expected_fields, f"{actual_fields} != {expected_fields}"
    assert len(tables[0]) == len(
        tables[1]
    ), f"{len(tables[0])} rows != {len(tables[1])} rows"
    schema = tables[0].schema
    float_cols = [field.name for field in schema if pa.types.is_floating(field.type)]
    key_cols = [
        f.name
        for f in schema
        if f.name not in float_cols and not pa.types.is_nested(f.type)
    ]
    left, right = (
        t.sort_by([(name, "ascending") for name in key_cols + float_cols])
        for t in tables
    )
    for name in schema.names:
        if name in float_cols:
            assert left[name].is_null() == right[name].is_null(), name
            np.testing.assert_allclose(
                left[name],
                right[name],
                rtol=tolerance,
                atol=tolerance / 1000,
                err_msg=name,
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), name


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with every physical plan run in the block, including checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().lastOption()
        return latest.get().executionId() if latest.isDefined() else -1

    previous_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def pairwise_auroc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def reference_average_precision(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def track_bincount_sizes(monkeypatch) -> list[int]:
    """Patch ``np.add.at`` and ``np.bincount`` to record each call's input size in the returned list."""
    sizes = []
    original_add = np.add
    original_bincount = np.bincount

    def spy_add_at(totals, indices, weights):
        sizes.append(len(indices))
        original_add.at(totals, indices, weights)

    def spy_bincount(indices, *args, **kwargs):
        sizes.append(len(indices))
        return original_bincount(indices, *args, **kwargs)

    monkeypatch.setattr(np, "add", Mock(wraps=original_add, at=spy_add_at))
    monkeypatch.setattr(np, "bincount", spy_bincount)
    return sizes
