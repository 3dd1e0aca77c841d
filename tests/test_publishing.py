"""Tests for atomic replacement of tables and releases under failures and concurrent writes."""

from contextlib import ExitStack

import pytest
from pyspark.errors import PySparkException
from peerlens.plans.publishing import (
    read_current_release,
    publish,
    select_top_providers,
)
from peerlens.sources import exports, versions
from peerlens.sources.tables import read_table, write_table


def scores(spark, n_rows, score_expr="double(id % 7)"):
    return spark.range(n_rows).selectExpr(
        "id AS provider_id", f"{score_expr} AS fraud_score", "0 AS label"
    )


def make_failing_df(spark):
    return scores(spark, 900, "if(id = 899, raise_error('lost'), 1D)")


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    path = str(tmp_path / "scores")
    with pytest.raises(PySparkException, match="lost"):
        write_table(make_failing_df(spark), path)
    with pytest.raises(FileNotFoundError, match="not finished"):
        read_table(spark, path)
    first_version = write_table(scores(spark, 5), path)
    with pytest.raises(PySparkException, match="lost"):
        write_table(make_failing_df(spark), path)
    snapshot_df = read_table(spark, path)
    write_table(snapshot_df.filter("provider_id < 2"), path)
    assert (snapshot_df.count(), read_table(spark, path).count()) == (5, 2)
    assert (
        len(superseded := versions.superseded_versions(spark, path)) == 3
        and first_version in superseded
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    exports.write_csv(scores(spark, 5), str(tmp_path))
    with pytest.raises(PySparkException, match="lost"):
        exports.write_csv(make_failing_df(spark), str(tmp_path))
    assert exports.read_csv(spark, str(tmp_path), scores(spark, 0).schema).count() == 5


def test_unversioned_table_stays_current_until_new_version_is_committed(
    spark, tmp_path
):
    path = str(tmp_path / "plain")
    scores(spark, 5).write.parquet(path)
    with versions.new_version(spark, path) as version_dir:
        scores(spark, 9).write.parquet(version_dir)
        assert read_table(spark, path).count() == 5
    assert read_table(spark, path).count() == 9


def test_concurrent_writes_resolve_to_last_started_version(spark, tmp_path):
    with versions.new_version(spark, str(tmp_path)) as slow_writer_dir:
        write_table(scores(spark, 2), str(tmp_path))
        scores(spark, 9).write.parquet(slow_writer_dir)
    assert read_table(spark, str(tmp_path)).count() == 2


def test_release_publishes_both_tables_atomically(spark, tmp_path):
    path = str(tmp_path / "published")
    counts_during_publish = []

    def get_row_counts():
        return [df.count() for df in read_current_release(spark, path)]

    def record_counts_and_fail(_):
        counts_during_publish.append(get_row_counts())
        return select_top_providers(make_failing_df(spark))

    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        get_row_counts()
    publish(scores(spark, 3, "nullif(double(id % 2), 0)"), path)
    with pytest.raises(PySparkException, match="lost"):
        publish(scores(spark, 500), path, record_counts_and_fail)
    assert [*counts_during_publish, get_row_counts()] == [[3, 3], [3, 3]]
    ranked = sorted(read_current_release(spark, path).with_ranks().collect())
    assert ranked == [(0, None, 0, 2), (1, 1.0, 0, 1), (2, None, 0, 3)]
    publish(scores(spark, 500), path)
    assert get_row_counts() == [500, 200]


def test_versions_are_ordered_by_start_time_before_directories_exist(spark, tmp_path):
    with ExitStack() as stack:
        paths = [
            stack.enter_context(versions.new_version(spark, str(tmp_path)))
            for _ in range(9)
        ]
    assert (
        paths == sorted(paths)
        and versions.current_version(spark, str(tmp_path)) == paths[-1]
    )
