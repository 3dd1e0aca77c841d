from pathlib import Path

from pyspark import SparkFiles, cloudpickle

from peerlens.llm import storage


def test_storage_module_is_picklable():
    assert cloudpickle.loads(cloudpickle.dumps(storage)).open_file


def test_settle_removes_shuffle_files_without_changing_session_conf(spark, monkeypatch):
    def list_shuffle_files():
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    def checkpoint_spy(df):
        assert spark.conf.get(storage._SHUFFLE_CLEANUP_CONF) == "false"
        return original_checkpoint(df)

    original_checkpoint = storage.checkpoint
    files_before = list_shuffle_files()
    expected_df = original_checkpoint(spark.range(100).repartition(3))
    assert list_shuffle_files() - files_before

    monkeypatch.setattr(storage, "checkpoint", checkpoint_spy)
    files_before = list_shuffle_files()
    actual_df = storage.settle(spark.range(100).repartition(3))
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert not list_shuffle_files() - files_before
