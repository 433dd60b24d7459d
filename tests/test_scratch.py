"""Tests that intermediate results use shared storage and each scope deletes only its own data."""

import pytest

from quayside import QuaysideError, storage


def patch_checkpoint_dir(monkeypatch, spark, checkpoint_dir):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: checkpoint_dir)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)


def test_scratch_scope_deletes_only_data_written_in_scope(monkeypatch, spark, tmp_path):
    df = spark.range(3)
    patch_checkpoint_dir(monkeypatch, spark, str(tmp_path))
    unscoped_df = storage.materialize(df)
    with storage.scratch_scope():
        storage.materialize(df)
        assert len(list(tmp_path.glob("quayside/*"))) == 2
    assert len(list(tmp_path.glob("quayside/*"))) == 1
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster(monkeypatch, spark):
    patch_checkpoint_dir(monkeypatch, spark, None)
    assert storage.create_scratch_folder(spark).path.startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(QuaysideError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(spark)
