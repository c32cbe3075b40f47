"""Tests for scratch directory resolution and its safeguards on clusters."""

from unittest.mock import Mock

import pytest

from starhouse import scratch


def session_without_checkpoints(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df, row_count = scratch.materialize_counted(spark.range(5))
    assert row_count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session_without_checkpoints(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_checkpoints("local[2]")
    root = scratch.get_scratch_root(session)
    assert root.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(root)
