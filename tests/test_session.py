"""Tests for the shared scratch directory and concurrent job execution."""

from unittest.mock import Mock

import pytest

from tidemark.session import create_scratch_path, get_checkpoint_dir, map_concurrently


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {create_scratch_path(spark, "test") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith(f"file:{spark.conf.get('spark.checkpoint.dir')}/")
        for path in paths
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_shared_dir("yarn"))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_shared_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert checkpoint_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]


def test_map_concurrently_propagates_caller_tags_for_cancellation(spark):
    spark.addTag("nightly")
    try:
        assert (
            map_concurrently(spark, lambda _: spark.getTags(), range(2))
            == [{"nightly"}] * 2
        )
    finally:
        spark.removeTag("nightly")
