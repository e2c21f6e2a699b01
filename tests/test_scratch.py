"""Tests for where intermediate results are stored and that cleanup preserves unrelated files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import write_file
from tillroll import scratch


def mock_cluster_session(conf: dict):
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_requires_checkpoint_dir():
    assert (
        scratch.shared_folder(mock_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_cluster_session({}))


def test_materialized_rows_are_read_from_the_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_cleanup_after_failure_removes_only_the_temporary_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    write_file(tmp_path / "theirs", ["keep"])
    with pytest.raises(InterruptedError), scratch.temporary_scratch_folder(
        spark
    ) as scratch_dir:
        write_file(Path(scratch_dir, "ours"), ["drop"])
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
