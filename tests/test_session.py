from types import SimpleNamespace

import pytest

from meterworks.session import (
    checkpoint_to_shared_dir,
    make_scratch_path,
    get_checkpoint_dir,
)


def mock_session_without_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_dir("yarn"))


def test_local_mode_reuses_one_checkpoint_dir_per_session():
    session = mock_session_without_dir("local[2]")
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session) is not None


def test_checkpoints_and_scratch_paths_are_under_shared_dir(spark):
    assert checkpoint_to_shared_dir(spark.range(3)).count() == 3
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()
    first_path, second_path = (make_scratch_path(spark, "trial") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )
