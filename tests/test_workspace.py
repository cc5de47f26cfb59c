from unittest.mock import Mock

import pytest

from tillscope import filesystem, workspace
from tillscope.concurrency import run_concurrently


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.make_unique_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session({}))


def test_scratch_folder_cleanup_preserves_sibling_paths(spark):
    sibling_path = workspace.make_unique_path(spark, "kept")
    filesystem.write_text_file(spark, sibling_path, "kept")
    with workspace.scratch_folder(spark, "job") as scratch_dir:
        assert workspace.stage_as_parquet(spark.range(3), scratch_dir).count() == 3
    assert not filesystem.exists(spark, scratch_dir)
    assert filesystem.read_text_file(spark, sibling_path) == "kept"


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "test")
    assert run_concurrently(
        spark, [lambda: sc.getLocalProperty("purpose"), lambda: 2]
    ) == ["test", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
