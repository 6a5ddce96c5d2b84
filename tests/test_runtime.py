"""Tests for shared directories and concurrent Spark actions."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tripledger.filesystem import create_temp_folder
from tripledger.runtime import get_shared_dir, run_concurrently


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_session_requires_checkpoint_dir():
    assert get_shared_dir(session("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn", None))


def test_local_session_sets_default_checkpoint_dir():
    spark = session("local[2]", None)
    shared_dir = get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_create_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_folder(spark, str(tmp_path))


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
