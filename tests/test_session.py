"""Tests for resolving the checkpoint directory."""

from unittest.mock import Mock

import pytest

from ledgerloom.session import get_checkpoint_dir


def cluster_session(checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = cluster_session("hdfs:///shared")
    get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session(None))
