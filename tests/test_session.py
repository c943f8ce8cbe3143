"""Where job work folders go: the shared checkpoint folder, never a machine-local one on a cluster."""

import pytest

from voxelmill.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Stands in for a session on a cluster, which a local test run cannot start."""

    def __init__(self, master, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, folder)


def test_cluster_session_uses_its_shared_folder():
    spark = _Session("spark://head:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt"})
    assert checkpoint_root(spark) == "hdfs://nn/shared/ckpt"


def test_cluster_session_falls_back_to_the_context_folder():
    spark = _Session("yarn", folder="hdfs://nn/shared/ctx")
    assert checkpoint_root(spark) == "hdfs://nn/shared/ctx"


def test_cluster_session_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_local_session_without_a_folder_gets_one():
    spark = _Session("local[2]")
    folder = checkpoint_root(spark)
    assert folder and spark.sparkContext.getCheckpointDir() == folder
    assert spark.conf.get("spark.checkpoint.dir") == folder
