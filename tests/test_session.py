"""Where jobs put their files: the configured shared folder, never a local one on a cluster."""

import pytest

from trendlens.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    # A stand-in exposing only what shared_dir reads.
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_wins():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert shared_dir(s) == "hdfs:///shared/ck"


def test_context_folder_is_used():
    assert shared_dir(_Session("yarn", checkpoint="hdfs:///checkpoints/jobs")) == "hdfs:///checkpoints/jobs"


def test_local_mode_takes_a_temporary_folder():
    s = _Session("local[4]")
    path = shared_dir(s)
    assert path and s.sparkContext.checkpoint == path


def test_cluster_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))
