"""The shared folder follows the session's settings and never falls back on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from panelcast.session import run_dir, shared_dir


class Context:
    def __init__(self, master="local[2]", conf=None, registered=None):
        self.master, self._conf, self.registered = master, conf or {}, registered

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, path):
        self.registered = path


def session(context):
    return SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/wh/"})


def test_configured_folder_wins_and_is_registered():
    sc = Context("spark://host:1", {"spark.checkpoint.dir": "hdfs://store/ck/"})
    assert shared_dir(session(sc)) == "hdfs://store/ck" and sc.registered == "hdfs://store/ck/"


def test_registered_folder_is_used_for_written_tables():
    sc = Context("yarn", registered="hdfs://store/ck/1234")
    assert run_dir(session(sc), "panel").startswith("hdfs://store/ck/1234/panelcast/panel/")


def test_only_one_machine_may_go_without():
    assert shared_dir(session(Context())) == "file:/wh/_checkpoints"
    with pytest.raises(ValueError):
        shared_dir(session(Context("local-cluster[2,1,1024]")))
