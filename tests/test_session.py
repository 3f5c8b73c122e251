"""Where jobs write: the shared folder from the session, or a local one."""

from __future__ import annotations

import pytest

from newsgauge.session import new_run_dir, shared_root


class StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class StubSession:
    """A stand-in exposing only ``conf``, made up for these tests."""

    def __init__(self, values):
        self.conf = StubConf(values)


def test_named_folder_is_used():
    s = StubSession({"spark.checkpoint.dir": "hdfs://nn/shared/ck/", "spark.master": "yarn"})
    assert shared_root(s) == "hdfs://nn/shared/ck"
    assert new_run_dir(s, "job").startswith("hdfs://nn/shared/ck/newsgauge/job-")


def test_local_session_without_setting_gets_one_folder():
    s = StubSession({"spark.master": "local[2]", "spark.app.id": "local-test-1"})
    assert shared_root(s) == shared_root(s)
    assert new_run_dir(s, "a") != new_run_dir(s, "a")


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        shared_root(StubSession({"spark.master": "yarn"}))
