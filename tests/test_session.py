from types import SimpleNamespace

import pytest

from headroom.session import shared_dir


def session(master, app, folder=None):
    """Stands in for a session whose settings can't be changed any more."""
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: folder or default),
                           sparkContext=SimpleNamespace(master=master, applicationId=app))


def test_shared_folder_comes_from_the_setting():
    assert shared_dir(session("yarn", "a", "hdfs:///shared/")) == "hdfs:///shared"


def test_one_folder_per_local_application_where_unset():
    first = shared_dir(session("local[2]", "a"))
    assert shared_dir(session("local[2]", "a")) == first != shared_dir(session("local[2]", "b"))


def test_a_cluster_needs_the_setting():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session("yarn", "c"))
