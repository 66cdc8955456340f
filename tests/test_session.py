"""Where jobs put checkpoints and outputs."""

import pytest

from vigil.session import choose_shared_root, new_run_dir, shared_dir


def test_the_setting_wins_and_a_cluster_needs_one():
    assert choose_shared_root("hdfs:///shared/ck", "file:/tmp/x", "yarn") == "hdfs:///shared/ck"
    assert choose_shared_root(None, "hdfs:///ctx", "yarn") == "hdfs:///ctx"
    assert choose_shared_root(None, None, "local[4]") is None
    with pytest.raises(RuntimeError, match="shared by the cluster"):
        choose_shared_root(None, None, "spark://master:7077")


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
