"""Tests for shared scratch space, scoped session config and parallel job execution."""

from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from stowage import write_table
from stowage.errors import StowageError
from stowage.parallel import run_in_parallel
from stowage.scratch import drop_scratch, scratch_path, get_shared_folder, snapshot
from stowage.session import scoped_setting
from tests.support import assert_rows_equal, to_local_path, collect_rows

CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def make_fake_cluster_session(conf):
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(StowageError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_scratch_path_is_under_shared_folder(spark):
    assert to_local_path(scratch_path(spark, "x")).is_relative_to(
        to_local_path(get_shared_folder(spark))
    )


def test_drop_scratch_removes_scratch_data_and_keeps_shared_folder(spark, table):
    write_table(spark.range(1), table)
    scratch_dir = to_local_path(scratch_path(spark, "x")).parent
    drop_scratch(spark)
    assert not spark.catalog.tableExists(table)
    assert (scratch_dir.exists(), scratch_dir.parent.exists()) == (False, True)


def test_snapshot_is_computed_once(spark):
    snapshot_df = snapshot(spark.range(3).select(current_timestamp()))
    assert_rows_equal(snapshot_df.select("*"), collect_rows(snapshot_df))


def test_scoped_setting_is_restored_after_last_scope_exits(spark):
    first_scope, second_scope = (scoped_setting(spark, CONF_KEY, "7") for _ in range(2))
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "7"
    assert spark.conf.get(CONF_KEY) == "0"


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(3, timeout=30)
    sc = spark.sparkContext

    def run_job(index):
        barrier.wait()
        return index, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "data")
    assert run_in_parallel(spark, run_job, range(3)) == [
        (0, "data"),
        (1, "data"),
        (2, "data"),
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda x: 1 / x, [1, 0])
