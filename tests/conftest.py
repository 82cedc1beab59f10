"""Shared fixtures: a local Spark session and unique scratch table names and paths."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stowage.scratch import drop_scratch, scratch_path, scratch_table
from stowage.session import get_session

SPARK_CONF = {
    # Retry failed tasks once, to mimic a cluster.
    "spark.master": "local[*, 2]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    # A large, half-hour UTC offset with DST exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Australia/Adelaide",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = get_session("stowage-tests", SPARK_CONF | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    drop_scratch(session)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample warehouse at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def table(spark: SparkSession) -> str:
    """The name of a table that does not exist yet."""
    return scratch_table(spark, "test")


@pytest.fixture
def folder(spark: SparkSession) -> str:
    """The path of a folder that does not exist yet."""
    return scratch_path(spark, "test")
