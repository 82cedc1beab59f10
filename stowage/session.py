"""Spark session settings. The library runs in any session but is tuned for these defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def bytes_per_task(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@dataclass
class _ConfOverride:
    own_value: str | None
    users: int = 0


_overrides: dict[tuple[SparkSession, str], _ConfOverride] = {}
_lock = Lock()


@contextmanager
def scoped_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a setting, restoring it when the last thread using the override exits its block.

    The override is visible to all threads sharing the session, so use this only for settings
    that affect performance or encoding, never results.
    """
    with _lock:
        if (spark, key) not in _overrides:
            original_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _overrides[spark, key] = _ConfOverride(original_value)
        override = _overrides[spark, key]
        override.users += 1
    try:
        yield
    finally:
        with _lock:
            override.users -= 1
            if not override.users:
                del _overrides[spark, key]
                _restore_conf(spark, key, override.own_value)


def _restore_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, instead of one per file or partition."""
    tasks = str(spark.sparkContext.defaultParallelism)
    return scoped_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks
    )


def packed_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack more small files into each task by lowering Spark's default 4 MB file open cost.

    A task still reads at most ``spark.sql.files.maxPartitionBytes``, and the files are still
    distributed across all cores.
    """
    return scoped_setting(spark, "spark.sql.files.openCostInBytes", "64k")
