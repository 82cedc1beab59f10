"""Scratch tables and folders on storage shared by all executors.

Scratch data is stored in one folder per application under ``spark.checkpoint.dir``, so that it
survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stowage.errors import StowageError
from stowage.folders import ManagedFolder
from stowage.sqltext import quote_literal


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, for use as a table or folder name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise StowageError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stowage-"))
    return context.getCheckpointDir()


class _ScratchState(NamedTuple):
    folder: ManagedFolder
    prefix: str
    databases: set[str]
    cached: list[DataFrame]


_state_by_application: dict[str, _ScratchState] = {}
_lock = Lock()


def _get_scratch_state(spark: SparkSession) -> _ScratchState:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _state_by_application:
            folder = ManagedFolder(spark, get_shared_folder(spark), "stowage")
            _state_by_application[app_id] = _ScratchState(
                folder, unique_name("stowage"), set(), []
            )
        return _state_by_application[app_id]


def drop_scratch(spark: SparkSession) -> None:
    """Remove this application's scratch tables, folders and caches. Call after all reads finish."""
    with _lock:
        if state := _state_by_application.pop(spark.sparkContext.applicationId, None):
            for df in state.cached:
                df.unpersist()
            for database in state.databases:
                spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
            state.folder.close()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that does not exist yet."""
    return f"{_get_scratch_state(spark).folder.path}/{unique_name(prefix)}"


def scratch_database(spark: SparkSession, label: str = "scratch") -> str:
    """Return this application's scratch database for ``label``, creating it on first use."""
    state = _get_scratch_state(spark)
    database = f"{state.prefix}_{label}"
    if not spark.catalog.databaseExists(database):
        location = quote_literal(f"{state.folder.path}/{label}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        state.databases.add(database)
    return database


def scratch_table(spark: SparkSession, prefix: str) -> str:
    """The name of a table that does not exist yet."""
    return f"{scratch_database(spark)}.{unique_name(prefix)}"


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def cached(df: DataFrame) -> DataFrame:
    """Persist ``df`` until :func:`drop_scratch` is called. Lost partitions are recomputed."""
    _get_scratch_state(df.sparkSession).cached.append(df)
    return df.persist()


def snapshot(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet and return the stored copy.

    The copy is unaffected by changes to the source and is never recomputed. Unlike a row-based
    checkpoint it is columnar, so later reads benefit from column pruning.
    """
    path = scratch_path(df.sparkSession, "snapshot")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
