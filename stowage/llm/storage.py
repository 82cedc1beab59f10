"""Materialize intermediate results as Parquet in the shared folder, to survive executor loss."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from stowage.folders import ManagedFolder
from stowage.scratch import scratch_path, get_shared_folder, unique_name
from stowage.session import scoped_setting

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and return the stored copy, which is valid until ``drop_scratch``."""
    return _materialize(df, scratch_path(df.sparkSession, "stored"))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, deleting the now unneeded shuffle files."""
    with scoped_setting(df.sparkSession, _REMOVE_SHUFFLE_FILES, "true"):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager for temporary tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ManagedFolder(spark, get_shared_folder(spark), "workspace")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(
        self, kind: type | None, exc_value: object, traceback: TracebackType | None
    ) -> None:
        self._folder.close()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return the stored copy."""
        return _materialize(df, f"{self._folder.path}/{unique_name('table')}")

    def store_and_count(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Return the stored copy and its row count, counting only ``condition`` matches if given."""
        observation = Observation()
        row_count = count_if(lit(True) if condition is None else condition).alias(
            "rows"
        )
        return self.store(df.observe(observation, row_count)), observation.get["rows"]
