"""Load a table through staging files.

Staging computes the input exactly once. This helps when the input is expensive and the table is
clustered, since range partitioning reads its input twice. If retained, the staged files also
serve as a record of the load.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stowage import folders
from stowage.errors import StagingError
from stowage.scratch import get_shared_folder
from stowage.sinks import orc
from stowage.sinks.commands import writing

FORMATS = ("parquet", "orc", "avro")


@dataclass(frozen=True)
class Staging:
    """Staging configuration for a load.

    :param folder: parent folder in which each load creates a temporary subfolder. Defaults to
        the cluster's shared folder.
    :param format: ``parquet``, ``orc`` or, if its Spark module is installed, ``avro``. ORC files
        store dates and timestamps as epoch days and microseconds to preserve their exact values.
    :param keep: write directly to ``folder``, which must not exist, and retain the files.
    """

    folder: str | None = None
    format: str = "parquet"
    keep: bool = False

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise StagingError(
                f"unknown staging format {self.format!r}; use one of {FORMATS}"
            )
        if self.keep and self.folder is None:
            raise StagingError("a stage that is kept needs a folder")


def _write_and_read(df: DataFrame, path: str, file_format: str) -> DataFrame:
    spark = df.sparkSession
    output_df = orc.times_to_numbers(df) if file_format == "orc" else df
    try:
        with writing(spark):
            output_df.write.format(file_format).save(path)
    except AnalysisException as exc:
        if "Failed to find data source" not in str(exc):
            raise
        raise StagingError(
            f"this cluster lacks the spark-{file_format} module"
        ) from exc
    staged_df = spark.read.load(
        path, file_format, output_df.schema, pathGlobFilter=f"*.{file_format}"
    )
    return (
        orc.numbers_to_times(staged_df, df.schema)
        if file_format == "orc"
        else staged_df
    )


@contextmanager
def staged(df: DataFrame, staging: Staging | None) -> Iterator[DataFrame]:
    """Stage ``df`` and yield the data read back, or yield ``df`` itself if ``staging`` is None."""
    spark = df.sparkSession
    if staging is None:
        yield df
    elif staging.keep:
        if folders.exists(spark, staging.folder):
            raise StagingError(f"the staging path {staging.folder} exists already")
        yield _write_and_read(df, staging.folder, staging.format)
    else:
        temp_folder = folders.ManagedFolder(
            spark, staging.folder or get_shared_folder(spark), "stage"
        )
        with closing(temp_folder):
            yield _write_and_read(df, f"{temp_folder.path}/rows", staging.format)
