"""Read-only access to data outside the warehouse. Files are read in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowage.catalog import get_table
from stowage.folders import qualify_path
from stowage.formats import read_options


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a file or folder. Pass a schema for CSV and JSON to avoid a schema inference scan.

    Each CSV file is read by a single task because values may contain line breaks. If none do, pass
    ``multiLine=False`` to make large files splittable. The line separator is a line feed unless
    ``lineSep`` is set.
    """
    return spark.read.load(
        path, file_format, schema, **(read_options(file_format) | options)
    )


def declare_external(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str | bool,
) -> None:
    """Register files as an external table, with the same read options as :func:`read_files`.

    Folders named ``column=value`` become partitions. Partitions created later must be added with
    ``REPAIR TABLE``, and new files become visible after ``REFRESH TABLE``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    settings = read_options(file_format) | {
        key: str(value) for key, value in options.items()
    }
    spark.catalog.createTable(
        name, qualify_path(spark, path), file_format, schema, **settings
    )
    if get_table(spark, name).has_partitions:
        spark.catalog.recoverPartitions(name)
