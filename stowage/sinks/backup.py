"""Lossless table backup and restore using a folder of CSV files."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from stowage import folders
from stowage.catalog import get_table
from stowage.operators.columns import rewrite_columns
from stowage.sinks.files import export_files
from stowage.sinks.table import write_table
from stowage.sources.external import read_files
from stowage.sources.tables import read_live_rows

_SCHEMA_FILE = "_schema.json"


def export_table(
    spark: SparkSession, name: str, folder: str, rows_per_file: int
) -> None:
    """Export a table with a flat schema to a new folder, in parallel and without a shuffle.

    Each file has a header and at most ``rows_per_file`` rows. Binary values are hex-encoded.
    Column types, metadata and descriptions are saved to ``_schema.json``, which is written last
    and so also serves as a completion marker.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    df = read_live_rows(get_table(spark, name))
    encoded_df = rewrite_columns(df, _is_binary, lambda value, _: F.hex(value))
    export_files(
        encoded_df, folder, "csv", header=True, maxRecordsPerFile=str(rows_per_file)
    )
    folders.write_text(spark, f"{folder}/{_SCHEMA_FILE}", df.schema.json())


def restore_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_column: str | None = None,
    **options: Any,
) -> None:
    """Restore a table from :func:`export_table` output, passing ``options`` to ``write_table``.

    :param file_column: the name of an extra column that records each row's source file.
    """
    schema = StructType.fromJson(
        json.loads(folders.read_text(spark, f"{folder}/{_SCHEMA_FILE}"))
    )
    csv_fields = [
        (
            StructField(f.name, StringType(), metadata=f.metadata)
            if _is_binary(f.dataType)
            else f
        )
        for f in schema
    ]
    df = read_files(spark, folder, "csv", StructType(csv_fields), header=True)
    if file_column:
        df = df.withColumn(file_column, col("_metadata.file_name"))
    df = rewrite_columns(df, _is_binary, lambda value, _: unhex(value), schema)
    write_table(df, name, **options)


def _is_binary(dtype: DataType) -> bool:
    return isinstance(dtype, BinaryType)
