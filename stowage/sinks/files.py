"""Exporting DataFrames as files for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stowage.errors import reject
from stowage.formats import write_options
from stowage.sinks.commands import writing
from stowage.sinks.orc import reject_unsafe_times
from stowage.sqltext import column


def export_files(
    df: DataFrame,
    path: str,
    file_format: str,
    *,
    single_file: bool = False,
    **options: str | bool,
) -> None:
    """Write ``df`` to a new folder, failing if any value would not round-trip.

    Reading the files in name order preserves the row order of ``df``. With ``single_file``, rows
    are still computed in parallel but are written by one task, in no particular order; use it
    for results that will be opened manually, not for large tables.
    """
    if file_format == "csv" and len(df.columns) == 1 and not options.get("nullValue"):
        df = _guard_against_blank_lines(df)
    if file_format == "orc":
        df = reject_unsafe_times(df)
    output_df = df.repartition(1) if single_file else df
    with writing(df.sparkSession):
        output_df.write.save(
            path, file_format, **(write_options(file_format) | options)
        )


def _guard_against_blank_lines(df: DataFrame) -> DataFrame:
    """Reject nulls in a single-column CSV, since Spark silently drops the resulting blank lines."""
    (name,) = df.columns
    null_error = reject(
        "a null in the only column of a CSV file needs the option nullValue"
    )
    return df.select(coalesce(column(name), null_error).alias(name))
