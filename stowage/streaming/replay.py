"""Replay Parquet data as a stream, to backfill a table through its regular streaming job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stowage.folders import size_in_bytes
from stowage.scratch import scratch_path
from stowage.sinks.commands import writing

# Below this row count, a separate task is not worth the scheduling overhead.
_MIN_TASK_ROWS = 20_000

# Limits how much data may have to be reprocessed after a restart.
MAX_BATCH_BYTES = 64 * 2**30


def replay_files(
    spark: SparkSession,
    path: str,
    batches: int,
    columns: Sequence[str] = ("*",),
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the data at ``path`` in at least ``batches`` micro-batches, if it has that many rows.

    A micro-batch consists of whole files, so a directory with enough files is streamed in place.
    Otherwise the data is first copied into smaller files. Regardless of the total data size, a
    multi-file batch never exceeds ``max_batch_bytes``.
    """
    if batches < 1:
        raise ValueError("a stream has at least one batch")
    source_df = spark.read.parquet(path)
    selected_df = source_df.select(*columns)
    num_files = len(source_df.inputFiles())
    if num_files < max(batches, 2):
        path = _write_replay_files(selected_df, batches)
        num_files = len(
            spark.read.schema(selected_df.schema).parquet(path).inputFiles()
        )
    if (total_bytes := size_in_bytes(spark, path)) > max_batch_bytes:
        rate_limit = {
            "maxBytesPerTrigger": max(1, min(max_batch_bytes, total_bytes // batches))
        }
    else:
        rate_limit = {"maxFilesPerTrigger": _files_per_batch(num_files, batches)}
    reader = spark.readStream.options(**rate_limit)
    return reader.schema(selected_df.schema).parquet(path).select(*columns)


def _write_replay_files(df: DataFrame, batches: int) -> str:
    """Write files sized to give each batch one file per core, and return their directory."""
    spark = df.sparkSession
    rows_per_batch = max(df.count() // batches, 1)
    rows_per_task = max(
        rows_per_batch // spark.sparkContext.defaultParallelism, _MIN_TASK_ROWS
    )
    output_dir = scratch_path(spark, "replay")
    with writing(spark):
        df.write.option(
            "maxRecordsPerFile", min(rows_per_batch, rows_per_task)
        ).parquet(output_dir)
    return output_dir


def _files_per_batch(num_files: int, batches: int) -> int:
    """Return the files per batch, rounded up unless that would leave the last batch empty."""
    batch_size = math.ceil(num_files / batches)
    return (
        batch_size if batch_size * (batches - 1) < num_files else max(batch_size - 1, 1)
    )
