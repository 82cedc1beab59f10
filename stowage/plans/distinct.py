"""Deduplicate rows in the same shuffle that distributes table partitions to write tasks.

``distinct`` spreads each table partition over all tasks, so a second shuffle is needed to regroup
it. Duplicates always share a table partition, so this module allocates tasks to each partition in
proportion to its size and routes rows by a full-row hash, co-locating duplicates in one write task.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from stowage.errors import reporting_rejections
from stowage.plans.partitioning import PARTITION_ID
from stowage.scratch import unique_name
from stowage.session import bytes_per_task
from stowage.sqltext import column, quote

# Distinct rows hash evenly across buckets, so an oversized bucket signals a heavily duplicated row.
_BUCKETS = 64

_TASK_ALLOCATION_SCHEMA = pa.schema(
    {
        "period": pa.int64(),
        "first_task": pa.int32(),
        "n_tasks": pa.int32(),
        "skewed": pa.bool_(),
    }
)


def distinct_by_partition(df: DataFrame) -> DataFrame:
    """Deduplicate rows, giving each task one table partition or an even split of a large one.

    ``df`` is scanned once up front to estimate partition sizes. If the duplicates of a single row
    would overload a task, that skewed partition is read separately and passed through
    ``distinct`` first, which removes duplicates map-side before the shuffle.
    """
    task_col = unique_name("task")
    row_num_col = unique_name("copy")
    allocations = _allocate_tasks(df)
    allocation_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(allocations, _TASK_ALLOCATION_SCHEMA)
    )
    joined_df = df.join(
        broadcast(allocation_df),
        _numeric_partition_id(df) == allocation_df["period"],
        "left",
    )
    task_id = allocation_df["first_task"] + pmod(
        _row_hash(df), allocation_df["n_tasks"]
    ).cast("int")
    select_cols = [df["*"], coalesce(task_id, lit(0)).alias(task_col)]
    if any(allocation["skewed"] for allocation in allocations):
        is_skewed = allocation_df["skewed"].eqNullSafe(True)
        deduped_skewed_df = joined_df.where(is_skewed).select(select_cols).distinct()
        assigned_df = (
            joined_df.where(~is_skewed).select(select_cols).union(deduped_skewed_df)
        )
    else:
        assigned_df = joined_df.select(select_cols)
    shuffled_df = assigned_df.repartitionById(
        max(sum(allocation["n_tasks"] for allocation in allocations), 1), task_col
    )

    # The writer sorts by partition anyway. A window reuses that sort, whereas an aggregation
    # would buffer the task's rows in memory a second time.
    dedup_keys = [
        PARTITION_ID,
        *(name for name in shuffled_df.columns if name != PARTITION_ID),
    ]
    dedup_window = Window.partitionBy(*map(column, dedup_keys)).orderBy(task_col)
    return (
        shuffled_df.withColumn(row_num_col, row_number().over(dedup_window))
        .where(f"{row_num_col} = 1")
        .drop(task_col, row_num_col)
    )


def _allocate_tasks(df: DataFrame) -> list[dict]:
    """Allocate a range of task IDs to each table partition and flag skew caused by duplicates."""
    task_bytes = bytes_per_task(df.sparkSession)
    by_bucket = df.groupBy(
        _numeric_partition_id(df).alias("period"), pmod(_row_hash(df), lit(_BUCKETS))
    )
    bucket_sizes_df = by_bucket.agg(F.sum(_estimate_row_bytes(df)).alias("size"))
    with reporting_rejections():
        partition_stats = (
            bucket_sizes_df.groupBy("period")
            .agg(F.sum("size"), F.max("size"))
            .collect()
        )
    allocations, first_task = [], 0
    for partition_id, total_bytes, max_bucket_bytes in partition_stats:
        n_tasks = math.ceil(total_bytes / task_bytes)
        is_skewed = max_bucket_bytes - total_bytes / _BUCKETS > task_bytes / 2
        allocations.append(
            {
                "period": partition_id,
                "first_task": first_task,
                "n_tasks": n_tasks,
                "skewed": is_skewed,
            }
        )
        first_task += n_tasks
    return allocations


def _numeric_partition_id(df: DataFrame) -> Column:
    """Return the partition ID as a long, or 0 for rows with no partition time."""
    return coalesce(df[PARTITION_ID].cast("long"), lit(0))


def _row_hash(df: DataFrame) -> Column:
    return xxhash64(*(df[quote(name)] for name in df.columns))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size as 8 bytes per column plus its variable-length values."""
    lengths = (
        coalesce(octet_length(column(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, (BooleanType, DatetimeType, NumericType))
    )
    return sum(lengths, lit(8 * len(df.columns)).cast("long"))
