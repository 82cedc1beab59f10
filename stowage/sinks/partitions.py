"""Partition-level operations: dynamic overwrite, compaction and expiration."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stowage.plans.layout import arrange, repartition_for_write
from stowage.plans.partitioning import PARTITION_ID, TimeRange
from stowage.sinks import commands
from stowage.sinks.locks import table_to_change
from stowage.sinks.pending import pending_rows
from stowage.sinks.table import conform_to_table, replace_stored_rows
from stowage.sinks.versions import drop_previous_version


def overwrite_partitions(df: DataFrame, name: str, now: datetime | None = None) -> None:
    """Overwrite every partition for which ``df`` has rows. The operation is idempotent."""
    with table_to_change(df.sparkSession, name) as table:
        table.partitioning()
        output_df = arrange(conform_to_table(df, table, now), table.definition)
        with pending_rows(output_df, table) as pending:
            pending.replace_partitions()


def compact_partitions(
    spark: SparkSession, name: str, period: TimeRange | None = None
) -> None:
    """Compact the partitions that overlap ``period``, or the whole table if it is None.

    Each append writes its own files and is clustered independently. Compaction merges the small
    files and reclusters each partition using the table's layout. An unpartitioned table is
    treated as a single partition. New files are fully written before a partition is switched to
    them, so an interruption loses no data.
    """
    with table_to_change(spark, name) as table:
        df, definition = table.stored_rows, table.definition
        if period is not None:
            df = df.where(table.partitioning().overlapping(period))
        if definition.partitioning is None:
            replace_stored_rows(repartition_for_write(df, definition), table)
        else:
            with pending_rows(repartition_for_write(df, definition), table) as pending:
                pending.replace_partitions()


def set_expiration(
    spark: SparkSession, name: str, expiration: timedelta | None
) -> None:
    """Set a table's partition retention period. None disables expiration."""
    _update_partition_settings(spark, name, expiration=expiration)


def set_filter_required(spark: SparkSession, name: str, required: bool) -> None:
    """Set whether reads of a table require a partition filter."""
    _update_partition_settings(spark, name, require_filter=required)


def expire_partitions(
    spark: SparkSession, name: str, now: datetime | None = None
) -> list[str]:
    """Drop expired partitions and return their ids, without reading any rows.

    If any have expired, the previous version retained for in-flight reads is dropped too.
    """
    with table_to_change(spark, name) as table:
        last_expired_id = table.partitioning().last_expired_id(now)
        if last_expired_id is None:
            return []
        partitions = spark.sql(f"SHOW PARTITIONS {table.storage}").collect()
        ids = (row.partition.removeprefix(f"{PARTITION_ID}=") for row in partitions)
        expired_ids = sorted(
            pid for pid in ids if pid.isdigit() and pid <= last_expired_id
        )
        if expired_ids:
            drop_previous_version(table)
            commands.drop_partitions(spark, table.storage, expired_ids)
        return expired_ids


def _update_partition_settings(spark: SparkSession, name: str, **settings: Any) -> None:
    with table_to_change(spark, name) as table:
        partitioning = replace(table.partitioning(), **settings)
        table.set_properties(
            replace(table.definition, partitioning=partitioning).to_properties()
        )
