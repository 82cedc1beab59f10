"""Row counts and byte sizes for tables, partitions and scans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from stowage.catalog import TableKind, get_table
from stowage.functions.predicates import Condition
from stowage.plans.partitioning import PARTITION_ID, TimeRange
from stowage.sources.tables import read_live_rows, read_table
from stowage.sqltext import column


@dataclass(frozen=True)
class TableStatistics:
    """Row count and byte size of a table. Both are None for views and external tables."""

    kind: TableKind
    n_rows: int | None = None
    size_bytes: int | None = None


def table_statistics(spark: SparkSession, name: str) -> TableStatistics:
    """Return a table's row count and byte size, computing them from file footers if missing.

    The statistics are saved in the catalog for later counts and Spark's join planning.
    """
    table = get_table(spark, name)
    if table.kind is not TableKind.TABLE:
        return TableStatistics(table.kind)
    if table.n_rows is None:
        spark.catalog.refreshTable(table.storage)
        spark.sql(f"ANALYZE TABLE {table.storage} COMPUTE STATISTICS")
        table = get_table(spark, name)
    return TableStatistics(table.kind, table.n_rows, table.size_bytes)


def count_rows(
    spark: SparkSession,
    name: str,
    *,
    where: Condition | None = None,
    partition: str | None = None,
    period: TimeRange | None = None,
    now: datetime | None = None,
) -> int:
    """Count the rows that a read with the same arguments would return.

    Only the columns in ``where`` are read. An unfiltered count uses catalog statistics or file
    footers, so it is allowed even on a table that requires a partition filter.
    """
    if where is not None or partition is not None or period is not None:
        df = read_table(
            spark, name, where=where, partition=partition, period=period, now=now
        )
        return df.count()
    table = get_table(spark, name)
    scheme = table.definition.partitioning
    has_expiration = scheme is not None and scheme.expiration is not None
    if (
        table.kind is TableKind.TABLE
        and table.n_rows is not None
        and not has_expiration
    ):
        return table.n_rows
    return read_live_rows(table, now).count()


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return ``partition_id``, ``expires_at`` and ``n_rows`` for each non-empty partition.

    No data columns are read. Expired partitions are included until they are dropped.
    """
    table = get_table(spark, name)
    expiry = table.partitioning().expiry()
    counts_df = table.stored_rows.groupBy(PARTITION_ID).agg(count("*").alias("n_rows"))
    partition_id = col(PARTITION_ID).alias("partition_id")
    return counts_df.select(partition_id, expiry.alias("expires_at"), "n_rows")


def observe_scan(
    df: DataFrame, size_columns: Sequence[str] = ()
) -> tuple[DataFrame, Observation]:
    """Attach row count and byte size metrics to ``df`` without an extra scan.

    After the first action on the returned DataFrame, the observation contains ``rows_read`` and,
    for each string or binary column in ``size_columns``, ``<column>_bytes``. Retried tasks are
    counted once. A downstream shuffle may re-read rows, so use staging when measuring a load into
    a partitioned or clustered table.
    """
    observation = Observation()
    size_metrics = (
        coalesce(F.sum(octet_length(column(name))), lit(0)).alias(f"{name}_bytes")
        for name in size_columns
    )
    return (
        df.observe(observation, count("*").alias("rows_read"), *size_metrics),
        observation,
    )
