"""Incrementally sync a current-state table from a raw table partitioned by arrival time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stowage.catalog import get_table, parse_table_name
from stowage.functions.times import resolve_now
from stowage.sinks.locks import table_to_change
from stowage.sinks.merge import merge_latest
from stowage.sources.tables import read_table


def sync_latest(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    version: Sequence[str],
    *,
    now: datetime | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    keep_first: Sequence[str] = (),
) -> None:
    """Upsert into ``target`` the ``source`` partitions that have closed since the last run.

    ``source`` must be partitioned by arrival time, so that a partition receives no more rows after
    its period ends. No other partitions are scanned. Rows are transformed by ``prepare`` and merged
    with ``merge_latest``. The watermark is saved in the properties of ``target`` after the merge,
    so an interrupted run can safely be retried.
    """
    partitioning = get_table(spark, source).partitioning()
    watermark_key = "stowage.synced_until." + ".".join(
        parse_table_name(spark, source.lower())
    )
    until = partitioning.start_of(partitioning.id_at(resolve_now(now)))
    with table_to_change(spark, target) as table:
        watermark = table.properties.get(watermark_key)
        since = datetime.fromisoformat(watermark) if watermark else None
        if since is None or since < until:
            incremental_df = read_table(spark, source, period=(since, until), now=now)
            merge_latest(prepare(incremental_df), target, keys, version, keep_first)
            get_table(spark, target).set_properties({watermark_key: until.isoformat()})
