"""Idempotent appends that can be retried without duplicating rows."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowage.catalog import Table, find_table, get_table
from stowage.errors import OutOfOrderLoadError
from stowage.plans.definition import LOAD_ID
from stowage.plans.partitioning import PARTITION_ID
from stowage.sinks.locks import table_write_lock
from stowage.sinks.pending import recover_partitions
from stowage.sinks.table import conform_to_table, write_table


def append_once(
    df: DataFrame,
    name: str,
    writer_id: str,
    sequence: int,
    *,
    first: int = 0,
    **options: Any,
) -> bool:
    """Append load number ``sequence`` for ``writer_id``. Returns False if it is already stored.

    A writer must number its loads consecutively from ``first``; a load that skips ahead is
    rejected. A retried load must contain the same rows.

    Table properties track each writer's last started and last finished load, so a retry is
    normally detected without reading any rows. Only if the previous attempt was interrupted are
    its stored rows read and the missing ones appended. Duplicates within a load are preserved.
    """
    if sequence < first:
        raise ValueError(f"the loads of {writer_id} start at {first}")
    spark = df.sparkSession
    started_key, finished_key = (
        f"stowage.writer.{writer_id}.{state}" for state in ("started", "finished")
    )
    load_id = f"{writer_id}/{sequence}"

    with table_write_lock(spark, name):
        table = find_table(spark, name)
        progress = table.properties if table else {}
        last_finished = int(progress.get(finished_key, first - 1))
        if sequence <= last_finished:
            return False
        if sequence > last_finished + 1:
            raise OutOfOrderLoadError(
                f"{name} lacks load {last_finished + 1} of {writer_id}, which comes first"
            )
        was_interrupted = progress.get(started_key) == str(sequence)
        unwritten_df = (
            _find_unwritten_rows(df, table, load_id) if was_interrupted else df
        )
        if unwritten_df is not None:
            if table:
                table.writable().set_properties({started_key: str(sequence)})
            properties = {**options.pop("properties", {}), started_key: str(sequence)}
            write_table(
                unwritten_df,
                name,
                "append",
                load_id=load_id,
                properties=properties,
                **options,
            )
        (table or get_table(spark, name)).set_properties({finished_key: str(sequence)})
        return unwritten_df is not None


def _find_unwritten_rows(df: DataFrame, table: Table, load_id: str) -> DataFrame | None:
    """Return the rows an interrupted attempt did not write, or None if it wrote them all.

    The attempt may have committed files without registering them in the catalog.
    """
    spark = df.sparkSession
    recover_partitions(table)
    spark.catalog.refreshTable(table.storage)
    table_df = spark.table(table.storage)
    if LOAD_ID not in table_df.columns:
        return df
    stored_df = table_df.where(col(LOAD_ID) == load_id).drop(LOAD_ID, PARTITION_ID)
    stored_count = stored_df.count()
    if stored_count == 0:
        return df
    if stored_count == df.count():
        return None
    return conform_to_table(df, table).drop(LOAD_ID, PARTITION_ID).exceptAll(stored_df)
