"""Upserts into a table that holds the latest row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from stowage.catalog import Table
from stowage.operators.aggregates import top_per_group
from stowage.plans import layout
from stowage.plans.partitioning import PARTITION_ID
from stowage.scratch import snapshot
from stowage.sinks.commands import writing
from stowage.sinks.locks import table_to_change
from stowage.sinks.pending import pending_rows
from stowage.sinks.table import conform_to_table, replace_stored_rows
from stowage.sqltext import column, quote

OUTCOME = "_outcome"
_OLD_PARTITIONS = "_old_partitions"


def _compute_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    preserved_cols: Sequence[str],
) -> DataFrame:
    """Return source rows that are the latest for their key, with outcomes. Target rows win ties."""
    is_stored = col("_stored")
    partition_cols = [PARTITION_ID] if PARTITION_ID in target_df.columns else []
    projection = map(column, [*keys, *version_cols, *preserved_cols, *partition_cols])
    stored_df = target_df.select(*projection, lit(True).alias("_stored"))
    union_df = source_df.withColumn("_stored", lit(False)).unionByName(
        stored_df, allowMissingColumns=True
    )
    aggs = {OUTCOME: when(F.max(is_stored), "updated").otherwise("inserted")}
    if partition_cols:
        aggs[_OLD_PARTITIONS] = collect_set(when(is_stored, struct(PARTITION_ID)))
    if preserved_cols:
        aggs["_first"] = F.max(when(is_stored, struct(*map(column, preserved_cols))))
    latest_df = top_per_group(union_df, keys, [*version_cols, "_stored"], **aggs).where(
        ~is_stored
    )
    original = col("_first")
    preserved_exprs = {
        n: when(original.isNull(), column(n)).otherwise(original[n])
        for n in preserved_cols
    }
    return latest_df.withColumns(preserved_exprs).drop("_stored", "_first")


def _collect_affected_partitions(changes_df: DataFrame) -> list[str | None]:
    """Collect the changed rows' old and new partition ids, bounded by the partition count."""
    ids = array_append(col(_OLD_PARTITIONS)[PARTITION_ID], col(PARTITION_ID))
    return [pid for (pid,) in changes_df.select(explode(ids)).distinct().collect()]


def _apply_changes(
    changes_df: DataFrame, target_df: DataFrame, table: Table, keys: Sequence[str]
) -> None:
    join_condition = [
        col(quote("old", key)).eqNullSafe(col(quote("new", key))) for key in keys
    ]

    def upsert_into(df: DataFrame) -> DataFrame:
        unchanged_df = df.alias("old").join(
            changes_df.alias("new"), join_condition, "left_anti"
        )
        merged_df = unchanged_df.unionByName(changes_df.drop(OUTCOME, _OLD_PARTITIONS))
        return layout.arrange(merged_df, table.definition)

    if table.definition.partitioning is None:
        replace_stored_rows(upsert_into(target_df), table)
        return
    affected_ids = _collect_affected_partitions(changes_df)
    partition_id = col(PARTITION_ID)
    is_affected = partition_id.isin(list(filter(None, affected_ids)))
    if None in affected_ids:
        is_affected |= partition_id.isNull()
    with pending_rows(upsert_into(target_df.where(is_affected)), table) as pending:
        pending.replace_partitions(affected_ids)


def merge_latest(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    version_cols: Sequence[str],
    preserved_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert rows into a table that holds the latest row per key, and return the changed keys.

    The latest row for a key has the greatest ``version_cols``, compared in order with nulls
    lowest. New keys are inserted, a stored row is replaced only by a newer version, and no key
    is deleted. The result contains the changed keys and their ``_outcome``, ``inserted`` or
    ``updated``. If nothing changed the table is not modified, so the merge is idempotent. An
    updated row keeps its stored values for ``preserved_cols``.

    Changes are computed in one aggregation over the source rows and the table's keys and
    versions. They are then materialized so that Spark knows their size and can broadcast a small
    change set, avoiding a shuffle of the table's wide rows. For a partitioned table, only the
    partitions containing the old or new row of a changed key are rewritten.
    """
    with table_to_change(df.sparkSession, name) as table, writing(table.spark):
        partitioning, target_df = table.definition.partitioning, table.stored_rows
        target_df = (
            target_df.where(partitioning.is_live(None)) if partitioning else target_df
        )
        changes_df = snapshot(
            _compute_changes(
                conform_to_table(df, table),
                target_df,
                keys,
                version_cols,
                preserved_cols,
            )
        )
        if not changes_df.isEmpty():
            _apply_changes(changes_df, target_df, table, keys)
    return changes_df.select(*map(column, keys), OUTCOME)
