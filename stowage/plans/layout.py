"""Prepare rows for writing: align schemas, assign partitions, validate and repartition."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StructType

from stowage.errors import reject
from stowage.functions.times import resolve_now
from stowage.operators.conform import conform
from stowage.operators.logical_types import enforce_types
from stowage.operators.ordering import sort_rows
from stowage.operators.required import enforce_required
from stowage.plans.definition import LOAD_ID, TableDefinition
from stowage.plans.distinct import distinct_by_partition
from stowage.plans.evolution import field_type_signatures
from stowage.plans.partitioning import (
    PARTITION_DATE,
    PARTITION_ID,
    PARTITION_TIME,
    TimePartitioning,
)
from stowage.sqltext import column


def prepare_load(df: DataFrame, load_id: str | None = None) -> DataFrame:
    """Convert to table types, drop source-table system columns and add ``load_id`` if given."""
    load_df = conform(df.drop(PARTITION_ID, PARTITION_DATE, LOAD_ID))
    return load_df.withColumn(LOAD_ID, lit(load_id)) if load_id else load_df


def align_to_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Align fields to the table schema by name, at any depth. Missing ones become null or empty."""
    fields = [field for field in table_schema if field.name != PARTITION_ID]
    target_schema = StructType(
        fields + [field for field in df.schema if field.name == PARTITION_TIME]
    )
    if df.schema.simpleString() == target_schema.simpleString():
        return df
    has_same_fields = (
        field_type_signatures(df.schema).keys()
        == field_type_signatures(target_schema).keys()
    )
    return df.to(target_schema) if has_same_fields else conform(df.to(target_schema))


def _partition_ids(
    df: DataFrame, partitioning: TimePartitioning, now: datetime | None
) -> Column:
    """Return an expression for each row's partition ID.

    With ingestion-time partitioning this is the partition containing ``now``, unless the row was
    read from an ingestion-time table and still carries its original ingestion time.
    """
    if partitioning.field:
        return partitioning.id_of(
            column(partitioning.field), df.schema[partitioning.field].dataType
        )
    current_id = lit(partitioning.id_at(resolve_now(now)))
    if PARTITION_TIME not in df.columns:
        return current_id
    original_id = partitioning.id_of(
        column(PARTITION_TIME), df.schema[PARTITION_TIME].dataType
    )
    return coalesce(original_id, current_id)


def _enforce_single_partition(
    df: DataFrame, partitioning: TimePartitioning, partition_id: str
) -> Column:
    in_partition = (
        _partition_ids(df, partitioning, partitioning.start_of(partition_id))
        == partition_id
    )
    error_expr = reject(f"a row lies outside the partition {partition_id}")
    return when(in_partition, partition_id).otherwise(error_expr)


def to_storage_rows(
    df: DataFrame,
    definition: TableDefinition,
    now: datetime | None,
    partition: str | None = None,
) -> DataFrame:
    """Assign partition IDs and add inline checks that fail the write on a constraint violation."""
    partitioning = definition.partitioning
    if partition is not None:
        df = df.withColumn(
            PARTITION_ID, _enforce_single_partition(df, partitioning, partition)
        )
    elif partitioning:
        df = df.withColumn(PARTITION_ID, _partition_ids(df, partitioning, now))
    checked_df = enforce_required(df.drop(PARTITION_TIME), definition.required)
    return enforce_types(checked_df, definition.logical_types)


def repartition_for_write(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Repartition rows in a single shuffle to produce well-sized output files.

    Clustered tables are range-partitioned and sorted, so each file covers its own key range.
    Other tables are rebalanced: a small partition is written as one file instead of one per
    task, and a large partition is split.
    """
    partition_cols = [PARTITION_ID] if definition.partitioning else []
    if definition.cluster_by:
        return sort_rows(
            df, [column(name) for name in (*partition_cols, *definition.cluster_by)]
        )
    return df.hint("rebalance", *partition_cols)


def arrange(
    df: DataFrame, definition: TableDefinition, partition: str | None = None
) -> DataFrame:
    """Apply :func:`repartition_for_write` unless the load is unclustered and single-partition."""
    partitioning = definition.partitioning
    may_span_partitions = (
        partitioning is not None
        and partitioning.field is not None
        and partition is None
    )
    return (
        repartition_for_write(df, definition)
        if may_span_partitions or definition.cluster_by
        else df
    )


def arrange_distinct(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Deduplicate and :func:`arrange` a load, in a single shuffle where the layout allows it."""
    partitioning = definition.partitioning
    if partitioning and partitioning.field and not definition.cluster_by:
        return distinct_by_partition(df)
    return arrange(df.distinct(), definition)
