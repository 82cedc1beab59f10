"""Write options and how they map to a table definition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from typing import TypeVar

from pyspark.sql.types import StructType

from stowage.catalog import Table
from stowage.errors import DefinitionError
from stowage.operators.conform import to_storage_schema
from stowage.operators.logical_types import get_logical_types
from stowage.operators.required import get_required_paths
from stowage.plans.definition import TableDefinition, get_load_fields
from stowage.plans.evolution import SchemaEvolution, plan_evolution
from stowage.plans.partitioning import TimePartitioning
from stowage.sinks.staging import Staging
from stowage.sinks.tally import WriteCounts

# Produces much smaller files than Spark's default, snappy, with little extra time.
DEFAULT_COMPRESSION = "zstd"

Value = TypeVar("Value")


def _or_default(value: Value | None, default: Value) -> Value:
    return default if value is None else value


class SaveMode(StrEnum):
    """Write behavior when the table already exists."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    ERROR_IF_EXISTS = "errorifexists"
    IGNORE = "ignore"


@dataclass(frozen=True, kw_only=True)
class WriteOptions:
    """The keyword arguments of ``write_table``.

    The following options define a new table. An overwrite inherits any that are omitted, except
    ``required``. An append may repeat them, but is rejected if they conflict with the table.

    :param partitioning: the table's time partitioning.
    :param cluster_by: top-level columns by which rows are sorted across and within files.
    :param required: paths of fields that must not be null. Defaults to the non-nullable fields
        in the DataFrame's schema. An append is validated against the paths it lists.
    :param compression: the Parquet codec, by default ``zstd``.
    :param row_group_bytes: the Parquet row group size. Readers decode thousands of rows per
        batch, but a batch never spans row groups, so very large rows need small row groups.
    :param keep_previous: retain replaced data until the next replacement so that in-flight reads
        can finish. Enabled by default; if disabled, the storage is freed immediately.

    The following options apply to a single write.

    :param partition: the id of a single partition to append to or overwrite, e.g. ``20200701``.
        Rows outside that partition fail the write, and an empty overwrite truncates it.
    :param create: whether to create the table if it does not exist.
    :param allow_field_addition: allow an append to add columns, which are null for existing rows.
    :param allow_field_relaxation: allow an append to make required fields nullable if it does
        not itself declare them required.
    :param staging: load through staged files.
    :param properties: table properties to set if the write succeeds. The ``comment`` property
        is the table's description.
    :param now: the load time for a table that is partitioned by ingestion time.
    :param load_id: an identifier for this load, stored with each row in a hidden column.
    :param tally: counts the rows sent and stored, and may reject the write before it is visible.
    """

    partitioning: TimePartitioning | None = None
    cluster_by: Sequence[str] | None = None
    required: Sequence[str] | None = None
    compression: str | None = None
    row_group_bytes: int | None = None
    keep_previous: bool | None = None

    partition: str | None = None
    create: bool = True
    allow_field_addition: bool = False
    allow_field_relaxation: bool = False
    staging: Staging | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    now: datetime | None = None
    load_id: str | None = None
    tally: WriteCounts | None = None

    def definition_for(
        self, schema: StructType, existing_table: Table | None
    ) -> TableDefinition:
        """Build the definition of a new table with ``schema``. Raises if it is invalid."""
        previous = (
            existing_table.writable().definition
            if existing_table
            else TableDefinition()
        )
        load_schema = get_load_fields(schema)
        definition = TableDefinition(
            partitioning=self.partitioning or previous.partitioning,
            cluster_by=tuple(_or_default(self.cluster_by, previous.cluster_by)),
            required=tuple(_or_default(self.required, get_required_paths(load_schema))),
            logical_types=get_logical_types(load_schema),
            compression=self.compression or previous.compression or DEFAULT_COMPRESSION,
            row_group_bytes=self.row_group_bytes or previous.row_group_bytes,
            keep_previous=_or_default(self.keep_previous, previous.keep_previous),
        )
        definition.check(to_storage_schema(load_schema))
        self._check_partition(definition)
        return definition

    def evolution_for(self, schema: StructType, table: Table) -> SchemaEvolution:
        """Plan the schema evolution for ``table`` to accept ``schema``. Raises if not allowed."""
        self._check_same_layout(table.writable())
        self._check_partition(table.definition)
        required_paths = self.required
        if required_paths is None and self.allow_field_relaxation:
            required_paths = get_required_paths(schema)
        return plan_evolution(
            table.schema,
            table.definition,
            to_storage_schema(get_load_fields(schema)),
            load_requires=required_paths,
            allow_addition=self.allow_field_addition,
            allow_relaxation=self.allow_field_relaxation,
        )

    def _check_partition(self, definition: TableDefinition) -> None:
        if self.partition is None:
            return
        if definition.partitioning is None:
            raise DefinitionError(
                "only a partitioned table has a partition to write to"
            )
        definition.partitioning.start_of(self.partition)

    def _check_same_layout(self, table: Table) -> None:
        current = table.definition.partitioning
        requested = self.partitioning
        if requested and (
            current is None
            or (current.field, current.unit) != (requested.field, requested.unit)
        ):
            raise DefinitionError(
                f"it takes an overwrite to partition {table.name} differently"
            )
        if self.cluster_by and tuple(self.cluster_by) != table.definition.cluster_by:
            raise DefinitionError(
                f"it takes an overwrite to cluster {table.name} differently"
            )
        if requested and requested.expiration not in (None, current.expiration):
            raise DefinitionError(
                f"it takes set_expiration to change when {table.name} expires"
            )
        if requested and requested.require_filter and not current.require_filter:
            raise DefinitionError(f"it takes set_filter_required to guard {table.name}")
        for option in ("compression", "row_group_bytes", "keep_previous"):
            if getattr(self, option) not in (None, getattr(table.definition, option)):
                raise DefinitionError(
                    f"it takes an overwrite to change {option} of {table.name}"
                )
