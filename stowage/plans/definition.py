"""Table layout settings and constraints, stored as catalog table properties."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StructType

from stowage.errors import DefinitionError
from stowage.operators.columns import annotate_columns
from stowage.operators.required import resolve_required
from stowage.plans.partitioning import (
    PARTITION_DATE,
    PARTITION_ID,
    PARTITION_TIME,
    TimePartitioning,
)

# Identifies the load that wrote each row, in tables that support idempotent appends.
LOAD_ID = "_load_id"

# System columns are managed by the library and never stored as user data. A metadata flag
# distinguishes them from user columns with the same names.
_SYSTEM_COLUMNS = (PARTITION_ID, LOAD_ID, PARTITION_TIME, PARTITION_DATE)
_SYSTEM_COLUMN_KEY = "stowage.bookkeeping"

_UNIT = "stowage.partition.unit"
_FIELD = "stowage.partition.field"
_EXPIRATION = "stowage.partition.expiration_ms"
_REQUIRE_FILTER = "stowage.partition.require_filter"
_CLUSTER_BY = "stowage.cluster_by"
_REQUIRED = "stowage.required"
_LOGICAL_TYPES = "stowage.logical_types"
_COMPRESSION = "stowage.compression"
_ROW_GROUP_BYTES = "stowage.row_group_bytes"
_KEEP_PREVIOUS = "stowage.keep_previous"

_MILLISECOND = timedelta(milliseconds=1)


def get_user_fields(schema: StructType) -> StructType:
    """Return the schema without system columns."""
    return StructType(
        [column for column in schema if column.name not in _SYSTEM_COLUMNS]
    )


def mark_system_columns(df: DataFrame) -> DataFrame:
    """Flag the system columns of a table's DataFrame in their column metadata."""
    system_cols = (name for name in df.columns if name in _SYSTEM_COLUMNS)
    return annotate_columns(
        df, {name: {_SYSTEM_COLUMN_KEY: True} for name in system_cols}
    )


def get_load_fields(schema: StructType) -> StructType:
    """Return the fields of a load to store. Raises if a user column has a reserved name."""
    reserved_names = {name.lower() for name in _SYSTEM_COLUMNS}
    for column in schema:
        if (
            column.name.lower() in reserved_names
            and _SYSTEM_COLUMN_KEY not in column.metadata
        ):
            raise DefinitionError(
                f"the column name {column.name} is reserved; rename or drop it"
            )
    return get_user_fields(schema)


@dataclass(frozen=True)
class TableDefinition:
    """A table's layout settings and constraints. See ``WriteOptions`` for details of each field."""

    partitioning: TimePartitioning | None = None
    cluster_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    logical_types: Mapping[str, str] = field(default_factory=dict)
    compression: str | None = None
    row_group_bytes: int | None = None
    keep_previous: bool = True

    def check(self, schema: StructType) -> None:
        """Validate this definition against ``schema``, raising if they are incompatible."""
        if self.partitioning:
            self.partitioning.check(schema)
        for name in self.cluster_by:
            if name not in schema.names or not isinstance(
                schema[name].dataType, AtomicType
            ):
                raise DefinitionError(
                    f"cannot cluster by {name}: not a plain top-level column"
                )
        resolve_required(schema, self.required)

    def file_options(self) -> dict[str, str]:
        """Return the Parquet writer options used for all of the table's files."""
        options = {"compression": self.compression} if self.compression else {}
        if self.row_group_bytes:
            options["parquet.block.size"] = str(self.row_group_bytes)
            # By default the writer only checks the size every 100 to 10,000 rows.
            options["parquet.page.size.row.check.min"] = "1"
            options["parquet.page.size.row.check.max"] = "10"
        return options

    def to_properties(self) -> dict[str, str]:
        """Serialize to table properties that fully override any previous definition."""
        properties = {
            _UNIT: "",
            _CLUSTER_BY: json.dumps(self.cluster_by),
            _REQUIRED: json.dumps(self.required),
            _LOGICAL_TYPES: json.dumps(dict(self.logical_types)),
            _COMPRESSION: self.compression or "",
            _ROW_GROUP_BYTES: json.dumps(self.row_group_bytes),
            _KEEP_PREVIOUS: json.dumps(self.keep_previous),
        }
        if partitioning := self.partitioning:
            properties |= {
                _UNIT: partitioning.unit,
                _FIELD: partitioning.field or "",
                _EXPIRATION: (
                    str(partitioning.expiration // _MILLISECOND)
                    if partitioning.expiration
                    else ""
                ),
                _REQUIRE_FILTER: json.dumps(partitioning.require_filter),
            }
        return properties

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> TableDefinition:
        """Parse a definition from table properties. Tables created elsewhere get the defaults."""
        partitioning = None
        if properties.get(_UNIT):
            expiration_ms = properties.get(_EXPIRATION)
            partitioning = TimePartitioning(
                field=properties.get(_FIELD) or None,
                unit=properties[_UNIT],
                expiration=int(expiration_ms) * _MILLISECOND if expiration_ms else None,
                require_filter=properties.get(_REQUIRE_FILTER) == "true",
            )
        return cls(
            partitioning,
            cluster_by=tuple(json.loads(properties.get(_CLUSTER_BY, "[]"))),
            required=tuple(json.loads(properties.get(_REQUIRED, "[]"))),
            logical_types=json.loads(properties.get(_LOGICAL_TYPES, "{}")),
            compression=properties.get(_COMPRESSION) or None,
            row_group_bytes=json.loads(properties.get(_ROW_GROUP_BYTES, "null")),
            keep_previous=properties.get(_KEEP_PREVIOUS) != "false",
        )
