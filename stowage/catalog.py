"""Table lookups in the Spark catalog.

Tables created by this library are *atomic*: the table name is a view over the public columns of a
managed Parquet backing table, so a single ``ALTER VIEW`` switches readers to a new version.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import cached_property
from typing import Any
from urllib.parse import unquote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowage.errors import DefinitionError, ReadOnlyTableError, TableNotFoundError
from stowage.plans.definition import TableDefinition, get_user_fields
from stowage.plans.partitioning import TimePartitioning
from stowage.sqltext import format_properties, quote_literal, quote

ATOMIC_PROPERTY = "stowage.atomic"

# Name prefix for backing tables, each of which stores one version of a table's data.
VERSION_PREFIX = "zz_version_"

# Points to the table that holds the most recently replaced rows or partitions.
PREVIOUS_PROPERTY = "stowage.previous_version"

# Table property that sets the table description.
DESCRIPTION_PROPERTY = "comment"

_SESSION_CATALOG = "spark_catalog"
_REDACTED_VALUE = "*********(redacted)"

# Spark caches file listings per session and would miss writes from other sessions. Each write
# stores a new token in this property, and a session refreshes the table when the token changes.
_WRITE_TOKEN_PROPERTY = "stowage.last_write"
_cached_write_tokens: WeakKeyDictionary[SparkSession, dict[str, str]] = (
    WeakKeyDictionary()
)


class TableKind(StrEnum):
    """The type of a catalog entry: managed table, external table or view."""

    TABLE = "table"
    EXTERNAL = "external"
    VIEW = "view"


@dataclass(frozen=True)
class Table:
    """A snapshot of a catalog entry at lookup time.

    ``name`` is the public name and ``storage`` is the backing table that owns the files. They
    differ only for atomic tables, and both are quoted for use in SQL. ``n_rows`` and
    ``size_bytes`` are available after the table is analyzed, until it is next modified.
    """

    spark: SparkSession
    name: str
    storage: str
    kind: TableKind
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_columns: tuple[str, ...] = ()
    location: str | None = None
    n_rows: int | None = None
    size_bytes: int | None = None

    @property
    def is_atomic(self) -> bool:
        """Whether the public name is a view over a versioned backing table."""
        return self.name != self.storage

    @cached_property
    def definition(self) -> TableDefinition:
        """The table definition parsed from the table properties."""
        return TableDefinition.from_properties(self.properties)

    @cached_property
    def stored_rows(self) -> DataFrame:
        """All rows in the backing table, including internal columns and expired partitions."""
        self.refresh_if_stale()
        return self.spark.table(self.storage)

    def refresh_if_stale(self) -> bool:
        """Refresh the cached file listing if the write token changed. Return True if refreshed."""
        cached_tokens = _cached_write_tokens.setdefault(self.spark, {})
        write_token = self.properties.get(_WRITE_TOKEN_PROPERTY)
        if write_token is None or write_token == cached_tokens.get(self.storage):
            return False
        self.spark.catalog.refreshTable(self.storage)
        cached_tokens[self.storage] = write_token
        return True

    @property
    def has_partitions(self) -> bool:
        """Whether the table is physically partitioned into directories."""
        return bool(self.partition_columns)

    def location_of(self, partition_spec: str) -> str:
        """Return the storage location for a ``PARTITION (...)`` spec."""
        return unquote(
            _describe_table(self.spark, f"{self.storage} {partition_spec}")["location"]
        )

    def view_query(self) -> str:
        """Build the SQL for the table's public view. It ends with the backing table's name."""
        partitioning = self.definition.partitioning
        pseudo_columns = partitioning.pseudo_columns() if partitioning else {}
        pseudo_exprs = (f"{sql} AS {name}" for name, sql in pseudo_columns.items())
        select_exprs = [*map(quote, self.schema.names), *pseudo_exprs]
        return f"SELECT {', '.join(select_exprs)} FROM {self.storage}"

    @property
    def schema(self) -> StructType:
        """The user-facing schema, excluding internal columns."""
        return get_user_fields(self.stored_rows.schema)

    def partitioning(self) -> TimePartitioning:
        """Return the table's time partitioning, or raise ``DefinitionError`` if it has none."""
        if self.definition.partitioning is None:
            raise DefinitionError(f"{self.name} is not partitioned by time")
        return self.definition.partitioning

    def writable(self) -> Table:
        """Return this table, or raise ``ReadOnlyTableError`` if it is a view or external table."""
        if self.kind is not TableKind.TABLE:
            raise ReadOnlyTableError(
                f"{self.name} is read-only: its kind is {self.kind}"
            )
        return self

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Set table properties on the backing table."""
        self.spark.sql(
            f"ALTER TABLE {self.storage} SET TBLPROPERTIES {format_properties(properties)}"
        )


def new_write_token_property() -> dict[str, str]:
    """Return a new write token property, to be set whenever a table's files change."""
    return {_WRITE_TOKEN_PROPERTY: uuid4().hex}


def parse_table_name(spark: SparkSession, name: str) -> tuple[str, str]:
    """Parse ``[[catalog.]database.]table`` into (database, table). Session catalog only."""
    *qualifiers, table = name.replace("`", "").split(".")
    if len(qualifiers) > 1 and qualifiers[0].lower() != _SESSION_CATALOG:
        raise ReadOnlyTableError(
            f"{name} belongs to another catalog and can only be read by name"
        )
    return (qualifiers[-1] if qualifiers else spark.catalog.currentDatabase()), table


def get_public_name(backing_table: str) -> str:
    """Return the quoted public table name for ``backing_table``."""
    return re.sub(rf"`{VERSION_PREFIX}(\w+)_[0-9a-f]+`$", r"`\1`", backing_table)


def _get_table_properties(
    spark: SparkSession, metadata: Mapping[str, Any]
) -> dict[str, str]:
    """Return a table's properties, including its description.

    ``DESCRIBE`` redacts values containing words like "url", which would corrupt a definition
    with a column named ``original_url``. The external catalog is queried only in that case.
    """
    properties = dict(metadata.get("table_properties", {}))
    if redacted_keys := [
        key for key, value in properties.items() if value == _REDACTED_VALUE
    ]:
        catalog = spark._jsparkSession.sharedState().externalCatalog()
        raw_properties = catalog.getTable(
            metadata["schema_name"], metadata["table_name"]
        ).properties()
        properties |= {key: raw_properties.apply(key) for key in redacted_keys}
    if DESCRIPTION_PROPERTY in metadata:
        properties[DESCRIPTION_PROPERTY] = metadata[DESCRIPTION_PROPERTY]
    return properties


def _describe_table(spark: SparkSession, target: str) -> dict[str, Any]:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {target} AS JSON").collect()[0][0]
    )


def find_table(spark: SparkSession, name: str) -> Table | None:
    """Look up a table or view by name, returning None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    try:
        metadata = _describe_table(spark, name)
    except AnalysisException as exc:
        if exc.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
            raise
        # V2 tables are readable as usual, but another catalog manages their data.
        return Table(spark, name, name, TableKind.EXTERNAL)
    if metadata["catalog_name"] == _SESSION_CATALOG:
        name = quote(metadata["schema_name"], metadata["table_name"])
    properties = _get_table_properties(spark, metadata)
    if ATOMIC_PROPERTY in properties:
        backing_table = get_table(spark, metadata["view_text"].rpartition(" FROM ")[2])
        return replace(backing_table, name=name)
    stats = metadata.get("statistics", {})
    return Table(
        spark,
        name,
        storage=name,
        kind={"MANAGED": TableKind.TABLE, "VIEW": TableKind.VIEW}.get(
            metadata["type"], TableKind.EXTERNAL
        ),
        properties=properties,
        partition_columns=tuple(metadata.get("partition_columns", ())),
        location=unquote(metadata.get("location", "")) or None,
        n_rows=stats.get("num_rows"),
        size_bytes=stats.get("size_in_bytes"),
    )


def get_table(spark: SparkSession, name: str) -> Table:
    """Look up a table or view by name, raising ``TableNotFoundError`` if it does not exist."""
    table = find_table(spark, name)
    if table is None:
        raise TableNotFoundError(f"table {name} does not exist")
    return table


def list_table_names(spark: SparkSession, database: str, prefix: str = "") -> list[str]:
    """Return sorted table names starting with ``prefix``, excluding temp views and backing tables."""
    rows = spark.sql(
        f"SHOW TABLES IN {quote(database)} LIKE {quote_literal(prefix + '*')}"
    ).collect()
    return sorted(
        row.tableName
        for row in rows
        if not row.isTemporary and not row.tableName.startswith(VERSION_PREFIX)
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a managed table and its data, including the previous version kept for in-flight reads."""
    table = get_table(spark, name).writable()
    if table.is_atomic:
        spark.sql(f"DROP VIEW {table.name}")
    if previous_version := table.properties.get(PREVIOUS_PROPERTY):
        spark.sql(f"DROP TABLE IF EXISTS {previous_version}")
    spark.sql(f"DROP TABLE {table.storage}")
