"""Atomic table replacement using versioned tables behind a view.

``INSERT OVERWRITE`` truncates a table before computing the new data, so a failure loses both the
old and the new. Instead, new data is written once to a hidden table. A single ``ALTER VIEW`` then
switches readers to the new data and schema together, without moving any files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stowage import catalog
from stowage.catalog import Table
from stowage.scratch import unique_name
from stowage.sqltext import format_properties, quote


def generate_version_name(spark: SparkSession, name: str) -> str:
    """Return a unique name for a new version of table ``name``, in the same database."""
    database, table = catalog.parse_table_name(spark, name.lower())
    return quote(database, unique_name(catalog.VERSION_PREFIX + table))


def point_view(name: str, version: Table) -> None:
    """Redefine the view ``name`` to expose the data and current schema of ``version``."""
    version.spark.sql(f"ALTER VIEW {name} AS {version.view_query()}")


def drop_previous_version(table: Table) -> None:
    """Drop the version that the last replacement retained for in-flight reads, if any."""
    if previous := table.properties.get(catalog.PREVIOUS_PROPERTY):
        table.spark.sql(f"DROP TABLE IF EXISTS {previous}")


@contextmanager
def new_version(spark: SparkSession, name: str, old: Table | None) -> Iterator[str]:
    """Yield a hidden table name, then publish the table created under it as ``name``.

    The old data is dropped last. A failure before the switch keeps it and drops the new table.
    A plain table created by other code must be dropped before the view can take its name, so
    ``name`` briefly does not exist during its first replacement.
    """
    version = generate_version_name(spark, name)
    try:
        yield version
        keep_previous = _switch_version(name, catalog.get_table(spark, version), old)
    except BaseException:
        current = catalog.find_table(spark, name)
        if (current and current.storage) == (old and old.storage):
            spark.sql(f"DROP TABLE IF EXISTS {version}")
        raise
    if old:
        drop_previous_version(old)
        if old.is_atomic and not keep_previous:
            spark.sql(f"DROP TABLE {old.storage}")


def _switch_version(name: str, version: Table, old: Table | None) -> bool:
    """Publish ``version`` as ``name`` and return whether the old version should be retained."""
    if old and old.is_atomic:
        keep_previous = version.definition.keep_previous
        version.set_properties(
            {catalog.PREVIOUS_PROPERTY: old.storage if keep_previous else ""}
        )
        point_view(old.name, version)
        return keep_previous
    properties = format_properties({catalog.ATOMIC_PROPERTY: "true"})
    query = version.view_query()
    if old:
        version.spark.sql(f"DROP TABLE {old.name}")
    version.spark.sql(f"CREATE VIEW {name} TBLPROPERTIES {properties} AS {query}")
    return False
