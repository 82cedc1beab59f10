"""Two-phase writes: files are written under the table location but stay hidden until committed.

Between the two phases the rows can be counted and the table can be altered, and a load that fails
before the commit leaves no files behind. Partitions are replaced by updating their locations, so
the old files stay intact until the new ones are in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from stowage import folders
from stowage.catalog import (
    PREVIOUS_PROPERTY,
    Table,
    get_table,
    new_write_token_property,
)
from stowage.plans.partitioning import NULL_PARTITION, PARTITION_ID
from stowage.sinks.commands import row_write_settings
from stowage.sinks.versions import drop_previous_version, generate_version_name
from stowage.sqltext import quote_literal, quote

# Holds the source folder of an in-progress partition replacement. Cleared on completion.
_SWITCH_PROPERTY = "stowage.switching_to"


class PendingWrite:
    """Fully written but uncommitted files in a hidden folder under the table location."""

    def __init__(self, table: Table, folder: folders.ManagedFolder) -> None:
        self._table, self._folder = table, folder
        self.stay_in_place = False

    def count(self) -> int:
        """Return the row count of the pending files, reading only their Parquet footers."""
        return (
            self._table.spark.read.schema(self._table.schema)
            .parquet(self._folder.path)
            .count()
        )

    def append(self) -> None:
        """Commit the pending files by moving them into the table's data folders."""
        table = self._table
        partitions = _list_folder_partitions(self._table, self._folder.path)
        locations = _get_partition_locations(table, partitions)
        self._folder.hand_over(
            {p: locations.get(p, f"{table.location}/{p}") for p in partitions}
        )
        _register_partitions(table, set(filter(None, partitions)) - locations.keys())
        _invalidate_statistics(table, {})

    def replace_partitions(self, partition_ids: Iterable[str | None] = ()) -> None:
        """Commit the pending files by overwriting the partitions they belong to.

        Partitions in ``partition_ids`` are overwritten even if they have no new rows. Once started,
        the replacement always rolls forward: if it is interrupted, the next writer completes it.
        """
        for partition_id in partition_ids:
            self._folder.add_folder(f"{PARTITION_ID}={partition_id or NULL_PARTITION}")
        table = self._table
        partitions = _list_folder_partitions(self._table, self._folder.path)
        if not partitions:
            return
        spark = table.spark
        previous_version = generate_version_name(table.spark, table.name)
        drop_previous_version(table)
        spark.sql(f"CREATE TABLE {previous_version} LIKE {table.storage}")
        self.stay_in_place = True
        table.set_properties(
            {_SWITCH_PROPERTY: self._folder.path, PREVIOUS_PROPERTY: previous_version}
        )
        finish_pending_replacement(get_table(spark, table.name))


@contextmanager
def pending_rows(rows: DataFrame, table: Table) -> Iterator[PendingWrite]:
    """Write storage-ready rows to a hidden folder. Uncommitted files are deleted on exit."""
    folder = folders.ManagedFolder(table.spark, table.location, "_rows")
    pending = PendingWrite(table, folder)
    try:
        with row_write_settings(rows):
            writer = rows.write.options(**table.definition.file_options()).mode(
                "append"
            )
            writer.parquet(
                folder.path, partitionBy=list(table.partition_columns) or None
            )
        yield pending
    finally:
        if not pending.stay_in_place:
            folder.close()


def finish_pending_replacement(table: Table | None) -> Table | None:
    """Complete any in-progress partition replacement and return the up-to-date table.

    The old partitions are registered in a hidden table, so the catalog deletes their files when
    that table is dropped.
    """
    folder = table and table.properties.get(_SWITCH_PROPERTY)
    if not folder:
        return table
    spark = table.spark
    partitions = _list_folder_partitions(table, folder)
    current_locations = _get_partition_locations(table, partitions)
    folder_name = folder.rpartition("/")[2]
    outdated = {
        partition: path
        for partition, path in current_locations.items()
        if folder_name not in path
    }
    missing = {
        partition: f"{folder}/{partition}"
        for partition in partitions
        if partition not in current_locations
    }
    for name, locations in (
        (table.properties[PREVIOUS_PROPERTY], outdated),
        (table.storage, missing),
    ):
        if specs := [
            f"{_partition_spec(partition)} LOCATION {quote_literal(path)}"
            for partition, path in locations.items()
        ]:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")
    for partition in outdated:
        location = quote_literal(f"{folder}/{partition}")
        spark.sql(
            f"ALTER TABLE {table.storage} {_partition_spec(partition)} SET LOCATION {location}"
        )
    _invalidate_statistics(table, {_SWITCH_PROPERTY: ""})
    if not table.definition.keep_previous:
        drop_previous_version(table)
    return get_table(spark, table.name)


def recover_partitions(table: Table) -> None:
    """Register partition folders that are missing from the catalog.

    ``REPAIR TABLE`` is avoided because it would point replaced partitions back at their old files.
    """
    if table.has_partitions:
        _register_partitions(
            table,
            set(_list_folder_partitions(table, table.location))
            - _list_catalog_partitions(table),
        )


def _register_partitions(table: Table, partitions: set[str]) -> None:
    if specs := " ".join(map(_partition_spec, sorted(partitions))):
        table.spark.sql(f"ALTER TABLE {table.storage} ADD IF NOT EXISTS {specs}")


def _list_catalog_partitions(table: Table) -> set[str]:
    return {
        path
        for (path,) in table.spark.sql(f"SHOW PARTITIONS {table.storage}").collect()
    }


def _invalidate_statistics(table: Table, properties: dict[str, str]) -> None:
    """Clear catalog statistics by re-setting the table location, then update the properties."""
    table.spark.sql(
        f"ALTER TABLE {table.storage} SET LOCATION {quote_literal(table.location)}"
    )
    table.set_properties(properties | new_write_token_property())


def _list_folder_partitions(table: Table, folder: str) -> list[str]:
    """List the ``column=value`` paths in a folder, or ``[""]`` if the table is unpartitioned."""
    paths = [""]
    for _ in table.partition_columns:
        paths = [
            f"{path}/{child}".lstrip("/")
            for path in paths
            for child in folders.list_subfolders(table.spark, f"{folder}/{path}")
            if "=" in child
        ]
    return paths


def _get_partition_locations(table: Table, partitions: list[str]) -> dict[str, str]:
    """Return the location of each given partition that is registered in the catalog."""
    if not table.has_partitions:
        return {}
    registered = _list_catalog_partitions(table)
    return {
        p: table.location_of(_partition_spec(p)) for p in partitions if p in registered
    }


def _partition_spec(partition: str) -> str:
    pairs = (map(unquote, part.split("=")) for part in partition.split("/"))
    return f"PARTITION ({', '.join(f'{quote(name)} = {quote_literal(value)}' for name, value in pairs)})"
