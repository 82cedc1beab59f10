"""Table writer supporting any combination of save mode, layout, schema evolution and staging."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stowage.catalog import Table, find_table, get_table
from stowage.errors import TableExistsError, TableNotFoundError
from stowage.operators.required import enforce_required
from stowage.plans import layout
from stowage.plans.definition import LOAD_ID, TableDefinition
from stowage.plans.evolution import SchemaEvolution
from stowage.sinks import commands
from stowage.sinks.locks import table_write_lock, table_to_change
from stowage.sinks.options import SaveMode, WriteOptions
from stowage.sinks.pending import finish_pending_replacement, pending_rows
from stowage.sinks.staging import staged
from stowage.sinks.versions import new_version, point_view
from stowage.sqltext import format_properties, column_definition, quote_literal, quote


def write_table(
    df: DataFrame, name: str, mode: str = "errorifexists", **options: Any
) -> bool:
    """Write ``df`` to a table, casting to the table's types. Return False if the write was ignored.

    ``mode`` sets the behavior when the table exists: ``append`` adds the rows, ``overwrite``
    replaces the data and schema, ``errorifexists`` raises and ``ignore`` does nothing. See
    :class:`WriteOptions` for the options.

    Schema validation runs before any data is read. A write that fails later leaves the table
    unchanged, and ``df`` may read from the target table.
    """
    mode = SaveMode(mode)
    settings = WriteOptions(**options)
    with table_write_lock(df.sparkSession, name):
        table = finish_pending_replacement(find_table(df.sparkSession, name))
        if table is None and not settings.create:
            raise TableNotFoundError(
                f"table {name} does not exist and may not be created"
            )
        if table and mode is SaveMode.ERROR_IF_EXISTS:
            raise TableExistsError(f"table {name} exists already")
        if table and mode is SaveMode.IGNORE:
            return False
        if table and (mode is SaveMode.APPEND or settings.partition is not None):
            _load_into(df, table, mode, settings)
        else:
            _create_table(df, name, table, settings)
        return True


def create_table(
    spark: SparkSession, name: str, schema: StructType | str, **options: Any
) -> None:
    """Create an empty table. Accepts the same options as :func:`write_table`."""
    write_table(spark.createDataFrame([], schema).limit(0), name, **options)


def replace_rows(
    df: DataFrame, name: str, now: datetime | None = None, *, distinct: bool = False
) -> None:
    """Overwrite a table's data, preserving its schema, descriptions, layout and properties.

    The new data is fully written before the old is removed, so ``df`` may read from the table.

    :param distinct: drop duplicate rows. For a column-partitioned, unclustered table this takes
        one shuffle where ``df.distinct()`` would take two, at the cost of an extra scan of ``df``.
        It is best suited to input that is read directly from files.
    """
    arrange = layout.arrange_distinct if distinct else layout.arrange
    with table_to_change(df.sparkSession, name) as table:
        replace_stored_rows(
            arrange(conform_to_table(df, table, now), table.definition), table
        )


def replace_stored_rows(df: DataFrame, table: Table) -> None:
    """Like :func:`replace_rows`, for data that already has the storage schema and layout."""
    spark = table.spark
    with new_version(spark, table.name, table) as version:
        spark.sql(f"CREATE TABLE {version} LIKE {table.storage}")
        if table.properties:
            spark.sql(
                f"ALTER TABLE {version} SET TBLPROPERTIES {format_properties(table.properties)}"
            )
        commands.insert(df, version)


def conform_to_table(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Convert ``df`` to the table's current storage schema. Raises if it is incompatible."""
    WriteOptions().evolution_for(df.schema, table)
    load_df = layout.align_to_schema(layout.prepare_load(df), table.stored_rows.schema)
    return layout.to_storage_rows(load_df, table.definition, now)


def _prepare_output_rows(
    load_df: DataFrame, definition: TableDefinition, settings: WriteOptions
) -> DataFrame:
    output_df = layout.to_storage_rows(
        load_df, definition, settings.now, settings.partition
    )
    output_df = layout.arrange(output_df, definition, settings.partition)
    return settings.tally.watch(output_df) if settings.tally else output_df


def _create_table(
    df: DataFrame, name: str, old: Table | None, settings: WriteOptions
) -> None:
    spark = df.sparkSession
    definition = settings.definition_for(df.schema, old)
    properties = {**(old.properties if old else {}), **settings.properties}
    with (
        staged(layout.prepare_load(df, settings.load_id), settings.staging) as load_df,
        new_version(spark, name, old) as version,
    ):
        commands.create_table_as_select(
            _prepare_output_rows(load_df, definition, settings),
            version,
            definition,
            properties,
        )
        if settings.tally:
            settings.tally.reconcile(spark.table(version).count())


def _load_into(
    df: DataFrame, table: Table, mode: SaveMode, settings: WriteOptions
) -> None:
    """Append to an existing table or overwrite one of its partitions.

    The table is altered only after the files are written and any row count check has passed.
    """
    evolution = settings.evolution_for(df.schema, table)
    new_columns = list(evolution.new_columns)
    if settings.load_id and LOAD_ID not in table.stored_rows.columns:
        new_columns.append(StructField(LOAD_ID, StringType()))
    alters_table = (
        new_columns
        or evolution.new_descriptions
        or evolution.definition != table.definition
    )
    extra_required = [
        name
        for name in settings.required or ()
        if name not in table.definition.required
    ]
    with staged(layout.prepare_load(df, settings.load_id), settings.staging) as load_df:
        target_schema = StructType(
            [*table.stored_rows.schema, *new_columns]
        ).toNullable()
        load_df = layout.align_to_schema(
            enforce_required(load_df, extra_required), target_schema
        )
        output_df = _prepare_output_rows(load_df, evolution.definition, settings)
        if mode is SaveMode.APPEND and not alters_table and not settings.tally:
            commands.insert(output_df, table.storage)
        else:
            with pending_rows(output_df, table) as pending:
                if settings.tally:
                    settings.tally.reconcile(pending.count())
                _apply_schema_evolution(table, evolution, new_columns)
                if mode is SaveMode.APPEND:
                    pending.append()
                else:
                    pending.replace_partitions([settings.partition])
    if settings.properties:
        table.set_properties(settings.properties)


def _apply_schema_evolution(
    table: Table, evolution: SchemaEvolution, new_columns: list[StructField]
) -> None:
    """Apply the metadata changes that a load requires. No data files are rewritten."""
    changes = (
        [f"ADD COLUMNS ({', '.join(map(column_definition, new_columns))})"]
        if new_columns
        else []
    )
    for name, description in evolution.new_descriptions.items():
        changes.append(
            f"ALTER COLUMN {quote(name)} COMMENT {quote_literal(description)}"
        )
    for change in changes:
        table.spark.sql(f"ALTER TABLE {table.storage} {change}")
    if changes and table.is_atomic:
        point_view(table.name, get_table(table.spark, table.storage))
    if evolution.definition != table.definition:
        table.set_properties(evolution.definition.to_properties())
