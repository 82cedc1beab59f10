"""Direct writes with strict schema enforcement, row count validation and no staging."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stowage.catalog import Table, find_table
from stowage.errors import SchemaMismatchError
from stowage.operators.conform import to_storage_schema
from stowage.plans.definition import get_load_fields
from stowage.plans.evolution import field_type_signatures
from stowage.sinks.locks import table_write_lock
from stowage.sinks.options import SaveMode
from stowage.sinks.table import write_table
from stowage.sinks.tally import WriteCounts


def write_direct(
    df: DataFrame,
    name: str,
    mode: str = "append",
    *,
    rows_sent: int | None = None,
    **options: Any,
) -> int:
    """Write directly to a table and return the number of rows written.

    An existing table must have exactly the fields of ``df``, in the same order and with the same
    storage types. Before any row becomes visible, the row counts in the new files' footers are
    checked against the observed row count, and against ``rows_sent`` if given. Existing files
    are not read. Accepts the options of ``write_table``, except ``staging``.
    """
    counts = WriteCounts(rows_sent)
    with table_write_lock(df.sparkSession, name):
        table = find_table(df.sparkSession, name)
        if table and mode in (SaveMode.APPEND, SaveMode.OVERWRITE):
            _check_schemas_match(
                to_storage_schema(get_load_fields(df.schema)), table.writable()
            )
        write_table(df, name, mode, staging=None, tally=counts, **options)
    return counts.stored


def _check_schemas_match(schema: StructType, table: Table) -> None:
    if list(field_type_signatures(schema).items()) != list(
        field_type_signatures(table.schema).items()
    ):
        raise SchemaMismatchError(
            f"{table.name} is {table.schema.simpleString()}, the load {schema.simpleString()}"
        )
