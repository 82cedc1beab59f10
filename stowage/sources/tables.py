"""Read a table or view by name, with predicate pushdown and column pruning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from stowage.catalog import TableKind, Table, get_table
from stowage.functions.predicates import Condition
from stowage.operators.columns import (
    annotate_columns,
    description_metadata,
    select_by_schema,
)
from stowage.operators.logical_types import annotate_logical_types
from stowage.plans.definition import LOAD_ID, mark_system_columns
from stowage.plans.partitioning import PARTITION_ID, TimeRange
from stowage.sources.rules import resolve_with_fresh_files, apply_partition_rules


@dataclass(frozen=True, kw_only=True)
class ReadOptions:
    """Read options accepted by every source.

    :param where: a filter, as a SQL string or Column. It may reference unselected columns.
        Partitions that cannot match are pruned.
    :param columns: the columns or expressions to select, which may include the hidden
        ``_partition_id`` and Spark's ``_metadata``.
    :param schema: selects and orders fields by name, including inside structs and arrays.
    :param max_parallelism: coalesce to at most this many Spark partitions, each of which reads
        a subset of the files. Does not shuffle.
    :param even_slices: repartition instead of coalescing, to avoid skew when a filter eliminates
        some files. The scan runs at full parallelism and the filtered rows are shuffled.
    :param now: the reference time for partition expiration. Expired partitions are excluded even
        if they have not been dropped yet.
    """

    where: Condition | None = None
    columns: Sequence[Column | str] | None = None
    schema: StructType | str | None = None
    max_parallelism: int | None = None
    even_slices: bool = False
    now: datetime | None = None

    def __post_init__(self) -> None:
        if self.even_slices and self.max_parallelism is None:
            raise ValueError(
                "even slices need max_parallelism to say how many there are"
            )

    def apply(self, df: DataFrame, tables: Iterable[Table]) -> DataFrame:
        """Apply these options and the partition rules of ``tables`` to ``df``."""
        if self.where is not None:
            df = df.where(self.where)
        df = apply_partition_rules(df, tables, self.now)
        if self.columns is not None:
            df = df.select(*self.columns)
        if self.schema is not None:
            df = select_by_schema(df, self.schema)
        if self.max_parallelism is not None:
            df = (df.repartition if self.even_slices else df.coalesce)(
                self.max_parallelism
            )
        return df


def read_table(
    spark: SparkSession,
    name: str,
    *,
    partition: str | None = None,
    period: TimeRange | None = None,
    **options: Any,
) -> DataFrame:
    """Read a table, external table or view. Raises immediately if it does not exist.

    A table partitioned by ingestion time also exposes the ``_PARTITIONTIME`` and
    ``_PARTITIONDATE`` pseudo-columns, which support partition pruning. See :class:`ReadOptions`
    for the other options.

    :param partition: read only the partition with this id, such as ``20200701``.
    :param period: read only rows whose partition column is in ``[start, end)``.
    """
    settings = ReadOptions(**options)
    table = get_table(spark, name)
    if table.kind is TableKind.VIEW:
        df, tables = resolve_with_fresh_files(
            lambda: _annotate_descriptions(spark.table(table.name))
        )
    else:
        df, tables = read_unchecked_rows(table), [table]
    if partition is not None:
        table.partitioning().start_of(partition)
        df = df.where(col(PARTITION_ID) == partition)
    if period is not None:
        df = df.where(table.partitioning().within(period, table.schema))
    df = settings.apply(df, tables)
    keep_system_columns = (
        settings.columns or settings.schema or table.kind is not TableKind.TABLE
    )
    return df if keep_system_columns else df.drop(PARTITION_ID, LOAD_ID)


def read_live_rows(table: Table, now: datetime | None = None) -> DataFrame:
    """Read unexpired rows for counts and maintenance, which don't require a partition filter."""
    if table.kind is not TableKind.TABLE:
        return read_table(table.spark, table.name, now=now)
    df = read_unchecked_rows(table)
    scheme = table.definition.partitioning
    return (df.where(scheme.is_live(now)) if scheme else df).drop(PARTITION_ID, LOAD_ID)


def read_unchecked_rows(table: Table) -> DataFrame:
    """Read a table with its column metadata and system columns.

    Partition expiration and the partition filter requirement are not enforced.
    """
    df = annotate_logical_types(
        _annotate_descriptions(table.stored_rows), table.definition.logical_types
    )
    scheme = table.definition.partitioning
    if scheme and scheme.field is None:
        pseudo_columns = {
            name: expr(sql) for name, sql in scheme.pseudo_columns().items()
        }
        df = df.withColumns(pseudo_columns)
    return mark_system_columns(df) if table.kind is TableKind.TABLE else df


def _annotate_descriptions(df: DataFrame) -> DataFrame:
    return annotate_columns(
        df, {field.name: description_metadata(field) for field in df.schema}
    )
