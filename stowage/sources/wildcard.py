"""Read tables that share a name prefix, such as yearly shards, as a single table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stowage.catalog import get_table, parse_table_name, list_table_names
from stowage.errors import TableNotFoundError
from stowage.parallel import run_in_parallel
from stowage.plans.definition import LOAD_ID
from stowage.plans.partitioning import PARTITION_ID, TimeRange
from stowage.sources.rules import resolve_with_fresh_files
from stowage.sources.tables import ReadOptions, read_unchecked_rows
from stowage.sqltext import quote

TABLE_SUFFIX = "_TABLE_SUFFIX"


def read_wildcard(
    spark: SparkSession,
    prefix: str,
    *,
    suffixes: tuple[str | None, str | None] = (None, None),
    common_schema: StructType | str | None = None,
    period: TimeRange | None = None,
    **options: Any,
) -> DataFrame:
    """Union all tables whose names start with ``prefix``, adding a ``_TABLE_SUFFIX`` column.

    Columns are matched by name, and missing columns are filled with nulls.

    :param suffixes: inclusive lower and upper bounds on the suffix, compared as strings. Tables
        outside the range are pruned before the catalog lookup.
    :param common_schema: columns that are always in the result, regardless of which tables match.
        If omitted, a prefix that matches no table raises an error.
    """
    read_options = ReadOptions(**options)
    df, tables = resolve_with_fresh_files(
        lambda: read_unchecked_wildcard(spark, prefix, suffixes, common_schema, period)
    )
    return read_options.apply(df, tables)


def read_unchecked_wildcard(
    spark: SparkSession,
    prefix: str,
    suffixes: tuple[str | None, str | None] = (None, None),
    common_schema: StructType | str | None = None,
    period: TimeRange | None = None,
) -> DataFrame:
    """Read the same tables as :func:`read_wildcard`, without applying expiration or read guards."""
    database, table_prefix = parse_table_name(spark, prefix)
    min_suffix, max_suffix = suffixes
    all_suffixes = [
        name[len(table_prefix) :]
        for name in list_table_names(spark, database, table_prefix)
    ]
    if not all_suffixes and common_schema is None:
        raise TableNotFoundError(f"no table name starts with {prefix}")

    def read_shard(suffix: str) -> DataFrame:
        table = get_table(spark, quote(database, table_prefix + suffix))
        df = read_unchecked_rows(table)
        if period is not None:
            df = df.where(table.partitioning().within(period, table.schema))
        return df.drop(PARTITION_ID, LOAD_ID).withColumn(TABLE_SUFFIX, lit(suffix))

    selected_suffixes = [
        s
        for s in all_suffixes
        if (min_suffix is None or s >= min_suffix)
        and (max_suffix is None or s <= max_suffix)
    ]
    shards = run_in_parallel(spark, read_shard, selected_suffixes)
    if common_schema is not None:
        empty_df = spark.createDataFrame([], common_schema).limit(0)
        shards.append(empty_df.withColumn(TABLE_SUFFIX, lit("")))
    return _union_shards(shards or [read_shard(all_suffixes[-1]).limit(0)])


def _union_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Union shards as a balanced tree, avoiding quadratic planning time for thousands of tables."""
    if len(shards) == 1:
        return shards[0]
    mid = len(shards) // 2
    return _union_shards(shards[mid:]).unionByName(
        _union_shards(shards[:mid]), allowMissingColumns=True
    )
