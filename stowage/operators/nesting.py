"""Aggregate flat rows into sorted arrays, optionally split into parts of bounded length."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from stowage.operators.ordering import number_rows
from stowage.scratch import snapshot
from stowage.session import scoped_setting
from stowage.sqltext import column

DEFAULT_MAX_LENGTH = 100_000

PART_NO = "part_no"


def force_sort_based_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily force sort-based aggregation, which can spill and builds one array at a time.

    Otherwise each task holds its first 128 arrays on the heap at once, regardless of their size.
    """
    return scoped_setting(
        spark, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "1"
    )


def nest(df: DataFrame, keys: Sequence[str], record_col: str) -> DataFrame:
    """Collect ``record_col`` into one ascending array per group, skipping nulls.

    Each group becomes a single row, so its array must fit in task memory both when it is built
    and whenever it is read. Use :func:`nest_in_parts` for groups of unbounded size.
    """
    sorted_records = sort_array(collect_list(column(record_col)))
    return df.groupBy(*map(column, keys)).agg(sorted_records.alias(record_col))


def nest_in_parts(
    df: DataFrame,
    keys: Sequence[str],
    record_col: str,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Collect records like :func:`nest`, but limit each array to ``max_length`` elements.

    Larger groups are split across several rows, numbered from 0 by ``part_no``. Concatenating
    the parts in that order gives the complete array, and every part but the last is full. A
    group with no non-null records yields one row with an empty array.

    Groups within the limit need one shuffle. Only records in oversized groups are numbered,
    using a distributed sort, so no task has to collect a whole oversized group. The lookup side
    of each join is materialized first, so Spark knows its size and broadcasts it if it is small.
    For long arrays, evaluate the result inside :func:`force_sort_based_aggregation`.
    """
    keyed_df = df.select(
        struct(*map(column, keys)).alias("key"), column(record_col).alias("record")
    )
    group_sizes_df = keyed_df.groupBy("key").agg(count("record").alias("size"))
    oversized_keys_df = snapshot(
        group_sizes_df.where(col("size") > max_length).select("key")
    )
    first_part_no = lit(0).cast("long")
    if oversized_keys_df.isEmpty():
        parts_df = keyed_df.withColumn(PART_NO, first_part_no)
    else:
        regular_df = keyed_df.join(oversized_keys_df, "key", "left_anti").withColumn(
            PART_NO, first_part_no
        )
        oversized_df = keyed_df.join(oversized_keys_df, "key", "left_semi").where(
            isnotnull("record")
        )
        parts_df = regular_df.unionByName(_split_into_parts(oversized_df, max_length))
    grouped = parts_df.groupBy(
        *(col("key")[name].alias(name) for name in keys), PART_NO
    )
    return grouped.agg(sort_array(collect_list("record")).alias(record_col))


def _split_into_parts(df: DataFrame, max_length: int) -> DataFrame:
    numbered_df = number_rows(df, ["key", "record"], "place")
    group_starts_df = snapshot(
        numbered_df.groupBy("key").agg(F.min("place").alias("first_place"))
    )
    part_no = expr(f"(place - first_place) DIV {max_length}")
    return numbered_df.join(group_starts_df, "key").select(
        "key", "record", part_no.alias(PART_NO)
    )
