"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from stowage.scratch import snapshot

SortKey = Column | str

_ORIGIN = "_origin_partition"

# monotonically_increasing_id() stores the partition ID above the lowest 33 bits.
_OFFSET_BITS = 33


def sort_rows(df: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """Sort rows globally, keeping partitions evenly sized even when the keys are skewed.

    ``orderBy`` sends all rows with the same key to one task. Here the source partition ID is
    used as a tiebreaker, so a hot key is spread over adjacent partitions even if its rows are
    exact duplicates. Unlike a random salt, the partition ID is stable across task retries.
    """
    return (
        df.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*keys, _ORIGIN)
        .drop(_ORIGIN)
        .sortWithinPartitions(*keys)
    )


def number_rows(
    df: DataFrame, keys: Sequence[SortKey], output_col: str = "place"
) -> DataFrame:
    """Add a consecutive, 1-based row number ordered by ``keys``.

    Rows are numbered within each sorted partition, then offset by the row count of the preceding
    partitions. Range boundaries are sampled and vary between runs, so the sorted rows are
    materialized before the partitions are counted.
    """
    if output_col in df.columns:
        raise ValueError(f"the rows have a column {output_col} already")
    sorted_df = snapshot(
        sort_rows(df, keys).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    starts_sql = ", ".join(
        f"{start}L" for start in accumulate(ordered_counts, initial=1)
    )
    offset = col(output_col).bitwiseAND((1 << _OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        output_col, get(expr(f"array({starts_sql})"), partition_id) + offset
    )


def top_k(df: DataFrame, keys: Sequence[SortKey], k: int) -> DataFrame:
    """Return the first ``k`` rows ordered by ``keys``. Each task emits only its local top ``k``."""
    return df.orderBy(*keys).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], keys: Sequence[SortKey], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group ordered by ``keys``, with a 1-based ``place`` column.

    Each task emits only its local top ``k`` per group, so whole groups are not shuffled. Spark
    applies this window group limit optimization only up to a configured threshold, so a larger
    ``k`` raises an error instead of running without it.
    """
    max_k = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > max_k:
        raise ValueError(
            f"k may be at most {max_k}; number_rows orders any number of rows"
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*keys))
    return df.withColumn("place", row_number).where(col("place") <= k)
