"""Grouped aggregations: sums, counts and the top row per group.

Each uses partial aggregation before the shuffle, so a task emits one row per key it has seen
and hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, struct, try_divide

from stowage.functions.text import split_on_literal
from stowage.operators.ordering import number_rows, top_k
from stowage.sqltext import column


def group_sums(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per group, keeping the measure's column name."""
    return df.groupBy(*map(column, keys)).agg(
        *(F.sum(column(m)).alias(m) for m in measures)
    )


def group_ratio(
    df: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    output_col: str = "ratio",
) -> DataFrame:
    """Return both sums per group and their ratio, which is null where the denominator is zero."""
    sums_df = group_sums(df, keys, [numerator, denominator])
    return sums_df.withColumn(
        output_col, try_divide(column(numerator), column(denominator))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    ranking_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return each group's row with the greatest ``ranking_cols``, compared in order, nulls lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Any
    ``aggregates`` are computed over the whole group and added under their keyword names.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *ranking_cols)]
    top_row = F.max(struct(*map(column, [*ranking_cols, *tiebreak_cols]))).alias(
        "_best"
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated_df = df.groupBy(*map(column, keys)).agg(top_row, *extra_aggs)
    output_cols = (
        column(n) if n in keys else col("_best")[n].alias(n) for n in df.columns
    )
    return aggregated_df.select(*output_cols, *aggregates)


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Return each distinct value's count as ``n_rows`` and its frequency rank as ``place``.

    The most frequent value ranks first, and ties go to the smaller value, nulls first. The column
    may have as many distinct values as rows.
    """
    counts_df = df.groupBy(column(col_name)).agg(count("*").alias("n_rows"))
    return number_rows(counts_df, [desc("n_rows"), column(col_name).asc_nulls_first()])


def top_tokens(df: DataFrame, col_name: str, separator: str, k: int) -> DataFrame:
    """Return a delimited column's ``k`` most frequent tokens as ``piece`` and ``occurrences``."""
    tokens_df = df.select(
        explode(split_on_literal(column(col_name), separator)).alias("piece")
    )
    counts_df = tokens_df.groupBy("piece").agg(count("*").alias("occurrences"))
    return top_k(counts_df, [desc("occurrences"), "piece"], k)
