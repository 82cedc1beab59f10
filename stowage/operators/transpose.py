"""Transpose grouped sums into one row per measure and one column per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from stowage.operators.aggregates import group_sums
from stowage.operators.wide import (
    collect_pivot_keys,
    get_pivot_keys,
    build_pivot_columns,
    select_pivot_columns,
)
from stowage.scratch import snapshot
from stowage.sqltext import column, quote_literal, quote


def transpose_sums(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures by group, returning one row per ``measure`` and one column per group.

    Groups are ordered by their keys cast to strings, and rows with a null key are dropped. Each
    column's pivot key is its group's key values. The input is scanned once, and the sums are
    collected into rows only after the group count has been checked against the column limit.
    """
    string_keys_df = df.withColumns({key: column(key).cast("string") for key in keys})
    sums_df = snapshot(
        group_sums(string_keys_df.dropna(subset=list(map(quote, keys))), keys, measures)
    )
    pivot_cols = build_pivot_columns(
        collect_pivot_keys(sums_df.select(*map(column, keys)))
    )
    long_df = sums_df.unpivot(
        list(map(column, keys)), list(map(column, measures)), "measure", "_total"
    )
    ordered_totals = sort_array(collect_list(struct(*map(column, keys), "_total")))[
        "_total"
    ]
    totals_df = long_df.groupBy("measure").agg(ordered_totals.alias("totals"))
    return select_pivot_columns(
        totals_df, ["measure"], {col: f"totals[{col.number - 1}]" for col in pivot_cols}
    )


def unpivot_transposed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a transposed table to ``measure``, 1-based ``column_no``, the keys and ``total``."""
    pivot_keys = get_pivot_keys(df)
    totals_sql = (
        f"array({', '.join(map(quote, pivot_keys))})"
        if pivot_keys
        else "array_repeat(0L, 0)"
    )
    exploded_df = df.selectExpr(
        "measure", f"posexplode({totals_sql}) AS (position, total)"
    )
    key_exprs = []
    for i, key in enumerate(keys):
        literals = ", ".join(
            quote_literal(pivot_key[i]) for pivot_key in pivot_keys.values()
        )
        key_exprs.append(f"string(array({literals})[position]) AS {quote(key)}")
    return exploded_df.selectExpr(
        "measure", "position + 1 AS column_no", *key_exprs, "total"
    )
