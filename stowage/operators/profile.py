"""Single-pass column profiling with bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)
from pyspark.sql.types import NumericType

from stowage.errors import UnsupportedTypeError
from stowage.sqltext import column

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Maximum rank error of an approximate quartile, as a fraction of the number of values.
QUARTILE_ERROR = 0.0001


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _summary_aggregates(df: DataFrame, name: str) -> list[Column]:
    numeric_col = column(name) if _is_numeric(df, name) else lit(None)
    return [
        lit(name).alias("column_name"),
        count(column(name)).alias("n"),
        avg(numeric_col.cast("double")).alias("mean"),
        stddev_samp(numeric_col.cast("double")).alias("stddev"),
    ]


def _aggregate_profiles(
    df: DataFrame, profiles: Sequence[Sequence[Column]]
) -> DataFrame:
    profile_structs = array(*(struct(*aggregates) for aggregates in profiles))
    return df.agg(profile_structs.alias("profiles")).select(inline("profiles"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, mean and stddev (if numeric), and min/max as strings."""
    profiles = [
        [
            *_summary_aggregates(df, name),
            F.min(column(name)).cast("string").alias("min_value"),
            F.max(column(name)).cast("string").alias("max_value"),
        ]
        for name in columns
    ]
    return _aggregate_profiles(df, profiles)


def describe_numbers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each numeric column's count, mean, stddev, min, max and approximate quartiles.

    Quartiles use a mergeable sketch because exact ones would collect every distinct value in
    a single task.
    """
    names = columns or [name for name in df.columns if _is_numeric(df, name)]
    if not names or not all(_is_numeric(df, name) for name in names):
        raise UnsupportedTypeError("quartiles need numeric columns")
    profiles = []
    for name in names:
        value = column(name)
        percentiles = percentile_approx(
            value, list(QUARTILES.values()), int(1 / QUARTILE_ERROR)
        )
        quartiles = (percentiles[i].alias(label) for i, label in enumerate(QUARTILES))
        min_value = F.min(value).alias("min_value")
        max_value = F.max(value).alias("max_value")
        profiles.append(
            [*_summary_aggregates(df, name), min_value, *quartiles, max_value]
        )
    return _aggregate_profiles(df, profiles)
