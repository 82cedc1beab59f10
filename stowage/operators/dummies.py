"""Dummy encoding: one 0/1 indicator column per category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StringType

from stowage.operators.wide import (
    PivotColumn,
    collect_pivot_keys,
    build_pivot_columns,
    select_pivot_columns,
)
from stowage.sqltext import column, quote


@dataclass(frozen=True)
class DummyEncoding:
    """A fitted dummy encoding. Each indicator's pivot key is its source column and category.

    Indicators are ordered by column and then by value. Nulls and categories not seen during
    fitting are encoded as all zeros.
    """

    columns: tuple[str, ...]
    indicators: tuple[PivotColumn, ...]

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str] | None = None) -> DummyEncoding:
        """Fit an encoding to ``columns`` (default: all string columns) in a single scan."""
        if columns is None:
            columns = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, StringType)
            ]
        if not columns:
            return cls((), ())
        string_df = df.select(
            *(column(name).cast("string").alias(name) for name in columns)
        )
        pivot_keys = collect_pivot_keys(
            string_df.unpivot([], None, "source", "value").dropna().distinct()
        )
        pivot_keys.sort(key=lambda pivot_key: columns.index(pivot_key[0]))
        return cls(tuple(columns), build_pivot_columns(pivot_keys))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Index-encode the columns, replacing each category with its indicator number.

        The result carries the same information as the wide format. The lookup table is safe to
        broadcast because its size is bounded by the table column limit.
        """
        for name in self.columns:
            indicators = [
                indicator
                for indicator in self.indicators
                if indicator.origin[0] == name
            ]
            lookup = pa.table(
                {
                    "_category": pa.array(
                        [indicator.origin[1] for indicator in indicators], pa.string()
                    ),
                    "_number": pa.array(
                        [indicator.number for indicator in indicators], pa.int32()
                    ),
                }
            )
            lookup_df = broadcast(df.sparkSession.createDataFrame(lookup))
            joined_df = df.join(
                lookup_df, column(name).cast("string") == col("_category"), "left"
            )
            df = joined_df.withColumn(name, col("_number")).drop("_category", "_number")
        return df

    def cells(self) -> dict[PivotColumn, str]:
        """Return the SQL expression that derives each indicator from the index-encoded columns."""
        return {
            ind: f"tinyint({quote(ind.origin[0])} <=> {ind.number})"
            for ind in self.indicators
        }

    def wide(self, df: DataFrame) -> DataFrame:
        """Return the unencoded columns followed by all indicator columns."""
        passthrough_cols = [name for name in df.columns if name not in self.columns]
        return select_pivot_columns(self.narrow(df), passthrough_cols, self.cells())


def dummy_encode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace ``columns`` (default: all string columns) with one 0/1 column per distinct value."""
    return DummyEncoding.find(df, columns).wide(df)
