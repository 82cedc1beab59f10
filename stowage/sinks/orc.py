"""Date and timestamp handling for ORC writes.

ORC's native types shift values in the last second of 1969 and in the ten days skipped by the
1582 Gregorian calendar reform. Staging avoids this by storing integers. Exports need the native
types, so they reject the affected values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, StructType, TimestampType

from stowage.errors import reject
from stowage.functions.times import calendar_day, utc_date
from stowage.operators.columns import replace_columns, rewrite_columns
from stowage.sqltext import column

_ORC_UNSAFE_DATE_RANGE = (date(1582, 10, 5), date(1582, 10, 14))
_ORC_UNSAFE_MICROS_RANGE = (-999_000, -1)


def _is_temporal(dtype: DataType) -> bool:
    return isinstance(dtype, (DateType, TimestampType))


def times_to_numbers(df: DataFrame) -> DataFrame:
    """Convert dates to days and timestamps to microseconds since the Unix epoch."""

    def to_epoch(value: Column, dtype: DataType) -> Column:
        return (unix_date if isinstance(dtype, DateType) else unix_micros)(value)

    return rewrite_columns(df, _is_temporal, to_epoch)


def numbers_to_times(df: DataFrame, schema: StructType) -> DataFrame:
    """Reverse :func:`times_to_numbers`, given the original ``schema``."""

    def from_epoch(value: Column, dtype: DataType) -> Column:
        return (
            date_from_unix_date if isinstance(dtype, DateType) else timestamp_micros
        )(value)

    restored_df = rewrite_columns(df, _is_temporal, from_epoch, schema)
    # Rebuilding a struct drops its field descriptions, so cast to restore them.
    cast_exprs = {f.name: column(f.name).cast(f.dataType) for f in schema.toNullable()}
    return replace_columns(restored_df, cast_exprs)


def reject_unsafe_times(df: DataFrame) -> DataFrame:
    """Add a check that fails the job on any date or timestamp that ORC cannot round-trip."""

    def validate(value: Column, dtype: DataType) -> Column:
        day = value if isinstance(dtype, DateType) else utc_date(value)
        is_unsafe = day.between(*map(calendar_day, _ORC_UNSAFE_DATE_RANGE))
        if isinstance(dtype, TimestampType):
            is_unsafe |= unix_micros(value).between(*_ORC_UNSAFE_MICROS_RANGE)
        return when(
            is_unsafe, reject("ORC cannot hold one of the times exactly")
        ).otherwise(value)

    return rewrite_columns(df, _is_temporal, validate)
