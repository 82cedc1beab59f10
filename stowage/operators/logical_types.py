"""Logical types that Spark lacks, stored as a physical type with a metadata annotation.

Tables persist the annotation and reject values that are invalid for the logical type.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import deepcopy
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from stowage.errors import UnsupportedTypeError, reject
from stowage.functions.decimals import is_wide_decimal
from stowage.functions.nested import count_matches_at_path, element_type, walk_fields
from stowage.functions.times import is_time_of_day, parse_datetime
from stowage.operators.columns import replace_columns
from stowage.sqltext import column

LOGICAL_TYPE_KEY = "logical_type"


class _LogicalTypeSpec(NamedTuple):
    dtype: DataType
    accepts: Callable[[Column], Column]


_LOGICAL_TYPE_SPECS = {
    "wide_decimal": _LogicalTypeSpec(StringType(), is_wide_decimal),
    "datetime": _LogicalTypeSpec(
        StringType(), lambda text: parse_datetime(text).isNotNull()
    ),
    "time": _LogicalTypeSpec(LongType(), is_time_of_day),
    "geography": _LogicalTypeSpec(StringType(), lambda _: lit(True)),
}


def annotate_logical_types(
    df: DataFrame, logical_types: Mapping[str, str]
) -> DataFrame:
    """Annotate fields as ``wide_decimal``, ``datetime``, ``time`` or ``geography``.

    Fields nested in structs and arrays are addressed by dotted path, such as ``visits.place``.
    An annotation on an array applies to its elements.
    """
    fields = _fields_by_path(df.schema)
    for name, logical_type in logical_types.items():
        if logical_type not in _LOGICAL_TYPE_SPECS:
            raise UnsupportedTypeError(
                f"unknown type {logical_type!r}; use one of {list(_LOGICAL_TYPE_SPECS)}"
            )
        physical_type = _LOGICAL_TYPE_SPECS[logical_type].dtype
        if (
            name not in fields
            or element_type(fields[name][1].dataType) != physical_type
        ):
            raise UnsupportedTypeError(
                f"{name} must be a {physical_type.simpleString()} to be a {logical_type}"
            )
    if logical_types.items() <= get_logical_types(df.schema).items():
        return df
    schema = deepcopy(df.schema)
    for name, (_, field) in _fields_by_path(schema).items():
        if name in logical_types:
            field.metadata = {**field.metadata, LOGICAL_TYPE_KEY: logical_types[name]}

    def annotate_column(old: StructField, new: StructField) -> Column:
        value = column(old.name)
        value = value if old.dataType == new.dataType else value.cast(new.dataType)
        return value if old == new else value.alias(new.name, metadata=new.metadata)

    return df.select(*map(annotate_column, df.schema, schema))


def get_logical_types(schema: StructType) -> dict[str, str]:
    """Return the logical type of each annotated field, including nested ones, by dotted path."""
    fields = _fields_by_path(schema).items()
    return {
        name: field.metadata[LOGICAL_TYPE_KEY]
        for name, (_, field) in fields
        if LOGICAL_TYPE_KEY in field.metadata
    }


def matches_logical_type(value: Column, mark: str) -> Column:
    """Return whether ``value`` is valid for the logical type ``mark``. Null is always valid."""
    return value.isNull() | _LOGICAL_TYPE_SPECS[mark].accepts(value).eqNullSafe(True)


def enforce_types(df: DataFrame, logical_types: Mapping[str, str]) -> DataFrame:
    """Add inline checks that fail the job on any value that is invalid for its logical type."""
    fields = _fields_by_path(df.schema)
    checked_cols = {}
    for name, logical_type in logical_types.items():
        root, *subpath = fields[name][0]
        invalid_count = count_matches_at_path(
            column(root),
            df.schema[root].dataType,
            subpath,
            partial(_violates_logical_type, logical_type),
        )
        error_expr = reject(f"{name} holds a value that is not a {logical_type}")
        checked_cols[root] = when(invalid_count > 0, error_expr).otherwise(
            checked_cols.get(root, column(root))
        )
    return replace_columns(df, checked_cols)


def _violates_logical_type(mark: str, value: Column) -> Column:
    return ~matches_logical_type(value, mark)


def _fields_by_path(
    schema: StructType,
) -> dict[str, tuple[tuple[str, ...], StructField]]:
    return {".".join(path): (path, field) for path, field in walk_fields(schema)}
