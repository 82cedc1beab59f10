"""Conform DataFrames to the storage types that tables support.

Tables support one integer type (bigint), one floating-point type (double) and one decimal type
(``decimal(38,9)``), as well as booleans, strings, binary, dates, timestamps with and without a
time zone, ML vectors and matrices, structs, and arrays of any of these.
"""

from __future__ import annotations

from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from stowage.errors import UnsupportedTypeError, reject
from stowage.functions.decimals import NUMERIC
from stowage.functions.nested import normalize_arrays, holds, transform_nested
from stowage.operators.columns import description_metadata, replace_columns
from stowage.sqltext import column, quote

# Maximum nesting depth of structs within a column.
MAX_RECORD_DEPTH = 14

_PASSTHROUGH_TYPES = (
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
    VectorUDT,
    MatrixUDT,
)


def _to_storage_type(dtype: DataType, path: tuple[str, ...]) -> DataType:
    match dtype:
        case IntegralType():
            return LongType()
        case FloatType() | DoubleType():
            return DoubleType()
        case StringType() | CharType() | VarcharType():
            return StringType()
        case DecimalType() if dtype.scale <= NUMERIC.scale:
            return NUMERIC
        case DecimalType():
            reason = f"has over {NUMERIC.scale} fraction digits; round it, or use a wide decimal"
        case ArrayType(elementType=ArrayType()):
            reason = "is a list of lists; wrap the inner list in a record"
        case ArrayType():
            element_type = _to_storage_type(dtype.elementType, path)
            return ArrayType(
                element_type, dtype.containsNull or holds(dtype, _may_overflow)
            )
        case StructType() if len(path) > MAX_RECORD_DEPTH:
            reason = f"is a record nested more than {MAX_RECORD_DEPTH} deep"
        case StructType():
            return StructType([_to_storage_field(field, path) for field in dtype])
        case MapType():
            reason = "is a map; turn it into a list of records with map_entries"
        case _ if isinstance(dtype, _PASSTHROUGH_TYPES):
            return dtype
        case _:
            reason = f"has the unsupported type {dtype.simpleString()}"
    raise UnsupportedTypeError(f"{'.'.join(path)} {reason}")


def _to_storage_field(field: StructField, parent_path: tuple[str, ...]) -> StructField:
    return StructField(
        field.name,
        _to_storage_type(field.dataType, (*parent_path, field.name)),
        field.nullable or holds(field.dataType, _may_overflow),
        _to_storage_metadata(field),
    )


def _to_storage_metadata(field: StructField) -> dict[str, object]:
    """Drop Spark-internal metadata (watermarks, length limits) so it cannot constrain a table."""
    user_metadata = {
        k: v for k, v in field.metadata.items() if not k.startswith(("__", "spark."))
    }
    return user_metadata | description_metadata(field)


def _may_overflow(dtype: DataType) -> bool:
    max_integer_digits = NUMERIC.precision - NUMERIC.scale
    return (
        isinstance(dtype, DecimalType)
        and dtype.precision - dtype.scale > max_integer_digits
    )


def _checked_decimal_cast(value: Column, _: DataType) -> Column:
    """Cast to ``NUMERIC``, failing on overflow. A plain non-ANSI cast would silently return null."""
    cast_value = coalesce(
        value.try_cast(NUMERIC), reject("a decimal is too large to be stored")
    )
    return when(value.isNotNull(), cast_value)


def _convert_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    return transform_nested(
        value, source_type, _may_overflow, _checked_decimal_cast
    ).cast(target_type)


def _contains_arrays(field: StructField) -> bool:
    return holds(field.dataType, lambda dtype: isinstance(dtype, ArrayType))


def to_storage_schema(schema: StructType) -> StructType:
    """Return the storage schema for ``schema``. Raise if it contains an unsupported type."""
    return _to_storage_type(schema, ())


def conform_types(df: DataFrame) -> DataFrame:
    """Widen numeric fields at any depth to their storage types, without changing any value."""
    widened_cols = {
        source.name: _convert_value(
            column(source.name), source.dataType, target.dataType
        )
        for source, target in zip(df.schema, to_storage_schema(df.schema))
        if source.dataType != target.dataType
    }
    return replace_columns(df, widened_cols)


def conform(df: DataFrame) -> DataFrame:
    """Convert rows to their storage representation. This operation is idempotent.

    In addition to :func:`conform_types`, this drops null array elements and replaces null arrays
    with empty ones. If a field has both a comment and a description, the comment overwrites the
    description.
    """

    def conform_column(source: StructField, target: StructField) -> Column:
        value = column(source.name)
        if source.dataType != target.dataType or _contains_arrays(source):
            normalized = normalize_arrays(value, source.dataType)
            value = _convert_value(normalized, source.dataType, target.dataType)
        return value.alias(source.name, metadata=target.metadata)

    field_pairs = zip(df.schema.toNullable(), to_storage_schema(df.schema).toNullable())
    return df.select(
        *(
            conform_column(s, t) if s != t or _contains_arrays(s) else quote(s.name)
            for s, t in field_pairs
        )
    )
