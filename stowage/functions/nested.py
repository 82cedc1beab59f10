"""Column expressions for arbitrarily nested structs and arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_compact, coalesce, lit, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from stowage.sqltext import quote

TypePredicate = Callable[[DataType], bool]
ColumnTransform = Callable[[Column, DataType], Column]


def element_type(dtype: DataType) -> DataType:
    """Return the innermost element type of an array, or the type itself if it is not an array."""
    return element_type(dtype.elementType) if isinstance(dtype, ArrayType) else dtype


def walk_fields(dtype: DataType) -> Iterator[tuple[tuple[str, ...], StructField]]:
    """Recursively yield ``(path, field)`` for every field, parents before children."""
    base_type = element_type(dtype)
    if isinstance(base_type, StructType):
        for field in base_type:
            yield (field.name,), field
            for path, nested_field in walk_fields(field.dataType):
                yield (field.name, *path), nested_field


def holds(dtype: DataType, predicate: TypePredicate) -> bool:
    """Return whether a type, or any type nested in it, matches ``predicate``."""
    if predicate(dtype):
        return True
    if isinstance(dtype, ArrayType):
        return holds(dtype.elementType, predicate)
    return isinstance(dtype, StructType) and any(
        holds(f.dataType, predicate) for f in dtype
    )


def transform_nested(
    value: Column, dtype: DataType, predicate: TypePredicate, transform: ColumnTransform
) -> Column:
    """Apply ``transform`` at every nesting level whose type matches ``predicate``, innermost first.

    Null structs stay null, and subtrees with no matching type are not rebuilt.
    """
    result = value
    if isinstance(dtype, ArrayType) and holds(dtype.elementType, predicate):
        result = F.transform(
            value,
            lambda item: transform_nested(
                item, dtype.elementType, predicate, transform
            ),
        )
    elif isinstance(dtype, StructType):
        for field in dtype:
            if holds(field.dataType, predicate):
                transformed = transform_nested(
                    value[field.name], field.dataType, predicate, transform
                )
                result = result.withField(quote(field.name), transformed)
    return transform(result, dtype) if predicate(dtype) else result


def normalize_arrays(value: Column, dtype: DataType) -> Column:
    """Recursively drop null elements and replace null arrays with empty arrays."""
    return transform_nested(
        value,
        dtype,
        lambda nested_type: isinstance(nested_type, ArrayType),
        lambda items, _: coalesce(array_compact(items), array()),
    )


def count_matches_at_path(
    value: Column,
    dtype: DataType,
    path: Sequence[str],
    predicate: Callable[[Column], Column],
) -> Column:
    """Count the values at ``path`` within ``value`` that match ``predicate``.

    Arrays along the path are traversed implicitly. Null parent structs and null arrays count as 0.
    """
    zero = lit(0).cast("long")
    if isinstance(dtype, ArrayType):
        total = aggregate(
            value,
            zero,
            lambda acc, item: acc
            + count_matches_at_path(item, dtype.elementType, path, predicate),
        )
        return coalesce(total, zero)
    if not path:
        return when(predicate(value), 1).otherwise(zero)
    nested_count = count_matches_at_path(
        value[path[0]], dtype[path[0]].dataType, path[1:], predicate
    )
    return when(value.isNotNull(), nested_count).otherwise(zero)
