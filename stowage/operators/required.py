"""NOT NULL constraints on top-level and nested fields.

Parquet tables accept nulls regardless of their schema, so the constraint is enforced on write.
Fields are addressed by dotted path, such as ``friends.links.uri``. Null arrays, null elements and
null structs contain no fields, so they do not violate constraints on their nested fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from stowage.errors import DefinitionError, reject
from stowage.functions.nested import count_matches_at_path, walk_fields
from stowage.operators.columns import replace_columns
from stowage.sqltext import column


def get_required_paths(schema: StructType) -> tuple[str, ...]:
    """Return the dotted paths of the schema's non-nullable fields, excluding arrays."""
    return tuple(
        ".".join(path)
        for path, field in walk_fields(schema)
        if not field.nullable and not isinstance(field.dataType, ArrayType)
    )


def resolve_required(
    schema: StructType, fields: Iterable[str]
) -> dict[str, tuple[str, ...]]:
    """Map each dotted path to its components. Raises if a field is unknown or is an array."""
    paths_by_name = {
        ".".join(path): path
        for path, field in walk_fields(schema)
        if not isinstance(field.dataType, ArrayType)
    }
    try:
        return {name: paths_by_name[name] for name in fields}
    except KeyError as exc:
        raise DefinitionError(
            f"cannot require {exc}: no such field, or it is a list"
        ) from None


def _count_nulls_in_row(schema: StructType, path: Sequence[str]) -> Column:
    return count_matches_at_path(
        column(path[0]), schema[path[0]].dataType, path[1:], isnull
    )


def enforce_required(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add inline checks that fail the job if any of ``fields`` is null.

    The checks run as part of the write that consumes the rows, so they need no extra scan.
    """
    checked_cols: dict[str, Column] = {}
    for name, path in resolve_required(df.schema, fields).items():
        root_field = df.schema[path[0]]
        if len(path) > 1 or root_field.nullable:
            has_nulls = _count_nulls_in_row(df.schema, path) > 0
            checked_cols[root_field.name] = when(
                has_nulls, reject(f"the required field {name} is null")
            ).otherwise(checked_cols.get(root_field.name, column(root_field.name)))
    return replace_columns(df, checked_cols)


def count_required_violations(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the nulls (``violations``) and affected rows (``bad_rows``), one row per field."""
    field_stats = []
    for name, path in resolve_required(df.schema, fields).items():
        null_count = _count_nulls_in_row(df.schema, path)
        field_stats.append(
            struct(
                lit(name).alias("field_path"),
                coalesce(F.sum(null_count), lit(0)).alias("violations"),
                count_if(null_count > 0).alias("bad_rows"),
            )
        )
    return df.agg(array(*field_stats).alias("fields")).select(inline("fields"))
