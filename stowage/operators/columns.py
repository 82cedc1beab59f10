"""Helpers for selecting, replacing and annotating columns."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from stowage.errors import SchemaMismatchError
from stowage.functions.nested import (
    ColumnTransform,
    TypePredicate,
    element_type,
    holds,
    transform_nested,
    walk_fields,
)
from stowage.sqltext import column, quote


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace column values. Unlike ``withColumns``, this preserves column metadata."""
    if not replacements:
        return df
    return df.select(
        *(
            (
                replacements[f.name].alias(f.name, metadata=f.metadata)
                if f.name in replacements
                else quote(f.name)
            )
            for f in df.schema
        )
    )


def rewrite_columns(
    df: DataFrame,
    predicate: TypePredicate,
    transform: ColumnTransform,
    schema: StructType | None = None,
) -> DataFrame:
    """Apply ``transform`` at any depth where the type matches ``predicate``.

    Types are taken from ``schema`` if given, otherwise from ``df``.
    """
    replacements = {
        field.name: transform_nested(
            column(field.name), field.dataType, predicate, transform
        )
        for field in schema or df.schema
        if holds(field.dataType, predicate)
    }
    return replace_columns(df, replacements)


def annotate_columns(
    df: DataFrame, annotations: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Add entries to the metadata of top-level columns."""
    merged = {
        name: {**df.schema[name].metadata, **entries}
        for name, entries in annotations.items()
    }
    if all(metadata == df.schema[name].metadata for name, metadata in merged.items()):
        return df
    return df.select(
        *(
            (
                column(name).alias(name, metadata=merged[name])
                if name in merged
                else quote(name)
            )
            for name in df.columns
        )
    )


def description_of(field: StructField) -> str | None:
    """Return a field's comment, falling back to its description."""
    comment = field.metadata.get("comment")
    return field.metadata.get("description") if comment is None else comment


def description_metadata(field: StructField) -> dict[str, str]:
    """Return metadata with the field's description under both of the keys that readers use."""
    description = description_of(field)
    return (
        {}
        if description is None
        else {"comment": description, "description": description}
    )


def _project_value(value: Column, target_type: DataType) -> Column:
    if isinstance(target_type, StructType):
        fields = (
            _project_value(value[field.name], field.dataType).alias(field.name)
            for field in target_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType) and isinstance(
        element_type(target_type), StructType
    ):
        return F.transform(
            value, lambda item: _project_value(item, target_type.elementType)
        )
    return value


def select_by_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and order fields by name to match ``schema``, including inside structs and arrays.

    A cast would match nested fields by position. ``DataFrame.to`` alone would fill a misspelt
    field with nulls, and would read every field of a struct to return just one of them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    source_fields = {
        tuple(map(str.lower, path)): field for path, field in walk_fields(df.schema)
    }
    for path, _ in walk_fields(schema):
        if tuple(map(str.lower, path)) not in source_fields:
            raise SchemaMismatchError(f"the source has no field {'.'.join(path)}")

    def project_field(field: StructField) -> Column:
        metadata = source_fields[(field.name.lower(),)].metadata | field.metadata
        return _project_value(column(field.name), field.dataType).alias(
            field.name, metadata=metadata
        )

    projected_df = df.select(*map(project_field, schema))
    types_match = projected_df.schema.simpleString() == schema.simpleString()
    return projected_df if types_match else projected_df.to(schema.toNullable())
