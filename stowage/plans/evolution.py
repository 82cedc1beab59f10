"""Check a load's schema against an existing table and plan the required schema evolution."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    UserDefinedType,
)

from stowage.errors import SchemaMismatchError
from stowage.functions.nested import holds, walk_fields
from stowage.operators.columns import description_of
from stowage.operators.logical_types import get_logical_types
from stowage.plans.definition import TableDefinition


@dataclass(frozen=True)
class SchemaEvolution:
    """The changes to apply to a table before writing a load to it."""

    new_columns: tuple[StructField, ...]
    new_descriptions: dict[str, str]
    definition: TableDefinition


def _type_signature(dtype: DataType) -> str:
    """Return a type's signature, omitting struct fields because they are compared individually."""
    if isinstance(dtype, ArrayType):
        return f"list of {_type_signature(dtype.elementType)}"
    return "record" if isinstance(dtype, StructType) else dtype.simpleString()


def field_type_signatures(schema: StructType) -> dict[tuple[str, ...], str]:
    """Map each field's lowercased path to its type signature, in schema order."""
    return {
        tuple(name.lower() for name in path): _type_signature(field.dataType)
        for path, field in walk_fields(schema)
    }


def _find_new_columns(
    table_schema: StructType, load_schema: StructType
) -> tuple[StructField, ...]:
    table_types = field_type_signatures(table_schema)
    for path, load_type in field_type_signatures(load_schema).items():
        name = ".".join(path)
        if path in table_types and load_type != table_types[path]:
            raise SchemaMismatchError(
                f"{name} is {table_types[path]} in the table but would be {load_type}"
            )
        if path not in table_types and path[:1] in table_types:
            raise SchemaMismatchError(
                f"{name} is new, and only top-level columns can be added"
            )
    return tuple(
        field for field in load_schema if (field.name.lower(),) not in table_types
    )


def plan_evolution(
    table_schema: StructType,
    definition: TableDefinition,
    load_schema: StructType,
    *,
    load_requires: Collection[str] | None = None,
    allow_addition: bool = False,
    allow_relaxation: bool = False,
) -> SchemaEvolution:
    """Check schema compatibility and return the table changes a load needs, without reading data.

    Fields are matched by name, ignoring order and case. Fields missing from the load are null.

    :param load_requires: the fields the load declares non-null. Any other required field in the
        table must be relaxed to nullable. If None, the table's constraints are kept and the
        values are validated on write.
    """
    new_columns = _find_new_columns(table_schema, load_schema)
    if new_columns and not allow_addition:
        names = ", ".join(field.name for field in new_columns)
        raise SchemaMismatchError(
            f"the table has no column {names}; set allow_field_addition"
        )
    for field in new_columns:
        if holds(field.dataType, lambda dtype: isinstance(dtype, UserDefinedType)):
            raise SchemaMismatchError(
                f"a column like {field.name} can only come with an overwrite"
            )

    required = definition.required
    if load_requires is not None:
        non_null_fields = {name.lower() for name in load_requires}
        relaxed_fields = [
            name for name in required if name.lower() not in non_null_fields
        ]
        if relaxed_fields and not allow_relaxation:
            names = ", ".join(relaxed_fields)
            raise SchemaMismatchError(
                f"the table requires {names}; set allow_field_relaxation"
            )
        required = tuple(name for name in required if name not in relaxed_fields)

    load_descriptions = {
        field.name.lower(): description_of(field) for field in load_schema
    }
    new_descriptions = {
        field.name: description
        for field in table_schema
        if (description := load_descriptions.get(field.name.lower()))
        not in (None, description_of(field))
    }
    logical_types = {
        **definition.logical_types,
        **get_logical_types(StructType(list(new_columns))),
    }
    new_definition = replace(definition, required=required, logical_types=logical_types)
    return SchemaEvolution(new_columns, new_descriptions, new_definition)
