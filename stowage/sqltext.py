"""Quote identifiers and literals for use in SQL statements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def quote(*parts: str) -> str:
    """Escape and backtick-quote each part of an identifier, joining the parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Return a SQL string literal. Dollar signs are escaped because Spark expands ``${...}``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def format_properties(properties: Mapping[str, str]) -> str:
    """Format table properties or options as a parenthesised list of key-value pairs."""
    return (
        "("
        + ", ".join(
            f"{quote_literal(k)} = {quote_literal(v)}" for k, v in properties.items()
        )
        + ")"
    )


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains a dot."""
    return col(quote(name))


def column_definition(field: StructField) -> str:
    """Return a field's DDL for ``CREATE TABLE`` or ``ADD COLUMNS``, including nested comments."""
    comment = field.metadata.get("comment")
    definition = f"{quote(field.name)} {_format_type(field.dataType)}"
    return (
        definition
        if comment is None
        else f"{definition} COMMENT {quote_literal(comment)}"
    )


def _format_type(dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        return f"ARRAY<{_format_type(dtype.elementType)}>"
    if isinstance(dtype, StructType):
        return f"STRUCT<{', '.join(map(column_definition, dtype))}>"
    return dtype.simpleString()
