"""Column expressions shared by the operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from stowage.sqltext import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` in order. The default pattern matches words."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every array element. Aggregating over an
    empty array binds it to a variable instead and, unlike ``transform``, does not copy the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, compared case-insensitively."""
    excluded_names = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names.

    The struct is evaluated once per row, even if the result is filtered on one of its fields.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline(array(struct_col)))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


def unpack_row(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct. ``output_cols`` replace same-named fields or are appended."""
    remaining_cols = dict(output_cols)
    row_cols = [
        (
            remaining_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining_cols
            else col("row")[name].alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_cols, *(value.alias(name) for name, value in remaining_cols.items())
    )


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by id (nulls last), then text hash.

    Rows with the same id and text share a key and are treated as one document.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
