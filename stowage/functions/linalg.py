"""Conversions between Spark ML vectors and matrices and plain structs.

A vector struct is ``(type, size, indices, values)`` and a matrix struct is ``(type, num_rows,
num_cols, col_ptrs, row_indices, values, is_transposed)``. Type 0 is sparse and type 1 is dense.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    flatten,
    from_json,
    get,
    lit,
    nvl,
    sort_array,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructType, UserDefinedType

SPARSE, DENSE = 0, 1


def _forall_with_index(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Check that ``predicate(item, index)`` is true for every item, treating null as false."""
    return items.isNotNull() & (
        array_size(F.filter(items, predicate)) == array_size(items)
    )


def _has_no_nulls(items: Column) -> Column:
    return _forall_with_index(items, lambda item, _: item.isNotNull())


def _to_ml_type(ml_type: UserDefinedType, *fields: Column) -> Column:
    """Build an ML UDT value via a lossless JSON round trip, since Spark cannot cast to these types."""
    record = struct(
        *(f.alias(name) for f, name in zip(fields, ml_type.sqlType().names))
    )
    json_str = to_json(struct(record.alias("value")))
    return from_json(json_str, StructType().add("value", ml_type))["value"]


def is_vector(record: Column) -> Column:
    """Check whether a struct represents a valid vector. Never returns null."""
    size = record["size"]
    indices = record["indices"]
    values = record["values"]
    ascending_in_range = _forall_with_index(
        indices,
        lambda index, i: (index > nvl(get(indices, i - 1), lit(-1))) & (index < size),
    )
    valid_sparse = (
        (size >= 0) & (array_size(indices) == array_size(values)) & ascending_in_range
    )
    valid_layout = when(record["type"] == DENSE, True).when(
        record["type"] == SPARSE, valid_sparse
    )
    return coalesce(_has_no_nulls(values) & valid_layout, lit(False))


def to_vector(record: Column) -> Column:
    """Convert a struct that passes :func:`is_vector` to a dense or sparse vector."""
    fields = (record[name] for name in ("type", "size", "indices", "values"))
    return when(record["type"] == DENSE, array_to_vector(record["values"])).when(
        record["type"] == SPARSE, _to_ml_type(VectorUDT(), *fields)
    )


def is_sparse(vector_or_matrix: Column) -> Column:
    """Check whether a vector or matrix is stored in sparse format."""
    return unwrap_udt(vector_or_matrix)["type"] == SPARSE


def stored_values(vector_or_matrix: Column) -> Column:
    """Return the underlying values array: all entries if dense, only active entries if sparse."""
    return unwrap_udt(vector_or_matrix)["values"]


def vector_size(vector: Column) -> Column:
    """Return the number of entries in a vector, including zeros."""
    return when(is_sparse(vector), unwrap_udt(vector)["size"]).otherwise(
        array_size(stored_values(vector))
    )


def vector_entries(vector: Column) -> Column:
    """Return a vector's non-zero entries as ``(entry_no, entry_value)`` without densifying it."""
    indices = unwrap_udt(vector)["indices"]

    def build_entry(value: Column, i: Column) -> Column:
        index = when(is_sparse(vector), get(indices, i)).otherwise(i)
        return struct(index.alias("entry_no"), value.alias("entry_value"))

    return F.filter(
        transform(stored_values(vector), build_entry), lambda e: e["entry_value"] != 0
    )


def _slice_sparse_line(
    items: Column, pointers: Column, start: Column, major_idx: Column
) -> Column:
    """Slice out one CSC column or CSR row. The final pointer yields an empty slice."""
    return F.slice(items, start + 1, nvl(get(pointers, major_idx + 1), start) - start)


def is_matrix(record: Column) -> Column:
    """Check whether a struct represents a valid matrix. Never returns null.

    Values are stored in column-major order, or row-major order if the matrix is transposed.
    """
    num_rows = record["num_rows"]
    num_cols = record["num_cols"]
    transposed = record["is_transposed"]
    pointers = record["col_ptrs"]
    indices = record["row_indices"]
    values = record["values"]
    major_size = when(transposed, num_rows).otherwise(num_cols)
    minor_size = when(transposed, num_cols).otherwise(num_rows)
    num_values = array_size(values)

    def is_strictly_increasing(start: Column, major_idx: Column) -> Column:
        minor_indices = _slice_sparse_line(indices, pointers, start, major_idx)
        return minor_indices == sort_array(array_distinct(minor_indices))

    valid_pointers = (
        (array_size(pointers) - 1 == major_size)
        & (get(pointers, 0) == 0)
        & (get(pointers, major_size) == num_values)
        & _forall_with_index(
            pointers, lambda pointer, i: pointer >= nvl(get(pointers, i - 1), lit(0))
        )
        & (array_size(indices) == num_values)
    )
    in_range = _forall_with_index(
        indices, lambda index, _: (index >= 0) & (index < minor_size)
    )
    valid_sparse = when(
        valid_pointers & in_range, _forall_with_index(pointers, is_strictly_increasing)
    )
    valid_dense = num_values == num_rows.cast("long") * num_cols
    valid_layout = when(record["type"] == DENSE, valid_dense).when(
        record["type"] == SPARSE, valid_sparse
    )
    valid_shape = (num_rows >= 0) & (num_cols >= 0) & transposed.isNotNull()
    return coalesce(valid_shape & _has_no_nulls(values) & valid_layout, lit(False))


def to_matrix(record: Column) -> Column:
    """Convert a struct that passes :func:`is_matrix` to a dense or sparse matrix."""
    sparse = record["type"] == SPARSE
    matrix = _to_ml_type(
        MatrixUDT(),
        record["type"],
        record["num_rows"],
        record["num_cols"],
        when(sparse, record["col_ptrs"]),
        when(sparse, record["row_indices"]),
        record["values"],
        record["is_transposed"],
    )
    return when(record.isNotNull(), matrix)


def matrix_shape(matrix: Column) -> tuple[Column, Column]:
    """Return a matrix's shape as ``(num_rows, num_cols)``."""
    record = unwrap_udt(matrix)
    return record["numRows"], record["numCols"]


def matrix_cells(matrix: Column) -> Column:
    """Return a matrix's non-zero cells as ``(row_no, col_no, cell_value)`` without densifying it."""
    record = unwrap_udt(matrix)
    pointers = record["colPtrs"]
    values = record["values"]
    transposed = record["isTransposed"]
    minor_size = when(transposed, record["numCols"]).otherwise(record["numRows"])

    def build_cell(major_idx: Column, minor_idx: Column, value: Column) -> Column:
        return struct(
            when(transposed, major_idx).otherwise(minor_idx).alias("row_no"),
            when(transposed, minor_idx).otherwise(major_idx).alias("col_no"),
            value.alias("cell_value"),
        )

    def build_sparse_cells(start: Column, major_idx: Column) -> Column:
        return zip_with(
            _slice_sparse_line(record["rowIndices"], pointers, start, major_idx),
            _slice_sparse_line(values, pointers, start, major_idx),
            lambda minor_idx, value: build_cell(major_idx, minor_idx, value),
        )

    def build_dense_cell(value: Column, i: Column) -> Column:
        return build_cell((i / minor_size).cast("int"), i % minor_size, value)

    cells = when(
        is_sparse(matrix), flatten(transform(pointers, build_sparse_cells))
    ).otherwise(transform(values, build_dense_cell))
    return F.filter(cells, lambda cell: cell["cell_value"] != 0)
