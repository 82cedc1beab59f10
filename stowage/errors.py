"""Exception types and helpers for raising row-level validation errors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import lit, raise_error


class StowageError(Exception):
    """Base class for all Stowage errors."""


class TableNotFoundError(StowageError):
    """The table does not exist."""


class TableExistsError(StowageError):
    """The table already exists and the save mode does not allow writing to it."""


class ReadOnlyTableError(StowageError):
    """The target is a view or an external table and cannot be modified."""


class DefinitionError(StowageError, ValueError):
    """The partitioning, clustering, partition ID or field name is invalid for the table."""


class UnsupportedTypeError(StowageError, TypeError):
    """A column has a data type that tables do not support."""


class SchemaMismatchError(StowageError):
    """A schema differs from the table schema in a way the caller has not allowed."""


class RejectedRowError(StowageError):
    """A row violates a table constraint, so the entire load was rejected."""


class PartitionFilterRequiredError(StowageError):
    """The table cannot be read without a partition filter."""


class RowCountMismatchError(StowageError):
    """The written row count differs from the input row count, so the load was not committed."""


class OutOfOrderLoadError(StowageError):
    """A sequenced load arrived before its predecessor was committed."""


class NoTrainingRowsError(StowageError):
    """A model cannot be fitted because the training set is empty."""


class StagingError(StowageError):
    """A load cannot be staged in the requested location or format."""


class TooManyColumnsError(StowageError):
    """The number of distinct values exceeds the table column limit."""


_REJECTION_PATTERN = re.compile(r"<rejected>(.*?)</rejected>")


def reject(reason: str) -> Column:
    """Return an expression that fails the job when it is evaluated for a row.

    Use it in a projection, never in a filter: Spark may push a filter down below a join, where it
    would be evaluated on rows that are not part of the result.
    """
    return raise_error(lit(f"<rejected>{reason}</rejected>"))


@contextmanager
def reporting_rejections() -> Iterator[None]:
    """Re-raise a job failure caused by :func:`reject` as a :class:`RejectedRowError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        _, user_error_marker, message = str(exc).partition("[USER_RAISED_EXCEPTION]")
        if user_error_marker and (match := _REJECTION_PATTERN.search(message)):
            raise RejectedRowError(match[1]) from exc
        raise
