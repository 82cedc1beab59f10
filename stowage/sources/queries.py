"""Read Spark SQL queries as DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stowage.errors import DefinitionError, TableNotFoundError
from stowage.sources.rules import resolve_with_fresh_files
from stowage.sources.tables import ReadOptions, read_table
from stowage.sources.wildcard import read_wildcard, read_unchecked_wildcard
from stowage.sqltext import quote

_IDENTIFIER_PATTERN = re.compile(r"[\w.`]+")
_WILDCARD_PATTERN = re.compile(r"`([\w.]+)\*`")
_wildcard_views_lock = Lock()


@dataclass(frozen=True)
class SqlFunction:
    """A scalar SQL UDF for use in queries. Spark inlines it, so there is no call overhead.

    Example: ``SqlFunction("minutes", "seconds BIGINT", "DOUBLE", "seconds / 60")``.
    """

    name: str
    parameters: str
    returns: str
    body: str

    def define(self, spark: SparkSession) -> None:
        """Register the function for the rest of the session."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quote(self.name)}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )


def as_subquery(sql: str) -> str:
    """Wrap a statement in parentheses so only queries parse and a read cannot modify a table."""
    return f"(\n{sql.strip().rstrip(';')}\n)"


def read_query(
    spark: SparkSession,
    sql: str,
    *,
    functions: Iterable[SqlFunction] = (),
    **options: Any,
) -> DataFrame:
    """Return the result of a ``SELECT`` or ``WITH`` query. Unresolved names raise immediately.

    Tables have the same columns, expiration, partition filter requirement and pruning as when read
    by name. A backtick-quoted name prefix ending in ``*``, optionally qualified with a database,
    is read as a wildcard table.
    """
    settings = ReadOptions(**options)
    for function in functions:
        function.define(spark)
    return settings.apply(*resolve_with_fresh_files(lambda: _analyze_query(spark, sql)))


def _analyze_query(spark: SparkSession, sql: str) -> DataFrame:
    """Resolve a query, registering each wildcard as a same-named temp view during analysis."""
    with ExitStack() as stack:
        if prefixes := set(_WILDCARD_PATTERN.findall(sql)):
            stack.enter_context(_wildcard_views_lock)
        for prefix in prefixes:
            # The regex match may be a false positive, so let Spark accept or reject it.
            with suppress(TableNotFoundError):
                read_unchecked_wildcard(spark, prefix).createOrReplaceTempView(
                    quote(f"{prefix}*")
                )
                stack.callback(spark.catalog.dropTempView, f"{prefix}*")
        return spark.sql(as_subquery(sql))


def load(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Read ``source``, which may be a table name, a name prefix ending in ``*``, or a SQL query."""
    source = source.strip()
    if _IDENTIFIER_PATTERN.fullmatch(source):
        return read_table(spark, source, **options)
    if _IDENTIFIER_PATTERN.fullmatch(source.removesuffix("*")):
        return read_wildcard(spark, source.removesuffix("*"), **options)
    if options.keys() & {"partition", "period"}:
        raise DefinitionError("a query has no partitions; restrict it in its own text")
    return read_query(spark, source, **options)
