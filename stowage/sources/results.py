"""Cache query results in tables with a TTL, so repeated queries are not recomputed.

All state is in the catalog, so the cache is shared by all users of the same database.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from stowage.catalog import drop_table, find_table, list_table_names
from stowage.functions.times import resolve_now
from stowage.scratch import unique_name
from stowage.sinks.table import write_table
from stowage.sources.queries import SqlFunction, read_query
from stowage.sqltext import quote

DEFAULT_LIFETIME_MINUTES = 1440

_RESULT_TABLE_PREFIX = "query_result_"
_EXPIRES_AT_PROPERTY = "stowage.result.expires_at"


@dataclass(frozen=True)
class StoredResult:
    """A cached query result: its table, its expiration time and whether it was a cache hit."""

    table: str
    expires_at: datetime
    reused: bool


def materialize_query(
    spark: SparkSession,
    sql: str,
    database: str,
    *,
    lifetime_minutes: int = DEFAULT_LIFETIME_MINUTES,
    functions: Sequence[SqlFunction] = (),
    now: datetime | None = None,
) -> StoredResult:
    """Materialize a query's result in ``database``, or reuse an unexpired cached result.

    The cache key consists of the SQL text, current database, session time zone and functions.
    Each execution writes a new table, so readers of an earlier result are unaffected.
    """
    if lifetime_minutes < 1:
        raise ValueError("a stored result must live for at least one minute")
    now = resolve_now(now)
    context = spark.catalog.currentDatabase(), spark.conf.get(
        "spark.sql.session.timeZone"
    )
    cache_key = [sql, *context, *map(astuple, functions)]
    prefix = (
        _RESULT_TABLE_PREFIX
        + hashlib.sha256(json.dumps(cache_key).encode()).hexdigest()[:32]
    )

    for name in list_table_names(spark, database, prefix)[-1:]:
        expires_at = _get_expiration_time(spark, quote(database, name))
        if expires_at and now < expires_at:
            return StoredResult(quote(database, name), expires_at, reused=True)

    # Include the expiration time in the name so the result that expires last sorts last.
    expires_at = now + timedelta(minutes=lifetime_minutes)
    table = quote(database, unique_name(f"{prefix}_{expires_at:%Y%m%d%H%M%S}"))
    result_df = read_query(spark, sql, functions=functions)
    write_table(
        result_df, table, properties={_EXPIRES_AT_PROPERTY: expires_at.isoformat()}
    )
    return StoredResult(table, expires_at, reused=False)


def drop_expired_results(
    spark: SparkSession, database: str, now: datetime | None = None
) -> list[str]:
    """Drop the expired result tables in ``database`` and return their names."""
    now, dropped = resolve_now(now), []
    for name in list_table_names(spark, database, _RESULT_TABLE_PREFIX):
        table = quote(database, name)
        expires_at = _get_expiration_time(spark, table)
        if expires_at and expires_at <= now:
            drop_table(spark, table)
            dropped.append(table)
    return dropped


def _get_expiration_time(spark: SparkSession, name: str) -> datetime | None:
    table = find_table(spark, name)
    timestamp = table and table.properties.get(_EXPIRES_AT_PROPERTY)
    return datetime.fromisoformat(timestamp) if timestamp else None
