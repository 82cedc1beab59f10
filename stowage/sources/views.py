"""Create logical views, and create and refresh materialized views."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stowage.catalog import get_table
from stowage.errors import DefinitionError
from stowage.sinks.table import replace_rows, write_table
from stowage.sources.queries import as_subquery, read_query
from stowage.sqltext import quote

_QUERY_PROPERTY = "stowage.view.query"
_DATABASE_PROPERTY = "stowage.view.database"


def create_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create a view. Filters and projections on it are pushed down to the base tables."""
    spark.sql(f"CREATE VIEW {name} AS {as_subquery(sql)}")


def create_materialized_view(
    spark: SparkSession, name: str, sql: str, **options: Any
) -> None:
    """Store a query's result along with its SQL. Reading the view never scans the base tables.

    Accepts the same options as a new table, so the view can be partitioned and clustered.
    """
    view_properties = {
        _QUERY_PROPERTY: sql,
        _DATABASE_PROPERTY: spark.catalog.currentDatabase(),
    }
    properties = {**options.pop("properties", {}), **view_properties}
    write_table(read_query(spark, sql), name, properties=properties, **options)


def refresh_materialized_view(spark: SparkSession, name: str) -> None:
    """Recompute a materialized view from its stored query.

    Readers see the old data until the refresh commits. In-flight reads can keep using the old
    data until the next refresh.
    """
    properties = get_table(spark, name).properties
    if _QUERY_PROPERTY not in properties:
        raise DefinitionError(f"{name} is not a materialized view")
    replace_rows(
        _resolve_in_database(
            spark, properties[_DATABASE_PROPERTY], properties[_QUERY_PROPERTY]
        ),
        name,
    )


def _resolve_in_database(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Resolve ``sql`` in ``database``, so unqualified names bind as they did at view creation."""
    original_database = spark.catalog.currentDatabase()
    if original_database == database:
        return read_query(spark, sql)
    spark.catalog.setCurrentDatabase(quote(database))
    try:
        return read_query(spark, sql)
    finally:
        spark.catalog.setCurrentDatabase(quote(original_database))
