"""Low-level Spark commands for writing tables. Callers must pass rows that are ready to store."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stowage.catalog import DESCRIPTION_PROPERTY, new_write_token_property
from stowage.errors import reporting_rejections
from stowage.plans.definition import TableDefinition
from stowage.plans.partitioning import PARTITION_ID
from stowage.session import batched_listing, scoped_setting
from stowage.sqltext import format_properties, quote_literal


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply the session settings and error reporting common to all writes."""
    with (
        # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
        scoped_setting(
            spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ),
        # Avoid listing every file when registering partitions.
        scoped_setting(spark, "spark.sql.hive.gatherFastStats", "false"),
        reporting_rejections(),
    ):
        yield


@contextmanager
def writing_partitions(spark: SparkSession) -> Iterator[None]:
    """Extend :func:`writing` with settings for partitioned writes.

    Each partition gets its own files, so the cost depends on file count rather than data size.
    Many small partitions must therefore not be coalesced into one task.
    """
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with writing(spark), scoped_setting(spark, min_size_key, "16k"), batched_listing(
        spark
    ):
        yield


def row_write_settings(df: DataFrame) -> AbstractContextManager[None]:
    """Use :func:`writing_partitions` if ``df`` has a partition column, else :func:`writing`."""
    return (writing_partitions if PARTITION_ID in df.columns else writing)(
        df.sparkSession
    )


def create_table_as_select(
    df: DataFrame, name: str, definition: TableDefinition, properties: Mapping[str, str]
) -> None:
    """Create a table with the schema and rows of ``df``."""
    writer = df.writeTo(name).using("parquet").options(**definition.file_options())
    properties = {
        **properties,
        **definition.to_properties(),
        **new_write_token_property(),
    }
    description = properties.pop(DESCRIPTION_PROPERTY, None)
    for key, value in properties.items():
        writer = writer.tableProperty(key, value)
    if definition.partitioning:
        writer = writer.partitionedBy(PARTITION_ID)
    with row_write_settings(df):
        writer.create()
    if description is not None:
        df.sparkSession.sql(f"COMMENT ON TABLE {name} IS {quote_literal(description)}")


def insert(df: DataFrame, name: str) -> None:
    """Append rows to a table. They become visible only after every task has succeeded.

    This requires FileOutputCommitter algorithm v1, since v2, which some clusters prefer,
    publishes each task's output immediately. A job commit publishes all completed tasks in its
    attempt's temporary folder, so a random attempt id prevents it from publishing output left
    behind by a killed application.
    """
    options = {
        "mapreduce.fileoutputcommitter.algorithm.version": "1",
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31 - 1) + 1),
    }
    with row_write_settings(df):
        # DataFrameWriter.insertInto ignores options; the SQL form applies them to one write.
        statement = f"INSERT INTO {name} WITH {format_properties(options)} SELECT * FROM {{rows}}"
        # Spark uncaches the plan passed here, so add a no-op filter to keep the caller's cache.
        df.sparkSession.sql(statement, rows=df.where("true"))
    df.sparkSession.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES {format_properties(new_write_token_property())}"
    )


def drop_partitions(spark: SparkSession, name: str, ids: Sequence[str]) -> None:
    """Drop partitions from a table. The catalog deletes their data."""
    if ids:
        specs = ", ".join(
            f"PARTITION ({PARTITION_ID} = {quote_literal(pid)})" for pid in ids
        )
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
