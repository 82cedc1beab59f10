"""Jobs that maintain a software catalogue from the crawled versions in ``packages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stowage.jobs.dataset import split_package_crawls, source
from stowage.operators.aggregates import top_per_group
from stowage.plans.partitioning import PARTITION_ID, TimePartitioning
from stowage.scratch import scratch_table
from stowage.sinks.merge import OUTCOME, merge_latest
from stowage.sinks.table import write_table
from stowage.sources.tables import read_table

# A package's latest record has the highest values in these columns, compared in order.
VERSION_COLUMNS = ("updated_timestamp", "versions_count", "crawled_on", "status")


def load_catalogue(packages: DataFrame, table: str) -> None:
    """Overwrite a table with ``packages``, partitioned by creation date, clustered by platform."""
    daily_partitioning = TimePartitioning("created_timestamp")
    write_table(
        packages,
        table,
        "overwrite",
        partitioning=daily_partitioning,
        cluster_by=["platform"],
    )


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all crawled versions and return each with its partition ID.

    Queries that filter on platform and date range then scan only a few files, and only part of each.
    """
    table = scratch_table(spark, "catalogue")
    load_catalogue(source(spark, data_dir, "packages"), table)
    output_columns = [
        "id",
        "platform",
        "name",
        "created_timestamp",
        "updated_timestamp",
        "versions_count",
    ]
    return read_table(
        spark, table, columns=[*output_columns, col(PARTITION_ID).alias("partition_id")]
    )


CATALOGUE_SQL = """
SELECT id, platform, name, created_timestamp, updated_timestamp, versions_count,
       strftime(created_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS partition_id
FROM packages
"""


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later crawls into a table of each package's latest record, and report the outcomes.

    Versions can be crawled out of order, so records are ranked by version rather than by arrival
    time. ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    earlier_crawls, later_crawls = split_package_crawls(spark, data_dir)
    table = scratch_table(spark, "current_packages")
    write_table(top_per_group(earlier_crawls, ["id"], VERSION_COLUMNS), table)
    changes = merge_latest(later_crawls, table, ["id"], VERSION_COLUMNS)
    outcome = coalesce(col(OUTCOME), lit("kept")).alias("outcome")
    return (
        read_table(spark, table)
        .join(changes, "id", "left")
        .select("id", *VERSION_COLUMNS, outcome)
    )


CURRENT_VERSIONS_SQL = """
SELECT id, updated_timestamp, versions_count, crawled_on, status,
       CASE WHEN crawled_on < DATE '2020-05-01' THEN 'kept'
            WHEN min(crawled_on) OVER (PARTITION BY id) < DATE '2020-05-01' THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM packages
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY updated_timestamp DESC NULLS LAST, versions_count DESC NULLS LAST,
                             crawled_on DESC, status DESC NULLS LAST)
"""
