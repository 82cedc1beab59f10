"""Table load jobs: staged writes, idempotent appends, clustering and in-place deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowage.jobs.dataset import source, split_trip_deliveries
from stowage.plans.partitioning import PARTITION_ID, TimePartitioning
from stowage.scratch import scratch_path, scratch_table
from stowage.sinks.once import append_once
from stowage.sinks.staging import Staging
from stowage.sinks.table import replace_rows, write_table
from stowage.sources.external import read_files
from stowage.sources.tables import read_table

TRIP_COLUMNS = (
    "trip_id",
    "duration_sec",
    "start_date",
    "start_station_id",
    "zip_code",
    "received_at",
)


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches to one table, staging the first as Parquet and the second as ORC.

    Each batch is loaded only once it is fully staged, and its staging files are then deleted.
    The staging format does not affect the loaded data.
    """
    early_trips, late_trips = split_trip_deliveries(spark, data_dir)
    table = scratch_table(spark, "trips")
    write_table(early_trips, table, "append", staging=Staging())
    write_table(late_trips, table, "append", staging=Staging(format="orc"))
    return read_table(spark, table, columns=TRIP_COLUMNS)


STAGED_TRIPS_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM bike_trips"


def resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batches idempotently by batch ID, so scheduler retries do not create duplicates."""
    batches = split_trip_deliveries(spark, data_dir)
    table = scratch_table(spark, "trips")
    for batch_id in (0, 0, 1, 0, 1):
        append_once(batches[batch_id], table, "monthly_load", batch_id)
    return read_table(spark, table, columns=TRIP_COLUMNS)


RESENT_TRIPS_SQL = STAGED_TRIPS_SQL


def images_with_kept_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the images, retaining the staging files for auditing, and return both copies.

    The table has its own data files, so the staging files can be archived or passed to another
    system.
    """
    images = source(spark, data_dir, "images")
    staging_dir = scratch_path(spark, "image_stage")
    table = scratch_table(spark, "images")
    write_table(images, table, staging=Staging(staging_dir, keep=True))
    staged_df = read_files(spark, staging_dir, "parquet", images.schema)
    table_df = read_table(spark, table).withColumn("place", lit("table"))
    return staged_df.select(lit("stage").alias("place"), "*").unionByName(table_df)


IMAGES_WITH_KEPT_STAGE_SQL = "SELECT unnest(['stage', 'table']) AS place, * FROM images"


def deduplicated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a partitioned table in place. Readers see the replacement atomically.

    Some trips arrive twice. Only exact duplicates are dropped: rows that share an ID but differ,
    such as corrections, are all kept.
    """
    table = scratch_table(spark, "trips")
    trips = source(spark, data_dir, "bike_trips")
    write_table(trips, table, partitioning=TimePartitioning("start_date"))
    replace_rows(read_table(spark, table), table, distinct=True)
    partition_id = col(PARTITION_ID).alias("partition_id")
    return read_table(spark, table, columns=[*TRIP_COLUMNS, partition_id])


DEDUPLICATED_TRIPS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, strftime(start_date AT TIME ZONE 'UTC', '%Y%m%d') AS partition_id
FROM (SELECT DISTINCT * FROM bike_trips)
"""


def clustered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips clustered by station and start time, and return each row's file and row index.

    A filter on station can then skip nearly every file. A high-volume station spans several files
    instead of producing one oversized file.
    """
    table = scratch_table(spark, "trips")
    cluster_keys = ["start_station_id", "start_date"]
    write_table(source(spark, data_dir, "bike_trips"), table, cluster_by=cluster_keys)
    metadata_columns = [
        "_metadata.file_name",
        col("_metadata.row_index").alias("row_in_file"),
    ]
    return read_table(
        spark,
        table,
        columns=["trip_id", *cluster_keys, "duration_sec", *metadata_columns],
    )
