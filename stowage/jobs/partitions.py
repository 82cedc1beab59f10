"""Time-partitioned table jobs: writes, single-partition reads and overwrites, and retention."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stowage.errors import PartitionFilterRequiredError
from stowage.functions.predicates import compare
from stowage.jobs.dataset import build_run_log, source, split_trip_deliveries
from stowage.jobs.loading import TRIP_COLUMNS
from stowage.jobs.trips import TRIP_DAY_SQL
from stowage.parallel import run_in_parallel
from stowage.plans.partitioning import (
    PARTITION_DATE,
    PARTITION_ID,
    PARTITION_TIME,
    TimePartitioning,
)
from stowage.scratch import scratch_table
from stowage.sinks.partitions import expire_partitions
from stowage.sinks.table import write_table
from stowage.sources.statistics import count_rows, list_partitions
from stowage.sources.tables import read_table

_PARTITIONING_BY_TABLE = {
    "repo_events": TimePartitioning("created_at", "HOUR"),
    "bike_trips": TimePartitioning("start_date", "DAY"),
    "county_reports": TimePartitioning("report_date", "MONTH"),
    "questions": TimePartitioning("creation_date", "YEAR"),
}


def _write_trips_by_day(
    spark: SparkSession, data_dir: str, **partition_options: Any
) -> str:
    table = scratch_table(spark, "trips")
    trips_df = source(spark, data_dir, "bike_trips")
    write_table(
        trips_df,
        table,
        partitioning=TimePartitioning("start_date", **partition_options),
    )
    return table


def partitions_of_each_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four tables partitioned by hour, day, month and year, and list their partitions.

    Each table's granularity is chosen for its time range to avoid creating too many partitions.
    Rows with a null partition column go to the partition with a null ID.
    """

    def write_and_list(name: str) -> DataFrame:
        table = scratch_table(spark, name)
        partitioning = _PARTITIONING_BY_TABLE[name]
        write_table(source(spark, data_dir, name), table, partitioning=partitioning)
        unit = lit(partitioning.unit).alias("unit")
        return list_partitions(spark, table).select(unit, "partition_id", "n_rows")

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, write_and_list, _PARTITIONING_BY_TABLE),
    )


PARTITIONS_OF_EACH_UNIT_SQL = """
SELECT unit, partition_id, count(*) AS n_rows
FROM (SELECT 'HOUR' AS unit, strftime(created_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS partition_id
      FROM repo_events
      UNION ALL SELECT 'DAY', strftime(start_date AT TIME ZONE 'UTC', '%Y%m%d') FROM bike_trips
      UNION ALL SELECT 'MONTH', strftime(report_date, '%Y%m') FROM county_reports
      UNION ALL SELECT 'YEAR', strftime(creation_date AT TIME ZONE 'UTC', '%Y') FROM questions)
GROUP BY ALL
"""


def monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three batches to a table partitioned by ingestion month and summarize each partition.

    Ingestion-time partitioning is useful when event timestamps are missing or incorrect. The second
    and third batches both land in the July partition.
    """
    early_df, late_df = split_trip_deliveries(spark, data_dir)
    is_first_batch = compare("received_at", "<", datetime(2020, 6, 20))
    table = scratch_table(spark, "trips")
    for batch_df, now in (
        (early_df.where(is_first_batch), datetime(2020, 6, 30, 23, 59, 59)),
        (early_df.where(~is_first_batch), datetime(2020, 7, 1)),
        (late_df, datetime(2020, 7, 31, 12)),
    ):
        write_table(
            batch_df,
            table,
            "append",
            partitioning=TimePartitioning(unit="MONTH"),
            now=now,
        )
    start_dates_df = read_table(spark, table, columns=[PARTITION_ID, "start_date"])
    return start_dates_df.groupBy(col(PARTITION_ID).alias("partition_id")).agg(
        count("*").alias("n_rows"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


MONTHLY_LOADS_SQL = """
SELECT CASE WHEN received_at < TIMESTAMPTZ '2020-06-20 00:00:00+00' THEN '202006' ELSE '202007' END
           AS partition_id,
       count(*) AS n_rows, min(start_date) AS first_start, max(start_date) AS last_start
FROM bike_trips GROUP BY 1
"""


def people_loaded_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three daily batches of people and read the last two, including their partition time.

    This lets a consumer read incrementally from its last run without scanning older partitions.
    """
    people_df = source(spark, data_dir, "people")
    table = scratch_table(spark, "people")
    for batch_filter, now in (
        ("load_no = 1", datetime(2019, 1, 1, 23, 59, 59)),
        ("load_no = 2", datetime(2019, 1, 2)),
        ("load_no NOT IN (1, 2)", datetime(2019, 1, 3, 12, 30)),
    ):
        batch_df = people_df.where(batch_filter)
        write_table(batch_df, table, "append", partitioning=TimePartitioning(), now=now)
    incremental_df = read_table(spark, table, where=f"{PARTITION_DATE} > '2019-01-01'")
    return incremental_df.select(
        "person_id",
        "name",
        col(PARTITION_TIME).alias("partition_time"),
        col(PARTITION_DATE).alias("partition_date"),
    )


PEOPLE_LOADED_SINCE_SQL = """
SELECT person_id, name, loaded::TIMESTAMP AT TIME ZONE 'UTC' AS partition_time,
       loaded AS partition_date
FROM (SELECT *, CASE load_no WHEN 2 THEN DATE '2019-01-02' ELSE DATE '2019-01-03' END AS loaded
      FROM people WHERE load_no != 1)
"""


def one_day_of_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2020-07-01 partition by ID, without listing files in other partitions."""
    table = _write_trips_by_day(spark, data_dir)
    return read_table(spark, table, partition="20200701", columns=TRIP_COLUMNS)


ONE_DAY_OF_TRIPS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)} FROM bike_trips WHERE {TRIP_DAY_SQL} = '2020-07-01'
"""


def corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter one partition to subscribers, truncate a second, and re-append a third's customers.

    Each write targets a single partition, so a correction processes only one day of data and cannot
    affect other partitions.
    """
    table = _write_trips_by_day(spark, data_dir)
    for day, predicate, mode in (
        ("20200701", "subscriber_type = 'Subscriber'", "overwrite"),
        ("20200702", "false", "overwrite"),
        ("20200703", "subscriber_type = 'Customer'", "append"),
    ):
        write_table(
            read_table(spark, table, partition=day, where=predicate),
            table,
            mode,
            partition=day,
        )
    columns = ["trip_id", "start_date", "duration_sec", "subscriber_type"]
    return read_table(spark, table, columns=columns)


CORRECTED_DAYS_SQL = f"""
SELECT trip_id, start_date, duration_sec, subscriber_type FROM bike_trips
WHERE CASE {TRIP_DAY_SQL} WHEN '2020-07-01' THEN subscriber_type = 'Subscriber'
                          WHEN '2020-07-02' THEN false ELSE true END
UNION ALL
SELECT trip_id, start_date, duration_sec, subscriber_type FROM bike_trips
WHERE {TRIP_DAY_SQL} = '2020-07-03' AND subscriber_type = 'Customer'
"""


def retained_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 30-day retention policy as of 2020-08-01 and list the remaining partitions.

    A partition expires 30 days after its start time, regardless of when its rows were ingested. The
    null partition never expires.
    """
    table = _write_trips_by_day(spark, data_dir, expiration=timedelta(days=30))
    expire_partitions(spark, table, now=datetime(2020, 8, 1))
    return list_partitions(spark, table)


RETAINED_DAYS_SQL = f"""
SELECT strftime(day, '%Y%m%d') AS partition_id,
       (day + 30)::TIMESTAMP AT TIME ZONE 'UTC' AS expires_at, count(*) AS n_rows
FROM (SELECT {TRIP_DAY_SQL} AS day FROM bike_trips)
WHERE day IS NULL OR day + 30 > DATE '2020-08-01' GROUP BY day
"""


def guarded_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reads are accepted by a table that requires a partition filter.

    Requiring a filter prevents accidental full scans of large tables. A plain row count is allowed
    because it reads no column values.
    """
    table = _write_trips_by_day(spark, data_dir, require_filter=True)
    start = datetime(2020, 7, 1)
    end = datetime(2020, 7, 8)
    filters = {
        "unfiltered": None,
        "other_column": "subscriber_type = 'Customer'",
        "week": compare("start_date", ">=", start) & compare("start_date", "<", end),
    }
    results = []
    for request, condition in filters.items():
        try:
            results.append(
                (request, True, read_table(spark, table, where=condition).count())
            )
        except PartitionFilterRequiredError:
            results.append((request, False, None))
    results.append(("bare_count", True, count_rows(spark, table)))
    return build_run_log(
        spark, "request STRING, accepted BOOLEAN, n_rows BIGINT", results
    )


GUARDED_READS_SQL = f"""
SELECT 'week' AS request, true AS accepted, count(*) AS n_rows FROM bike_trips
WHERE {TRIP_DAY_SQL} BETWEEN '2020-07-01' AND '2020-07-07'
UNION ALL SELECT 'bare_count', true, count(*) FROM bike_trips
UNION ALL VALUES ('unfiltered', false, NULL), ('other_column', false, NULL)
"""
