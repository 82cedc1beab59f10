"""Reports and summary tables built from the ``bike_trips`` bike-sharing dataset."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stowage.functions.predicates import any_of, compare
from stowage.functions.times import as_utc, utc_date
from stowage.jobs.dataset import TRIPS_CUTOFF, source, split
from stowage.operators.aggregates import value_counts
from stowage.operators.nesting import (
    PART_NO,
    nest,
    nest_in_parts,
    force_sort_based_aggregation,
)
from stowage.operators.ordering import number_rows, top_k
from stowage.plans.partitioning import PARTITION_ID, TimePartitioning
from stowage.scratch import scratch_table
from stowage.sinks.partitions import overwrite_partitions
from stowage.sinks.sync import sync_latest
from stowage.sinks.table import create_table, write_table
from stowage.sources.tables import read_table

SUMMARY_CUTOFF = datetime(2020, 8, 1)

# Row group size: about a million trip records, which a reader holds in memory at once.
LIST_GROUP_BYTES = 8 * 2**20
TRIPS_PER_PAGE = 20
_LIST_GROUP_KEYS = ("start_station_id", "trip_day")

# A trip's latest version is the row with the greatest values in these columns, compared in order.
TRIP_VERSION_COLUMNS = ("received_at", "duration_sec", "start_date")

TRIP_DAY_SQL = "(start_date AT TIME ZONE 'UTC')::DATE"


def _with_trip_day(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_day", utc_date(col("start_date")))


def _filter_dated_trips(trips: DataFrame) -> DataFrame:
    return _with_trip_day(trips.where(col("start_date").isNotNull()))


def zip_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per rider-entered zip code and rank the codes by descending frequency.

    Codes are not normalized, so the ranking also exposes invalid values that a cleaning step must
    handle.
    """
    return value_counts(source(spark, data_dir, "bike_trips"), "zip_code")


ZIP_CODE_RANKING_SQL = """
SELECT zip_code, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, zip_code NULLS FIRST) AS place
FROM bike_trips GROUP BY zip_code
"""


def ordered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a global row number, ordered by station, descending duration and id.

    Row numbers are consecutive from 1, so the result can be paginated or split into equal chunks.
    """
    trips = source(spark, data_dir, "bike_trips")
    columns = ["start_station_id", "duration_sec", "trip_id"]
    order = [
        asc_nulls_first("start_station_id"),
        desc_nulls_last("duration_sec"),
        "trip_id",
    ]
    return number_rows(trips.select(columns), order).select("place", *columns)


ORDERED_TRIPS_SQL = """
SELECT row_number() OVER (
           ORDER BY start_station_id NULLS FIRST, duration_sec DESC NULLS LAST, trip_id) AS place,
       start_station_id, duration_sec, trip_id
FROM bike_trips
"""


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 longest trips, which indicate bikes that were lost or not docked."""
    trips = source(spark, data_dir, "bike_trips").select(
        "trip_id", "bike_number", "duration_sec"
    )
    return top_k(
        trips, [desc_nulls_last("duration_sec"), "trip_id", "bike_number"], 100
    )


LONGEST_TRIPS_SQL = """
SELECT trip_id, bike_number, duration_sec FROM bike_trips
ORDER BY duration_sec DESC NULLS LAST, trip_id, bike_number NULLS FIRST LIMIT 100
"""


def _build_daily_trip_structs(trips: DataFrame) -> DataFrame:
    record = struct("start_date", "trip_id", "duration_sec")
    return _with_trip_day(trips).withColumn(
        "trips", when(col("duration_sec").isNotNull(), record)
    )


def store_trip_lists(trips: DataFrame, table: str) -> None:
    """Write completed trips as one array per station and day, sorted by start time."""
    with force_sort_based_aggregation(trips.sparkSession):
        trip_lists = nest(_build_daily_trip_structs(trips), _LIST_GROUP_KEYS, "trips")
        write_table(trip_lists, table, "overwrite", row_group_bytes=LIST_GROUP_BYTES)


def summarize_trip_lists(trip_lists: DataFrame) -> DataFrame:
    """Replace each array with its size, first and last trip ids, and the second trip's duration."""
    trip_ids = col("trips.trip_id")
    length = array_size("trips.trip_id")
    summary_columns = {
        "n_trips": length.cast("long"),
        "first_trip_id": get(trip_ids, 0),
        "last_trip_id": get(trip_ids, length - 1),
        "second_duration": get("trips.duration_sec", 1),
    }
    return trip_lists.withColumns(summary_columns).drop("trips")


def daily_trip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one array of trips per station and day, then summarize the stored arrays.

    Readers of the table get a station's daily trips in order without sorting or grouping.
    Out-of-bounds array lookups return null.
    """
    table = scratch_table(spark, "trip_lists")
    store_trip_lists(source(spark, data_dir, "bike_trips"), table)
    return summarize_trip_lists(read_table(spark, table))


_TRIP_LISTS_SQL = f"""
SELECT start_station_id, {TRIP_DAY_SQL} AS trip_day,
       list(struct_pack(id := trip_id, duration := duration_sec)
            ORDER BY start_date, trip_id, duration_sec) FILTER (duration_sec IS NOT NULL) AS trips
FROM bike_trips GROUP BY ALL
"""

DAILY_TRIP_LISTS_SQL = f"""
SELECT start_station_id, trip_day, coalesce(len(trips), 0) AS n_trips,
       trips[1].id AS first_trip_id, trips[-1].id AS last_trip_id,
       trips[2].duration AS second_duration
FROM ({_TRIP_LISTS_SQL})
"""


def daily_trip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's daily trips as numbered pages, then summarize the stored pages.

    No row or task holds more than one page at a time, so this handles skewed stations.
    """
    table = scratch_table(spark, "trip_pages")
    trips = source(spark, data_dir, "bike_trips")
    write_table(
        nest_in_parts(
            _build_daily_trip_structs(trips), _LIST_GROUP_KEYS, "trips", TRIPS_PER_PAGE
        ),
        table,
    )
    return summarize_trip_lists(read_table(spark, table))


DAILY_TRIP_PAGES_SQL = f"""
SELECT start_station_id, trip_day, part_no, coalesce(len(page), 0) AS n_trips,
       page[1].id AS first_trip_id, page[-1].id AS last_trip_id, page[2].duration AS second_duration
FROM (SELECT *, trips[part_no * {TRIPS_PER_PAGE} + 1:(part_no + 1) * {TRIPS_PER_PAGE}] AS page
      FROM (SELECT *,
                   unnest(range((coalesce(len(trips), 1) - 1) // {TRIPS_PER_PAGE} + 1)) AS part_no
            FROM ({_TRIP_LISTS_SQL})))
"""


def publish_town_report(trips: DataFrame, stations: DataFrame, table: str) -> None:
    """Overwrite a month-partitioned table of trips, bikes and mean duration per day and town."""
    towns = stations.select(col("station_id").alias("start_station_id"), "landmark")
    report = (
        _filter_dated_trips(trips)
        .join(towns, "start_station_id")
        .groupBy("trip_day", "landmark")
        .agg(
            count("*").alias("trips"),
            count_distinct("bike_number").alias("bikes"),
            avg("duration_sec").alias("mean_sec"),
        )
    )
    partitioning = TimePartitioning("trip_day", "MONTH")
    write_table(
        report, table, "overwrite", partitioning=partitioning, cluster_by=["landmark"]
    )


def town_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report per day and town, and return the published rows.

    Trips with an unknown station or a null start time are excluded. Distinct bike counts are exact.
    """
    table = scratch_table(spark, "town_report")
    trips, stations = (
        source(spark, data_dir, name) for name in ("bike_trips", "bike_stations")
    )
    publish_town_report(trips, stations, table)
    return read_table(spark, table)


TOWN_REPORT_SQL = f"""
SELECT {TRIP_DAY_SQL} AS trip_day, landmark, count(*) AS trips,
       count(DISTINCT bike_number) AS bikes, avg(duration_sec) AS mean_sec
FROM bike_trips JOIN bike_stations ON station_id = start_station_id
WHERE start_date IS NOT NULL GROUP BY ALL
"""


def _aggregate_daily_summary(dated_trips: DataFrame, rewritten: bool) -> DataFrame:
    totals = dated_trips.groupBy("trip_day", "start_station_id").agg(
        count("*").alias("trips"), F.sum("duration_sec").alias("total_sec")
    )
    return totals.withColumn("rewritten", lit(rewritten))


def build_daily_summary(
    trips: DataFrame, table: str, received_before: datetime
) -> None:
    """Write trip count and total duration per day and station for rows received before a cutoff."""
    received_trips = _filter_dated_trips(trips).where(
        compare("received_at", "<", received_before)
    )
    summary = _aggregate_daily_summary(received_trips, rewritten=False)
    write_table(summary, table, "overwrite", partitioning=TimePartitioning("trip_day"))


def summarize_days_with_late_rows(
    trips: DataFrame, received_since: datetime
) -> DataFrame:
    """Recompute the summary for each trip day that has rows received at or after a cutoff.

    The affected days are collected first, which is safe because dates have low cardinality. They
    are then pushed down to the file scan as start time ranges, so other days are skipped.
    """
    late_trips = _filter_dated_trips(trips).where(
        compare("received_at", ">=", received_since)
    )
    days = {day for (day,) in late_trips.select("trip_day").distinct().collect()}
    return _aggregate_daily_summary(
        _filter_dated_trips(trips.where(_build_start_date_filter(days))), rewritten=True
    )


def _build_start_date_filter(days: set[date]) -> Column:
    one_day = timedelta(days=1)
    range_starts = sorted(as_utc(day) for day in days if day - one_day not in days)
    range_ends = sorted(
        as_utc(day + one_day) for day in days if day + one_day not in days
    )
    return any_of(
        compare("start_date", ">=", start) & compare("start_date", "<", end)
        for start, end in zip(range_starts, range_ends)
    )


def backfill_daily_summary(
    trips: DataFrame, table: str, received_since: datetime
) -> None:
    """Overwrite only the daily partitions affected by late-arriving rows.

    Each day is recomputed in full rather than incremented, so the backfill is idempotent and safe
    to rerun after an interruption.
    """
    overwrite_partitions(summarize_days_with_late_rows(trips, received_since), table)


def backfilled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary as of 1 August 2020, then backfill it with late-arriving rows.

    Some trips arrive days late. ``rewritten`` flags the days that were recomputed.
    """
    table = scratch_table(spark, "daily_summary")
    trips = source(spark, data_dir, "bike_trips")
    build_daily_summary(trips, table, SUMMARY_CUTOFF)
    backfill_daily_summary(trips, table, SUMMARY_CUTOFF)
    return read_table(spark, table)


BACKFILLED_SUMMARY_SQL = f"""
SELECT {TRIP_DAY_SQL} AS trip_day, start_station_id, count(*) AS trips,
       sum(duration_sec)::BIGINT AS total_sec,
       max(max(received_at)) OVER (PARTITION BY trip_day) >= TIMESTAMPTZ '2020-08-01 00:00:00+00'
           AS rewritten
FROM bike_trips WHERE start_date IS NOT NULL GROUP BY 1, 2
"""


def sync_trips(
    spark: SparkSession,
    raw_table: str,
    target_table: str,
    run_id: int,
    now: datetime | None = None,
) -> None:
    """Upsert raw daily partitions closed since the last run and tag changed rows with the run id."""
    audit_columns = dict.fromkeys(("first_run", "last_run"), lit(run_id))
    options = {
        "prepare": lambda df: df.withColumns(audit_columns),
        "keep_first": ["first_run"],
    }
    sync_latest(
        spark,
        raw_table,
        target_table,
        ["trip_id"],
        TRIP_VERSION_COLUMNS,
        now=now,
        **options,
    )


def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each trip's latest record into a partitioned table over three incremental loads.

    Each run reads only new raw partitions and rewrites only the daily partitions that changed.
    """
    trips = source(spark, data_dir, "bike_trips")
    raw_table = scratch_table(spark, "raw_trips")
    target_table = scratch_table(spark, "current_trips")
    schema = (
        StructType([*trips.schema]).add("first_run", "long").add("last_run", "long")
    )
    create_table(
        spark, target_table, schema, partitioning=TimePartitioning("start_date")
    )
    for run_id, now in enumerate((TRIPS_CUTOFF, SUMMARY_CUTOFF, datetime.max), start=1):
        batch_df, trips = split(trips, compare("received_at", "<", now))
        write_table(
            batch_df, raw_table, "append", partitioning=TimePartitioning("received_at")
        )
        sync_trips(spark, raw_table, target_table, run_id, now)
    partition_id = col(PARTITION_ID).alias("partition_id")
    columns = ["trip_id", "start_date", "duration_sec", "received_at", partition_id]
    return read_table(spark, target_table, columns=[*columns, "first_run", "last_run"])


CURRENT_TRIPS_SQL = f"""
SELECT trip_id, start_date, duration_sec, received_at,
       strftime({TRIP_DAY_SQL}, '%Y%m%d') AS partition_id,
       min(run) OVER (PARTITION BY trip_id) AS first_run, run AS last_run
FROM (SELECT *, 1 + (received_at >= TIMESTAMPTZ '2020-07-01 00:00:00+00')::BIGINT
                  + (received_at >= TIMESTAMPTZ '2020-08-01 00:00:00+00')::BIGINT AS run
      FROM bike_trips)
QUALIFY 1 = row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC, duration_sec DESC NULLS LAST, start_date DESC NULLS LAST)
"""
