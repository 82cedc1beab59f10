"""Jobs that read from SQL sources: queries, views, and materialized results with a TTL."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stowage.functions.times import resolve_now
from stowage.jobs.dataset import (
    IS_EARLY_TRIP_SQL,
    build_run_log,
    register_source_table,
    split_trip_deliveries,
)
from stowage.parallel import run_in_parallel
from stowage.scratch import scratch_database, scratch_table, unique_name
from stowage.sinks.table import write_table
from stowage.sources.queries import SqlFunction, load
from stowage.sources.results import drop_expired_results, materialize_query
from stowage.sources.statistics import count_rows
from stowage.sources.views import (
    create_materialized_view,
    create_view,
    refresh_materialized_view,
)

BILLED_MINUTES = SqlFunction(
    "billed_minutes",
    "seconds BIGINT",
    "BIGINT",
    "IF(seconds <= 0, 0, (seconds - 1) DIV 60 + 1)",
)

_MENTIONS_QUERY = """
WITH works AS (
    SELECT corpus,
           max(word_count) FILTER (WHERE word = 'spark') AS word_count,
           sum(word_count) AS corpus_total,
           count(*) AS corpus_rows
    FROM {words}
    GROUP BY corpus
)
SELECT * FROM works WHERE word_count IS NOT NULL
"""

_STATION_TRIPS_QUERY = """
SELECT *
FROM {stations} AS station
JOIN {trips} AS trip ON trip.start_station_id = station.station_id
"""

_ROUTES_QUERY = """
SELECT start_station_id, end_station_id, count(duration_sec) AS timed,
       sum(double(duration_sec)) AS total_sec, max(duration_sec) AS longest_sec
FROM {trips}
GROUP BY start_station_id, end_station_id
"""

_NOTABLE_STATIONS_QUERY = """
SELECT 'above_mean' AS test_name, station_id, name
FROM {stations}
JOIN (SELECT start_station_id, try_divide(sum(total_sec), sum(timed)) AS mean_sec
      FROM {routes} GROUP BY ALL)
  ON start_station_id = station_id
WHERE mean_sec > (SELECT try_divide(sum(total_sec), sum(timed)) FROM {routes})
UNION ALL
SELECT 'long_trip_end', station_id, name
FROM {stations}
WHERE station_id IN (SELECT end_station_id FROM {routes} WHERE longest_sec > 86400)
UNION ALL
SELECT 'round_trip', station_id, name
FROM {stations}
WHERE EXISTS (
    SELECT * FROM {routes} WHERE start_station_id = station_id AND end_station_id = station_id)
UNION ALL
SELECT 'unused', station_id, name
FROM {stations}
WHERE NOT EXISTS (SELECT * FROM {routes} WHERE start_station_id = station_id)
"""

_BILLING_QUERY = """
SELECT start_station_id,
       count(*) AS trips,
       sum(minutes) AS billed_minutes,
       count_if(minutes > 30) AS overtime_trips
FROM (SELECT start_station_id, billed_minutes(duration_sec) AS minutes FROM {trips})
GROUP BY start_station_id
"""


def _register_bike_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        name: register_source_table(spark, data_dir, f"bike_{name}")
        for name in ("stations", "trips")
    }


def mentions_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of "spark" in each corpus that contains it, along with the corpus size.

    Each word has one row per corpus, so a single aggregation computes both without a join.
    """
    return load(
        spark,
        _MENTIONS_QUERY.format(
            words=register_source_table(spark, data_dir, "corpus_words")
        ),
    )


MENTIONS_PER_WORK_SQL = """
SELECT corpus, word_count, corpus_total, corpus_rows
FROM corpus_words
JOIN (SELECT corpus, sum(word_count)::BIGINT AS corpus_total, count(*) AS corpus_rows
      FROM corpus_words GROUP BY corpus) USING (corpus)
WHERE word = 'spark'
"""


def stations_with_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the join of trips with their start stations and read the result.

    Materializing avoids recomputing the join for each consumer. The inner join drops trips with no
    matching station.
    """
    sql = _STATION_TRIPS_QUERY.format(**_register_bike_tables(spark, data_dir))
    return load(spark, materialize_query(spark, sql, scratch_database(spark)).table)


STATIONS_WITH_TRIPS_SQL = """
SELECT * FROM bike_stations JOIN bike_trips ON start_station_id = station_id
"""


def notable_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select stations using a derived table and scalar, IN, EXISTS and NOT EXISTS subqueries.

    The four checks find stations with an above-average mean trip duration, arrivals of trips longer
    than 24 hours (lost bikes), round trips, or no departures. Spark would rescan the trips for each
    subquery, so they are pre-aggregated once to one row per route.
    """
    tables = _register_bike_tables(spark, data_dir)
    routes_table = scratch_table(spark, "routes")
    write_table(load(spark, _ROUTES_QUERY.format(**tables)), routes_table)
    return load(spark, _NOTABLE_STATIONS_QUERY.format(routes=routes_table, **tables))


NOTABLE_STATIONS_SQL = """
SELECT 'above_mean' AS test_name, station_id, name FROM bike_stations
WHERE (SELECT avg(duration_sec) FROM bike_trips WHERE start_station_id = station_id)
    > (SELECT avg(duration_sec) FROM bike_trips)
UNION ALL
SELECT 'long_trip_end', station_id, name FROM bike_stations
SEMI JOIN bike_trips ON end_station_id = station_id AND duration_sec > 86400
UNION ALL
SELECT 'round_trip', station_id, name FROM bike_stations
SEMI JOIN bike_trips ON start_station_id = station_id AND end_station_id = station_id
UNION ALL
SELECT 'unused', station_id, name FROM bike_stations
ANTI JOIN bike_trips ON start_station_id = station_id
"""


def billing_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billed minutes per station using a SQL UDF passed with the query.

    The billing rule is defined once and inlined by Spark. Trips over 30 minutes count as overtime.
    """
    sql = _BILLING_QUERY.format(
        trips=register_source_table(spark, data_dir, "bike_trips")
    )
    return load(spark, sql, functions=[BILLED_MINUTES])


BILLING_PER_STATION_SQL = """
SELECT start_station_id, count(*) AS trips,
       sum(CASE WHEN duration_sec < 0 THEN 0 ELSE ceil(duration_sec / 60)::BIGINT END)::BIGINT
           AS billed_minutes,
       count(*) FILTER (duration_sec > 1800) AS overtime_trips
FROM bike_trips GROUP BY start_station_id
"""


def customer_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a view on an unselected column. Rows appended after view creation are included."""
    early_df, late_df = split_trip_deliveries(spark, data_dir)
    table = scratch_table(spark, "trips")
    view = scratch_table(spark, "trip_minutes")
    write_table(early_df, table)
    create_view(spark, view, f"SELECT *, duration_sec / 60 AS minutes FROM {table}")
    write_table(late_df, table, "append")
    columns = ["trip_id", "start_station_id", "minutes"]
    return load(spark, view, where="subscriber_type = 'Customer'", columns=columns)


CUSTOMER_MINUTES_SQL = """
SELECT trip_id, start_station_id, duration_sec / 60 AS minutes FROM bike_trips
WHERE subscriber_type = 'Customer'
"""


def refreshed_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a materialized view's base table, then read the view before and after a refresh.

    A materialized view trades freshness for read speed: the ``before`` phase excludes the appended
    trips, and the ``after`` phase includes them.
    """
    early_df, late_df = split_trip_deliveries(spark, data_dir)
    table = scratch_table(spark, "trips")
    view = scratch_table(spark, "station_totals")
    write_table(early_df, table)
    select_list = "start_station_id, count(*) AS trips, sum(duration_sec) AS total_sec"
    create_materialized_view(
        spark, view, f"SELECT {select_list} FROM {table} GROUP BY ALL"
    )
    write_table(late_df, table, "append")
    stale_df = load(spark, view).select(lit("before").alias("phase"), "*")
    refresh_materialized_view(spark, view)
    return stale_df.unionByName(load(spark, view).withColumn("phase", lit("after")))


REFRESHED_STATION_TOTALS_SQL = f"""
SELECT 'before' AS phase, start_station_id, count(*) AS trips,
       sum(duration_sec)::BIGINT AS total_sec
FROM bike_trips WHERE {IS_EARLY_TRIP_SQL} GROUP BY start_station_id
UNION ALL
SELECT 'after', start_station_id, count(*), sum(duration_sec)::BIGINT
FROM bike_trips GROUP BY start_station_id
"""


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a query three times as its table grows, reusing the cached result until it expires.

    The result TTL is one day. The request at 10 minutes returns the stale result without scanning
    the trips, and the request at 1,441 minutes recomputes it.
    """
    early_df, late_df = split_trip_deliveries(spark, data_dir)
    table = scratch_table(spark, "trips")
    start_time = resolve_now(None)
    sql = f"SELECT subscriber_type, count(*) AS trips FROM {table} GROUP BY ALL"

    def run_query(elapsed_minutes: int) -> DataFrame:
        now = start_time + timedelta(minutes=elapsed_minutes)
        result = materialize_query(spark, sql, scratch_database(spark), now=now)
        return load(spark, result.table).select(
            lit(elapsed_minutes).alias("request_minute"),
            "*",
            lit(result.reused).alias("reused"),
        )

    write_table(early_df, table)
    initial_df = run_query(0)
    write_table(late_df, table, "append")
    return reduce(DataFrame.unionByName, [initial_df, run_query(10), run_query(1441)])


REPEATED_REQUESTS_SQL = f"""
SELECT unnest([0, 10]) AS request_minute, subscriber_type, count(*) AS trips,
       unnest([false, true]) AS reused
FROM bike_trips WHERE {IS_EARLY_TRIP_SQL} GROUP BY subscriber_type
UNION ALL
SELECT 1441, subscriber_type, count(*), false FROM bike_trips GROUP BY subscriber_type
"""


# TTL in minutes for the materialized trip counts, keyed by grouping column.
_RESULT_TTL_MINUTES = {"bike_number": 10, "start_station_id": 60, "zip_code": 1440}


def results_after_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize three results with different TTLs and drop those that are expired an hour later.

    Expired results are never served, but they use storage until a cleanup runs.
    """
    trips_table = register_source_table(spark, data_dir, "bike_trips")
    start_time = resolve_now(None)
    database = scratch_database(spark, unique_name("results"))

    def materialize_counts(column: str) -> tuple[str, int]:
        sql = f"SELECT {column}, count(*) AS trips FROM {trips_table} GROUP BY ALL"
        ttl = _RESULT_TTL_MINUTES[column]
        table = materialize_query(
            spark, sql, database, lifetime_minutes=ttl, now=start_time
        ).table
        return table, count_rows(spark, table)

    results = dict(
        zip(
            _RESULT_TTL_MINUTES,
            run_in_parallel(spark, materialize_counts, _RESULT_TTL_MINUTES),
        )
    )
    drop_expired_results(spark, database, now=start_time + timedelta(hours=1))
    return build_run_log(
        spark,
        "grouped_by STRING, n_rows BIGINT, still_stored BOOLEAN",
        (
            (column, n_rows, spark.catalog.tableExists(table))
            for column, (table, n_rows) in results.items()
        ),
    )


RESULTS_AFTER_CLEANUP_SQL = """
SELECT 'zip_code' AS grouped_by, count(DISTINCT [zip_code]) AS n_rows, true AS still_stored
FROM bike_trips
UNION ALL SELECT 'bike_number', count(DISTINCT [bike_number]), false FROM bike_trips
UNION ALL SELECT 'start_station_id', count(DISTINCT [start_station_id]), false FROM bike_trips
"""
