"""Jobs that read partitioned tables through column filters, SQL, views and table wildcards."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from stowage.errors import PartitionFilterRequiredError
from stowage.functions.predicates import compare
from stowage.jobs.dataset import source, source_path
from stowage.jobs.trips import TRIP_DAY_SQL
from stowage.parallel import run_in_parallel
from stowage.plans.partitioning import TimePartitioning
from stowage.scratch import kept, scratch_path, scratch_table
from stowage.sinks.table import write_table
from stowage.sources.queries import load
from stowage.sources.views import create_view
from stowage.streaming.replay import replay_files
from stowage.streaming.sink import stream_to_table

_WEEK_FILTER = "start_date >= '2020-07-01 00:00:00+00:00' AND start_date < '2020-07-08 00:00:00+00:00'"
_TIME_FILTERS = {
    "week": _WEEK_FILTER,
    "night": "start_date BETWEEN '2020-07-10 18:30:00+00:00' AND '2020-07-11 09:00:00+00:00' "
    "AND subscriber_type = 'Subscriber'",
    "edges": "start_date < '2020-06-03 00:00:00+00:00' "
    "OR start_date >= '2020-07-30 00:00:00+00:00'",
    "undated": "start_date IS NULL",
    "loose": f"({_WEEK_FILTER}) OR subscriber_type = 'Customer'",
}


def reads_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table that requires a partition filter, pruning with predicates on its time column.

    A predicate that cannot prune partitions is rejected and contributes no rows to the result.
    """
    table = scratch_table(spark, "trips")
    partitioning = TimePartitioning("start_date", require_filter=True)
    write_table(source(spark, data_dir, "bike_trips"), table, partitioning=partitioning)
    trip_columns = ["trip_id", "start_date", "duration_sec", "subscriber_type"]
    results = []
    for name, condition in _TIME_FILTERS.items():
        with suppress(PartitionFilterRequiredError):
            columns = [lit(name).alias("filter_name"), *trip_columns]
            results.append(load(spark, table, where=condition, columns=columns))
    return reduce(DataFrame.unionByName, results)


READS_BY_CONDITION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS filter_name, trip_id, start_date, duration_sec, subscriber_type "
    f"FROM bike_trips WHERE {condition}"
    for name, condition in _TIME_FILTERS.items()
    if name != "loose"
)


def reads_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a streamed table with a required filter and partition expiration by name, SQL and view.

    The reads happen two months after the load, with no cleanup in between. Every access path still
    rejects a full scan, excludes expired partitions and exposes only the original trip columns.
    """
    table = scratch_table(spark, "trips")
    view = scratch_table(spark, "all_trips")
    partitioning = TimePartitioning(
        "start_date", expiration=timedelta(days=30), require_filter=True
    )
    trips = replay_files(spark, source_path(data_dir, "bike_trips"), batches=1)
    options = {"partitioning": partitioning, "now": datetime(2020, 6, 1)}
    stream_to_table(
        trips, table, scratch_path(spark, "checkpoint"), **options
    ).awaitTermination()
    create_view(spark, view, f"SELECT * FROM {table}")
    read_time, results = datetime(2020, 8, 1), []
    for route, relation in {
        "name": table,
        "sql": f"SELECT * FROM {table}",
        "view": view,
    }.items():
        scan_rejected = True
        with suppress(PartitionFilterRequiredError):
            load(spark, relation, now=read_time)
            scan_rejected = False
        df = load(
            spark,
            relation,
            where=compare("start_date", "<", datetime(2020, 7, 15)),
            now=read_time,
        )
        checks = {
            "n_columns": lit(len(df.columns)),
            "unrestricted_refused": lit(scan_rejected),
        }
        columns = lit(route).alias("route"), "trip_id", "start_date", "duration_sec"
        results.append(df.select(*columns).withColumns(checks))
    return reduce(DataFrame.unionByName, results)


READS_BY_ROUTE_SQL = f"""
SELECT unnest(['name', 'sql', 'view']) AS route, trip_id, start_date, duration_sec,
       12 AS n_columns, true AS unrestricted_refused
FROM bike_trips WHERE {TRIP_DAY_SQL} BETWEEN '2020-07-03' AND '2020-07-14'
"""

_LOAD_TIMES = (
    datetime(2020, 7, 1, 23, 59, 59),
    datetime(2020, 7, 20),
    datetime(2020, 8, 15, 12),
)

_LATE_LOADS_QUERY = """
SELECT _TABLE_SUFFIX AS table_suffix, _PARTITIONDATE AS partition_date, start_station_id,
       count(*) AS trips, sum(duration_sec) AS total_sec
FROM `{prefix}*`
WHERE _TABLE_SUFFIX BETWEEN '202006' AND '202007' AND _PARTITIONDATE > DATE '2020-07-01'
GROUP BY _TABLE_SUFFIX, _PARTITIONDATE, start_station_id
"""


def late_loads_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard trips into monthly tables, then aggregate June and July trips ingested after 1 July.

    The SQL query uses a table wildcard. Other months and earlier ingestion partitions are pruned.
    """
    trips = source(spark, data_dir, "bike_trips")
    prefix = scratch_table(spark, "trips") + "_"
    monthly_partitioning = TimePartitioning("start_date", "MONTH")
    month = monthly_partitioning.id_of(
        col("start_date"), trips.schema["start_date"].dataType
    )
    load_no = (
        when(compare("received_at", "<", datetime(2020, 7, 1)), 0)
        .when(compare("received_at", "<", datetime(2020, 7, 20)), 1)
        .otherwise(2)
    )
    suffix = coalesce(month, lit("undated"))
    with kept(trips.withColumns({"suffix": suffix, "load_no": load_no})) as tagged_df:
        loads_by_suffix = dict(
            tagged_df.groupBy("suffix").agg(collect_set("load_no")).collect()
        )

        def write_shard(suffix: str) -> None:
            for load_index in sorted(loads_by_suffix.get(suffix, [0])):
                df = tagged_df.where(
                    (col("suffix") == suffix) & (col("load_no") == load_index)
                )
                options = {
                    "partitioning": TimePartitioning(),
                    "now": _LOAD_TIMES[load_index],
                }
                write_table(
                    df.select(trips.columns), prefix + suffix, "append", **options
                )

        run_in_parallel(spark, write_shard, {*loads_by_suffix, "undated"})
    return load(spark, _LATE_LOADS_QUERY.format(prefix=prefix))


LATE_LOADS_BY_MONTH_SQL = """
SELECT strftime(start_date AT TIME ZONE 'UTC', '%Y%m') AS table_suffix,
       CASE WHEN received_at < TIMESTAMPTZ '2020-07-20 00:00:00+00' THEN DATE '2020-07-20'
            ELSE DATE '2020-08-15' END AS partition_date,
       start_station_id, count(*) AS trips, sum(duration_sec)::BIGINT AS total_sec
FROM bike_trips
WHERE table_suffix IN ('202006', '202007') AND received_at >= TIMESTAMPTZ '2020-07-01 00:00:00+00'
GROUP BY ALL
"""
