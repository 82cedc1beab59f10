"""Streaming jobs that write the available input to tables in micro-batches and then stop."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    posexplode,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from stowage.functions.predicates import compare
from stowage.jobs.dataset import source, source_path, split
from stowage.jobs.save_modes import FRIEND_COUNTS_SQL, with_friend_counts
from stowage.plans.partitioning import PARTITION_ID, TimePartitioning
from stowage.scratch import scratch_path, scratch_table, snapshot
from stowage.session import batched_listing, packed_small_files, scoped_setting
from stowage.sinks.partitions import compact_partitions
from stowage.sinks.staging import Staging
from stowage.sinks.table import write_table
from stowage.sources.tables import read_table
from stowage.sqltext import quote
from stowage.streaming.json_files import MAX_FILE_AGE_DAYS, read_json_stream
from stowage.streaming.replay import replay_files
from stowage.streaming.sink import stream_to_table

INPUT_FILE_SCHEMA = "col1 INT, col2 STRING"

# Spark lists and logs all files in a micro-batch at once, so split a backlog across batches.
MAX_FILES_PER_BATCH = 100_000

# Store streaming state on executor disks and in the checkpoint instead of on the heap.
_ROCKSDB_STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def ingest_json(
    spark: SparkSession,
    landing_dir: str,
    database: str,
    table: str,
    staging_dir: str,
    *,
    schema: str = INPUT_FILE_SCHEMA,
    interval: str | None = None,
    archive: str | None = None,
    memory_days: int = MAX_FILE_AGE_DAYS,
) -> None:
    """Append records from JSON files in ``landing_dir`` that earlier runs have not processed.

    Batches are staged in ``staging_dir``, which also holds the table's checkpoint. If ``interval``
    is set, the job keeps running and polls for new files at that interval. ``archive`` and
    ``memory_days`` limit the files a long-running job lists and tracks; see ``read_json_stream``.
    """
    records = read_json_stream(
        spark, landing_dir, schema, MAX_FILES_PER_BATCH, memory_days, archive
    )
    checkpoint = f"{staging_dir.rstrip('/')}/checkpoints/{database}.{table}"
    options = {"staging": Staging(staging_dir), "interval": interval}
    # Each read task writes a staged file, which costs more than parsing a few small input files.
    with batched_listing(spark), packed_small_files(spark):
        stream_to_table(
            records, quote(database, table), checkpoint, **options
        ).awaitTermination()


def _run_stream_to_completion(stream: DataFrame, table: str, **options: Any) -> None:
    checkpoint = scratch_path(stream.sparkSession, "checkpoint")
    stream_to_table(stream, table, checkpoint, **options).awaitTermination()


def streamed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream people and their nested friends into a table created by the first micro-batch.

    The result matches a single batch write, regardless of micro-batch boundaries.
    """
    table = scratch_table(spark, "people")
    _run_stream_to_completion(
        replay_files(spark, source_path(data_dir, "people"), batches=2), table
    )
    return with_friend_counts(read_table(spark, table))


STREAMED_PEOPLE_SQL = f"""
SELECT person_id, name, load_no::BIGINT AS load_no, {FRIEND_COUNTS_SQL} FROM people
"""


def aggregate_trip_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips by station and subscriber type. The totals are the only streaming state."""
    return trips.groupBy("start_station_id", "subscriber_type").agg(
        count("*").alias("trips"),
        F.sum("duration_sec").alias("total_sec"),
        F.max("start_date").alias("last_start"),
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of trip totals that each micro-batch overwrites atomically.

    There is no watermark, so late trips are never dropped. The totals are checkpointed and survive
    a restart.
    """
    columns = ["start_station_id", "subscriber_type", "duration_sec", "start_date"]
    trips = replay_files(
        spark, source_path(data_dir, "bike_trips"), batches=2, columns=columns
    )
    table = scratch_table(spark, "running_totals")
    _run_stream_to_completion(
        aggregate_trip_totals(trips), table, output_mode="complete"
    )
    return read_table(spark, table)


RUNNING_TOTALS_SQL = """
SELECT start_station_id, subscriber_type, count(*) AS trips,
       sum(duration_sec)::BIGINT AS total_sec, max(start_date) AS last_start
FROM bike_trips GROUP BY ALL
"""


def _stream_events(
    spark: SparkSession, data_dir: str, granularity: str, batches: int
) -> str:
    events = replay_files(spark, source_path(data_dir, "repo_events"), batches)
    table = scratch_table(spark, "events")
    partitioning = TimePartitioning("created_at", granularity)
    _run_stream_to_completion(
        events, table, partitioning=partitioning, cluster_by=["event_type"]
    )
    return table


def _count_events_by_partition(
    spark: SparkSession, table: str, *extra_aggs: Column
) -> DataFrame:
    columns = [PARTITION_ID, "event_type", "event_id", "_metadata.file_path"]
    events = read_table(spark, table, columns=columns)
    return events.groupBy(col(PARTITION_ID).alias("partition_id"), "event_type").agg(
        count("*").alias("n_rows"),
        count_distinct("event_id").alias("n_events"),
        *extra_aggs,
    )


def hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events, including late ones, into hourly event-time partitions and count them."""
    return _count_events_by_partition(
        spark, _stream_events(spark, data_dir, "HOUR", batches=2)
    )


HOURLY_EVENTS_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS partition_id, event_type,
       count(*) AS n_rows, count(DISTINCT event_id) AS n_events
FROM repo_events GROUP BY ALL
"""


def compacted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into daily partitions, compact the small files, and count the events.

    Each micro-batch adds a file to every partition it writes to, so streamed tables need periodic
    compaction. ``files_before`` and ``files_after`` count the files that contain a group's rows.
    """
    table = _stream_events(spark, data_dir, "DAY", batches=3)
    keys = ["partition_id", "event_type"]

    def get_counts(alias: str) -> DataFrame:
        return _count_events_by_partition(
            spark, table, count_distinct("file_path").alias(alias)
        )

    before_df = snapshot(
        get_counts("files_before").select(struct(*keys).alias("key"), "files_before")
    )
    compact_partitions(spark, table)
    joined_df = get_counts("files_after").join(before_df, struct(*keys) == col("key"))
    return joined_df.select(*keys, "n_rows", "n_events", "files_before", "files_after")


DAILY_EVENT_COUNTS_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y%m%d') AS partition_id, event_type,
       count(*) AS n_rows, count(DISTINCT event_id) AS n_events
FROM repo_events GROUP BY ALL
"""


def stream_commits(
    events: DataFrame, table: str, checkpoint: str, **options: Any
) -> StreamingQuery:
    """Start a query that appends each event's commits to a flat table partitioned by event date.

    Events are deduplicated without a watermark, so the id of every event with commits stays in the
    state store. ``commit_no`` is the zero-based index in the event's commits array.
    """
    pushes = events.where(array_size("payload.commits") > 0).select(
        "event_id",
        "created_at",
        col("repository.owner").alias("repo_owner"),
        col("repository.name").alias("repo_name"),
        "payload.commits",
    )
    exploded_commits = posexplode("commits").alias("commit_no", "commit")
    commits = (
        pushes.dropDuplicates(["event_id"])
        .select("*", exploded_commits)
        .where(col("commit").isNotNull())
        .select(
            "event_id", "commit_no", "created_at", "repo_owner", "repo_name", "commit.*"
        )
    )
    with scoped_setting(events.sparkSession, *_ROCKSDB_STATE_STORE_CONF):
        partitioning = TimePartitioning("created_at")
        return stream_to_table(
            commits, table, checkpoint, partitioning=partitioning, **options
        )


def widened_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream questions with two additional columns into a table of pre-2014 questions.

    The first micro-batch evolves the table schema, so producers can add fields without a migration.
    """
    is_old = compare("creation_date", "<", datetime(2014, 1, 1))
    columns = ["id", "creation_date", "score"]
    table = scratch_table(spark, "questions")
    write_table(
        source(spark, data_dir, "questions").where(is_old).select(columns), table
    )
    all_columns = [*columns, "tags", "favorite_count"]
    questions = replay_files(
        spark, source_path(data_dir, "questions"), batches=2, columns=all_columns
    )
    _, new_questions = split(questions, is_old)
    _run_stream_to_completion(new_questions, table, allow_field_addition=True)
    return read_table(spark, table)


WIDENED_QUESTIONS_SQL = """
SELECT id, creation_date, score, tags, favorite_count FROM questions
WHERE (creation_date < TIMESTAMPTZ '2014-01-01 00:00:00+00') IS NOT TRUE
UNION ALL BY NAME
SELECT id, creation_date, score FROM questions
WHERE creation_date < TIMESTAMPTZ '2014-01-01 00:00:00+00'
"""
