"""Jobs that scan tables or get their row counts and sizes from metadata."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lpad,
    nvl,
    spark_partition_id,
)

from stowage.functions.predicates import compare
from stowage.functions.times import utc_date
from stowage.jobs.dataset import (
    IS_EARLY_TRIP_SQL,
    build_run_log,
    source,
    register_source_table,
    split,
    split_trip_deliveries,
)
from stowage.parallel import run_in_parallel
from stowage.scratch import cached, scratch_path, scratch_table
from stowage.sinks.files import export_files
from stowage.sinks.shards import write_shards
from stowage.sinks.table import write_table
from stowage.sources.external import declare_external
from stowage.sources.statistics import count_rows, observe_scan, table_statistics
from stowage.sources.tables import read_table
from stowage.sources.views import create_view
from stowage.sources.wildcard import TABLE_SUFFIX, read_wildcard


def stored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the questions to a table and read the full table back by name."""
    table = scratch_table(spark, "questions")
    write_table(source(spark, data_dir, "questions"), table)
    return read_table(spark, table)


STORED_QUESTIONS_SQL = "SELECT * FROM questions"


def chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three of the twelve trip columns in a different order, pruning the rest."""
    table = register_source_table(spark, data_dir, "bike_trips")
    return read_table(
        spark, table, columns=["subscriber_type", "bike_number", "trip_id"]
    )


CHOSEN_COLUMNS_SQL = "SELECT subscriber_type, bike_number, trip_id FROM bike_trips"

_EVENT_SUMMARY_SCHEMA = """
    payload STRUCT<commits: ARRAY<STRUCT<message: STRING, sha: STRING>>, branch: STRING>,
    repository STRUCT<watchers: BIGINT, owner: STRING, name: STRING>,
    event_id BIGINT
"""


def events_under_own_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with an explicit schema that prunes and reorders fields at every nesting level.

    A fixed read schema keeps the consumer working when fields are added to the table or
    reordered.
    """
    return read_table(
        spark,
        register_source_table(spark, data_dir, "repo_events"),
        schema=_EVENT_SUMMARY_SCHEMA,
    )


EVENTS_UNDER_OWN_SCHEMA_SQL = """
SELECT CASE WHEN payload IS NOT NULL THEN {
           commits: [CASE WHEN c IS NOT NULL THEN {message: c.message, sha: c.sha} END
                     FOR c IN payload.commits],
           branch: payload.branch} END AS payload,
       CASE WHEN repository IS NOT NULL THEN {
           watchers: repository.watchers, owner: repository.owner, name: repository.name}
           END AS repository,
       event_id
FROM repo_events
"""

_EXPORT_COLUMNS = (
    "id",
    "platform",
    "description",
    "created_timestamp",
    "versions_count",
    "crawled_on",
)
_EXPORT_FORMATS = {"csv": {"header": True}, "json": {}, "orc": {}}


def packages_from_outside_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the packages as CSV, JSON and ORC, and read each export back as an external table.

    All three formats round-trip the same values, including newlines, empty strings and microsecond
    precision, so the format can be chosen to suit the external system.
    """
    packages_df = source(spark, data_dir, "packages").select(*_EXPORT_COLUMNS)

    def round_trip(file_format: str) -> DataFrame:
        options = _EXPORT_FORMATS[file_format]
        path = scratch_path(spark, file_format)
        table = scratch_table(spark, file_format)
        export_files(packages_df, path, file_format, **options)
        declare_external(spark, table, path, file_format, packages_df.schema, **options)
        return read_table(spark, table).select(
            lit(file_format).alias("file_format"), "*"
        )

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, round_trip, _EXPORT_FORMATS)
    )


PACKAGES_FROM_OUTSIDE_FILES_SQL = f"""
SELECT unnest(['csv', 'json', 'orc']) AS file_format, {", ".join(_EXPORT_COLUMNS)} FROM packages
"""


def sliced_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read subscriber types for trips after 2000 into five partitions and report partition skew.

    Capping parallelism is useful when a consumer accepts only a few connections, and balanced
    partitions avoid straggler tasks.
    """
    subscriber_types_df = read_table(
        spark,
        register_source_table(spark, data_dir, "bike_trips"),
        where=compare("start_date", ">=", datetime(2001, 1, 1)),
        columns=["subscriber_type"],
        max_parallelism=5,
        even_slices=True,
    )
    partition_stats_df = subscriber_types_df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"),
        count_if(col("subscriber_type") == "Subscriber").alias("subscribers"),
    )
    return partition_stats_df.agg(
        F.sum("size").alias("n_rows"),
        F.sum("subscribers").alias("subscribers"),
        count("*").cast("int").alias("n_slices"),
        F.max("size").alias("largest_slice"),
    ).fillna(0)


def yearly_question_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the questions into one table per year and read 2010 to 2015 as a wildcard table.

    Shards before 2012 omit ``favorite_count``, so the tables have different schemas.
    """
    questions_df = source(spark, data_dir, "questions")
    old_df, recent_df = split(
        questions_df, compare("creation_date", "<", datetime(2012, 1, 1))
    )
    year = lpad(F.year(utc_date(col("creation_date"))).cast("string"), 4, "0")
    prefix = scratch_table(spark, "questions") + "_"

    def write_yearly_shards(df: DataFrame) -> None:
        write_shards(
            df, prefix, nvl(year, lit("undated")), scratch_path(spark, "questions")
        )

    run_in_parallel(
        spark, write_yearly_shards, [old_df.drop("favorite_count"), recent_df]
    )
    schema = questions_df.select(
        "id", "creation_date", "score", "favorite_count"
    ).schema
    shards_df = read_wildcard(
        spark, prefix, suffixes=("2010", "2015"), common_schema=schema
    )
    return shards_df.select(
        "id", col(TABLE_SUFFIX).alias("table_suffix"), *schema.names[1:]
    )


YEARLY_QUESTION_TABLES_SQL = """
SELECT id, strftime(creation_date AT TIME ZONE 'UTC', '%Y') AS table_suffix, creation_date, score,
       CASE WHEN table_suffix >= '2012' THEN favorite_count END AS favorite_count
FROM questions WHERE table_suffix BETWEEN '2010' AND '2015'
"""

_LOOKUP_FILTERS = {
    "named": "word IN ('spark', 'Spark')",
    "frequent": "word_count >= 20",
    "undated": "corpus_date = 0",
}


def cached_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the words once and run three lookups against the cached DataFrame.

    The cache spills to disk under memory pressure, and partitions on a lost executor are recomputed.
    """
    words_df = source(spark, data_dir, "corpus_words")
    cached_df = cached(words_df.select("corpus_date", "word", "corpus", "word_count"))
    # Materialize the cache first, or each lookup would scan the source on different executors.
    cached_df.count()
    lookup_dfs = (
        cached_df.where(condition).select(
            lit(name).alias("lookup"), "word", "corpus", "word_count"
        )
        for name, condition in _LOOKUP_FILTERS.items()
    )
    return reduce(DataFrame.unionByName, lookup_dfs)


CACHED_LOOKUPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS lookup, word, corpus, word_count FROM corpus_words WHERE {condition}"
    for name, condition in _LOOKUP_FILTERS.items()
)


def measured_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stories to a table, collecting row and byte counts in the same pass.

    Comparing ``rows_read`` with ``rows_stored`` validates the copy without a second scan of the
    source.
    """
    stories_df, observation = observe_scan(
        source(spark, data_dir, "stories"), ["text", "author"]
    )
    table = scratch_table(spark, "stories")
    write_table(stories_df, table)
    metrics = {**observation.get, "rows_stored": count_rows(spark, table)}
    return build_run_log(
        spark, ", ".join(f"{name} BIGINT" for name in metrics), [[*metrics.values()]]
    )


MEASURED_COPY_SQL = """
SELECT count(*) AS rows_read, coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes,
       coalesce(sum(strlen(author)), 0)::BIGINT AS author_bytes, count(*) AS rows_stored
FROM stories
"""


def counts_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts after a create, an append and an overwrite, without reading column data."""
    early_df, late_df = split_trip_deliveries(spark, data_dir)
    table, counts = scratch_table(spark, "trips"), []
    for stage, batch_df, mode in (
        ("created", early_df, "errorifexists"),
        ("appended", late_df, "append"),
        ("overwritten", late_df, "overwrite"),
    ):
        write_table(batch_df, table, mode)
        counts.append((stage, count_rows(spark, table)))
    return build_run_log(spark, "stage STRING, n_rows BIGINT", counts)


COUNTS_AFTER_WRITES_SQL = f"""
SELECT 'created' AS stage, count(*) AS n_rows FROM bike_trips WHERE {IS_EARLY_TRIP_SQL}
UNION ALL SELECT 'appended', count(*) FROM bike_trips
UNION ALL SELECT 'overwritten', count(*) FROM bike_trips WHERE NOT {IS_EARLY_TRIP_SQL}
"""


def source_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and byte statistics for two managed tables. Views and external tables have none.

    The statistics are saved in the catalog, where they serve later row counts and inform Spark's
    join strategy selection.
    """

    def write_source_table(name: str) -> str:
        table = scratch_table(spark, name)
        write_table(source(spark, data_dir, name), table)
        return table

    trips_table, stations_table = run_in_parallel(
        spark, write_source_table, ["bike_trips", "bike_stations"]
    )
    view = scratch_table(spark, "trips_view")
    create_view(spark, view, f"SELECT * FROM {trips_table}")
    tables = {
        "trips": trips_table,
        "stations": stations_table,
        "trips_view": view,
        "trips_external": register_source_table(spark, data_dir, "bike_trips"),
    }
    all_stats = run_in_parallel(
        spark, lambda name: table_statistics(spark, name), tables.values()
    )
    return build_run_log(
        spark,
        "source_name STRING, kind STRING, n_rows BIGINT, size_bytes BIGINT",
        (
            (name, stats.kind.value, stats.n_rows, stats.size_bytes)
            for name, stats in zip(tables, all_stats)
        ),
    )
