"""Jobs that write batches of ``people`` to new and existing tables with each save mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from stowage.errors import TableExistsError, TableNotFoundError
from stowage.functions.nested import count_matches_at_path
from stowage.jobs.dataset import split_people_deliveries, build_run_log
from stowage.scratch import scratch_table
from stowage.sinks.table import write_table
from stowage.sources.statistics import count_rows
from stowage.sources.tables import read_table

FRIEND_COUNTS_SQL = """
coalesce(list_count(friends), 0) AS friend_count,
coalesce(list_sum([list_count([l.uri FOR l IN f.links]) FOR f IN friends]), 0)::BIGINT AS uri_count
"""


def with_friend_counts(people_df: DataFrame) -> DataFrame:
    """Replace the ``friends`` column with counts of non-null friends and link URIs."""
    friends = col("friends")
    dtype = people_df.schema["friends"].dataType
    count_columns = {
        "friend_count": count_matches_at_path(friends, dtype, [], isnotnull),
        "uri_count": count_matches_at_path(friends, dtype, ["links", "uri"], isnotnull),
    }
    return people_df.withColumns(count_columns).drop("friends")


def appended_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first batch to a new table, then the later batches, then the first batch again.

    Append mode does not deduplicate against existing rows, so rows from the first batch appear
    twice.
    """
    first_df, later_df = split_people_deliveries(spark, data_dir)
    table = scratch_table(spark, "people")
    for batch_df in (first_df, later_df, first_df):
        write_table(batch_df, table, "append")
    return with_friend_counts(read_table(spark, table).drop("load_no"))


APPENDED_DELIVERIES_SQL = f"""
SELECT person_id, name, {FRIEND_COUNTS_SQL}
FROM (FROM people UNION ALL FROM people WHERE load_no = 1)
"""


def overwritten_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the first batch with the later ones, whose narrower schema replaces the table's."""
    first_df, later_df = split_people_deliveries(spark, data_dir)
    table = scratch_table(spark, "people")
    write_table(first_df, table, "overwrite")
    write_table(later_df.drop("load_no"), table, "overwrite")
    table_df = read_table(spark, table)
    return with_friend_counts(table_df).withColumn(
        "column_count", lit(len(table_df.columns))
    )


OVERWRITTEN_DELIVERY_SQL = f"""
SELECT person_id, name, {FRIEND_COUNTS_SQL}, 3 AS column_count FROM people WHERE load_no != 1
"""


def _write_deliveries_with_mode(
    spark: SparkSession, data_dir: str, mode: str
) -> DataFrame:
    first_df, later_df = split_people_deliveries(spark, data_dir)
    table = scratch_table(spark, "people")
    write_table(first_df, table, mode)
    try:
        write_table(later_df, table, mode)
        failed = False
    except TableExistsError:
        failed = True
    result_df = with_friend_counts(read_table(spark, table).drop("load_no"))
    return result_df.withColumn("second_failed", lit(failed))


def refused_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write twice in ``errorifexists`` mode and report that the second write fails.

    This is the default save mode because it cannot lose or duplicate rows.
    """
    return _write_deliveries_with_mode(spark, data_dir, "errorifexists")


REFUSED_DELIVERY_SQL = f"""
SELECT person_id, name, {FRIEND_COUNTS_SQL}, true AS second_failed FROM people WHERE load_no = 1
"""


def ignored_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write twice in ``ignore`` mode, where the second write is a no-op.

    This is useful for an idempotent step that seeds a table and runs on every deployment.
    """
    return _write_deliveries_with_mode(spark, data_dir, "ignore")


IGNORED_DELIVERY_SQL = f"""
SELECT person_id, name, {FRIEND_COUNTS_SQL}, false AS second_failed FROM people WHERE load_no = 1
"""


def appends_without_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to an existing table and a missing table with table creation disabled.

    With ``create=False``, a misspelled table name fails fast instead of creating an unused table.
    """
    first_df, later_df = split_people_deliveries(spark, data_dir)
    targets = {
        target: scratch_table(spark, "people") for target in ("existing", "missing")
    }
    write_table(first_df, targets["existing"])
    results = []
    for target, table in targets.items():
        try:
            accepted = write_table(later_df, table, "append", create=False)
        except TableNotFoundError:
            accepted = False
        exists = spark.catalog.tableExists(table)
        results.append(
            (target, accepted, exists, count_rows(spark, table) if exists else None)
        )
    schema = "target STRING, accepted BOOLEAN, table_exists BOOLEAN, n_rows BIGINT"
    return build_run_log(spark, schema, results)


APPENDS_WITHOUT_CREATION_SQL = """
SELECT 'existing' AS target, true AS accepted, true AS table_exists, count(*) AS n_rows FROM people
UNION ALL SELECT 'missing', false, false, NULL
"""
