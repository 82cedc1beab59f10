"""Schema evolution and enforcement jobs: new columns, required fields and column descriptions."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from stowage.catalog import get_table
from stowage.errors import RejectedRowError
from stowage.jobs.dataset import split_package_crawls, source
from stowage.operators.columns import annotate_columns
from stowage.operators.required import count_required_violations
from stowage.scratch import scratch_table
from stowage.sinks.table import create_table, write_table
from stowage.sources.statistics import count_rows
from stowage.sources.tables import read_table

REQUIRED_PEOPLE_FIELDS = ("person_id", "name", "friends.age", "friends.links.uri")

_WORD_COLUMN_METADATA = {
    "word": {"description": "one spelling"},
    "word_count": {"comment": "times seen"},
    "corpus": {"description": "old note", "comment": "the work"},
}


def widened_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append crawls with two new columns and a different column order.

    Existing rows have nulls in the new columns. The schema change only updates the catalog; no data
    files are rewritten.
    """
    earlier_df, later_df = split_package_crawls(spark, data_dir)
    table = scratch_table(spark, "packages")
    write_table(earlier_df.select("id", "name", "platform", "crawled_on"), table)
    evolved_df = later_df.select(
        "status", "platform", "name", "id", "versions_count", "crawled_on"
    )
    write_table(evolved_df, table, "append", allow_field_addition=True)
    return read_table(spark, table)


WIDENED_PACKAGES_SQL = """
SELECT id, name, platform, crawled_on, status, versions_count FROM packages
WHERE crawled_on >= DATE '2020-05-01'
UNION ALL BY NAME
SELECT id, name, platform, crawled_on FROM packages WHERE crawled_on < DATE '2020-05-01'
"""


def people_with_optional_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows with null names, relaxing ``name`` to nullable. ``person_id`` stays required."""
    people_df = source(spark, data_dir, "people").select("person_id", "name")
    named_df = people_df.where("name IS NOT NULL")
    null_name_df = people_df.where("name IS NULL")
    table = scratch_table(spark, "people")
    write_table(named_df, table, required=["person_id", "name"])
    write_table(
        null_name_df,
        table,
        "append",
        required=["person_id"],
        allow_field_relaxation=True,
    )
    required = get_table(spark, table).definition.required
    return read_table(spark, table).withColumns(
        {
            "id_required": lit("person_id" in required),
            "name_required": lit("name" in required),
        }
    )


PEOPLE_WITH_OPTIONAL_NAMES_SQL = """
SELECT person_id, name, true AS id_required, false AS name_required FROM people
"""


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load all people into a table with required fields and report NOT NULL violations.

    A single violation rejects the entire load, and the report shows the data producer what to fix.
    ``table_rows`` is the table's row count after the attempt.
    """
    people_df = source(spark, data_dir, "people")
    table = scratch_table(spark, "people")
    create_table(spark, table, people_df.schema, required=REQUIRED_PEOPLE_FIELDS)
    with suppress(RejectedRowError):
        write_table(people_df, table, "append")
    violations_df = count_required_violations(people_df, REQUIRED_PEOPLE_FIELDS)
    return violations_df.withColumn(
        "table_rows", lit(count_rows(spark, table)).cast("long")
    )


MISSING_REQUIRED_VALUES_SQL = """
WITH nulls AS (
    SELECT (person_id IS NULL)::INT AS ids, (name IS NULL)::INT AS names,
           len([f FOR f IN friends IF f IS NOT NULL AND f.age IS NULL]) AS ages,
           len([l FOR l IN flatten([f.links FOR f IN friends]) IF l IS NOT NULL AND l.uri IS NULL])
               AS uris
    FROM people),
fields(field_path, violations, bad_rows) AS (
    SELECT 'person_id', sum(ids), count(*) FILTER (ids > 0) FROM nulls
    UNION ALL SELECT 'name', sum(names), count(*) FILTER (names > 0) FROM nulls
    UNION ALL SELECT 'friends.age', sum(ages), count(*) FILTER (ages > 0) FROM nulls
    UNION ALL SELECT 'friends.links.uri', sum(uris), count(*) FILTER (uris > 0) FROM nulls)
SELECT field_path, coalesce(violations, 0)::BIGINT AS violations, bad_rows,
       CASE WHEN max(bad_rows) OVER () > 0 THEN 0 ELSE (SELECT count(*) FROM people) END
           AS table_rows
FROM fields
"""


def described_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the words with column metadata and list the descriptions and comments read back.

    Tools read a column's description from either the ``comment`` or the ``description`` metadata
    key, so it is exposed under both.
    """
    table = scratch_table(spark, "words")
    write_table(
        annotate_columns(
            source(spark, data_dir, "corpus_words"), _WORD_COLUMN_METADATA
        ),
        table,
    )
    table_df = read_table(spark, table)
    column_summaries = (
        struct(
            lit(field.name).alias("column_name"),
            lit(field.metadata.get("description"))
            .cast("string")
            .alias("column_description"),
            lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
            count(field.name).alias("n_values"),
        )
        for field in table_df.schema
    )
    return table_df.agg(array(*column_summaries).alias("columns")).select(
        inline("columns")
    )


DESCRIBED_WORDS_SQL = """
SELECT column_name, text AS column_description, text AS column_comment, n_values
FROM (SELECT 'word', 'one spelling', count(word) FROM corpus_words
      UNION ALL SELECT 'word_count', 'times seen', count(word_count) FROM corpus_words
      UNION ALL SELECT 'corpus', 'the work', count(corpus) FROM corpus_words
      UNION ALL SELECT 'corpus_date', NULL, count(corpus_date) FROM corpus_words
     ) AS columns(column_name, text, n_values)
"""
