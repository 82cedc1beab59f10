"""Tests for SQL query sources, views, materialized views and cached query results."""

from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from stowage import (
    SqlFunction,
    TimePartitioning,
    create_materialized_view,
    create_view,
    drop_expired_results,
    drop_table,
    load,
    materialize_query,
    read_query,
    read_table,
    refresh_materialized_view,
    write_table,
)
from stowage.errors import DefinitionError
from stowage.scratch import unique_name
from tests.support import (
    assert_rows_equal,
    create_df,
    no_spark_jobs,
    get_scan_details,
    settings,
    utc,
)

SCHEMA = "word STRING, n INT, url STRING"
NOON = utc(2020, 1, 1, 12)


@pytest.fixture
def words(spark, table):
    write_table(create_df(spark, SCHEMA, ("a  b", 1, None), ("spark", 2, None)), table)
    return table


@pytest.fixture
def database(spark, folder):
    name = unique_name("results")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    return name


def append_word(spark, table_name):
    write_table(create_df(spark, SCHEMA, ("more", 4, None)), table_name, "append")


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT n FROM {} WHERE word = 'a  b'",
        "\n\tsElEcT\tn\r\nFROM {}\nWHERE n = 1;\n",
        "WITH first AS (\n  SELECT min(n) AS n FROM {}\n)\nSELECT * FROM first -- the least",
        "/* a note */ SELECT n FROM {} WHERE word != '{{x}}' ORDER BY n LIMIT 1",
    ],
)
def test_load_accepts_any_query_formatting(spark, words, sql):
    assert_rows_equal(load(spark, sql.format(words)), [(1,)])


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT nothing FROM {}",
        "DROP TABLE {}",
        "WITH w AS (SELECT * FROM {0}) INSERT INTO {0} SELECT * FROM w",
    ],
)
def test_load_rejects_unknown_columns_and_write_statements(spark, words, sql):
    with pytest.raises(AnalysisException):
        load(spark, sql.format(words))
    assert read_table(spark, words).count() == 2


def test_query_supports_sql_functions_that_call_each_other(spark, words):
    functions = [
        SqlFunction("doubled", "x BIGINT", "BIGINT", "2 * x"),
        SqlFunction("raised", "x BIGINT, y BIGINT", "BIGINT", "doubled(x) + y"),
    ]
    sql = f"SELECT raised(n, 10) AS r FROM {words}"
    assert_rows_equal(
        read_query(spark, sql, functions=functions, where="r > 12"), [(14,)]
    )


def test_view_reflects_new_rows_and_pushes_down_filters_and_projections(spark, words):
    create_view(spark, f"{words}_view", f"SELECT *, n * 10 AS tens FROM {words}")
    append_word(spark, words)
    df = read_table(spark, f"{words}_view", where="word = 'more'", columns=["tens"])
    assert_rows_equal(df, [(40,)])
    assert get_scan_details(df, "ReadSchema") == ["struct<word:string,n:bigint>"]
    assert "EqualTo(word,more)" in get_scan_details(df, "PushedFilters")[0]


def test_materialized_view_updates_only_on_refresh_and_survives_base_table_drop(
    spark, words
):
    view = f"{words}_total"
    create_materialized_view(
        spark, view, f"SELECT sum(n) AS n FROM {words} WHERE url IS NULL"
    )
    append_word(spark, words)
    assert_rows_equal(read_table(spark, view), [(3,)])
    refresh_materialized_view(spark, view)
    drop_table(spark, words)
    with pytest.raises(AnalysisException):
        refresh_materialized_view(spark, view)
    assert_rows_equal(read_table(spark, view), [(7,)])


def test_refresh_resolves_names_in_original_database_and_preserves_partitioning(
    spark, words
):
    database, table_name = words.split(".")
    sql = f"SELECT date_add(DATE '2020-01-01', int(n)) AS day FROM {table_name}"
    spark.catalog.setCurrentDatabase(database)
    try:
        create_materialized_view(
            spark, f"{table_name}_days", sql, partitioning=TimePartitioning("day")
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    append_word(spark, words)
    refresh_materialized_view(spark, f"{words}_days")
    assert_rows_equal(
        read_table(spark, f"{words}_days", partition="20200105"), [(date(2020, 1, 5),)]
    )
    assert spark.catalog.currentDatabase() == "default"


def test_refresh_rejects_regular_table(spark, words):
    with pytest.raises(DefinitionError):
        refresh_materialized_view(spark, words)


def test_cached_result_is_reused_until_expiration(spark, words, database):
    def materialize_after(elapsed):
        sql = f"SELECT sum(n) FROM {words}"
        return materialize_query(
            spark, sql, database, lifetime_minutes=5, now=NOON + elapsed
        )

    initial = materialize_after(timedelta(0))
    append_word(spark, words)
    with no_spark_jobs(spark):
        cached = materialize_after(timedelta(minutes=5, microseconds=-1))
    recomputed = materialize_after(timedelta(minutes=5))
    assert [result.reused for result in (initial, cached, recomputed)] == [
        False,
        True,
        False,
    ]
    assert_rows_equal(read_table(spark, cached.table), [(3,)])
    assert_rows_equal(read_table(spark, recomputed.table), [(7,)])
    assert materialize_after(timedelta(minutes=6)).table == recomputed.table

    assert drop_expired_results(spark, database, NOON + timedelta(minutes=6)) == [
        initial.table
    ]
    assert not spark.catalog.tableExists(initial.table)
    assert spark.catalog.tableExists(recomputed.table)


def test_cache_key_includes_query_text_and_function_body(spark, words, database):
    def run_query(sql, function_body):
        functions = [SqlFunction("weighted", "x BIGINT", "BIGINT", function_body)]
        result = materialize_query(
            spark, sql.format(words), database, functions=functions
        )
        return read_table(spark, result.table).first()[0]

    assert run_query("SELECT sum(weighted(n)) AS n FROM {}", "x") == 3
    assert run_query("SELECT max(weighted(n)) AS n FROM {}", "x") == 2
    assert run_query("SELECT max(weighted(n)) AS n FROM {}", "-x") == -1


def test_cache_key_includes_session_time_zone(spark, words, database):
    sql = f"SELECT DISTINCT hour(timestamp_seconds(n)) AS at FROM {words}"
    for time_zone, expected_hour in (("UTC", 0), ("Asia/Tokyo", 9)):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            assert_rows_equal(
                read_table(spark, materialize_query(spark, sql, database).table),
                [(expected_hour,)],
            )


def test_rejects_lifetime_below_one_minute(spark, database):
    with pytest.raises(ValueError, match="one minute"):
        materialize_query(spark, "SELECT 1", database, lifetime_minutes=0)
