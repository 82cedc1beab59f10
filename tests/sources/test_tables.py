"""Tests for table and wildcard reads, including filter pushdown and column pruning."""

import pytest
from pyspark.sql.functions import col, concat, lit

from stowage import (
    Staging,
    TimePartitioning,
    count_rows,
    create_view,
    declare_external,
    load,
    observe_scan,
    read_table,
    read_wildcard,
    table_statistics,
    write_shards,
    write_table,
)
from stowage.errors import RejectedRowError, SchemaMismatchError, TableNotFoundError
from stowage.scratch import kept
from tests.support import (
    assert_rows_equal,
    list_data_files,
    inject_task_failures,
    create_df,
    no_spark_jobs,
    get_partition_sizes,
    get_scan_details,
    count_shuffles,
    get_table_path,
)

NESTED_SCHEMA = "text STRING, nums STRUCT<a: INT, b: INT, pairs: ARRAY<STRUCT<x: STRING, y: STRING>>>"


def test_load_raises_for_missing_table(spark, table):
    for source in (table, "no_such_database.words", f"{table}*"):
        with pytest.raises(TableNotFoundError):
            load(spark, source)


def test_load_accepts_qualified_quoted_and_uppercase_names(spark, table):
    write_table(spark.range(1), f"spark_catalog.{table.upper()}")
    database, name = table.split(".")
    for source in (
        table,
        f" `{database}`.`{name}`\n",
        f"spark_catalog.{table.upper()}",
    ):
        assert_rows_equal(load(spark, source), [(0,)])


LAYOUTS = [{}, {"keep_previous": False}, {"partitioning": TimePartitioning()}]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_read_reflects_writes_from_another_session(spark, table, layout):
    other_session = spark.newSession()
    for mode, expected in (
        ("append", 2),
        ("overwrite", 2),
        ("append", 4),
        ("overwrite", 2),
    ):
        write_table(other_session.range(2), table, mode, **layout)
        assert len(read_table(spark, table).collect()) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("where", [None, "id >= 0"])
def test_read_after_write_does_not_use_stale_cache(spark, table, layout, where):
    write_table(spark.range(1), table, **layout)
    for row_count, mode, expected in ((2, "overwrite", 2), (3, "append", 5)):
        with kept(read_table(spark, table, where=where)) as cached_df:
            cached_df.collect()
            write_table(spark.range(row_count), table, mode)
            assert len(spark.table(table).where(where or "true").collect()) == expected
            assert len(read_table(spark, table, where=where).collect()) == expected


def test_statistics_reflect_writes_from_another_session(spark, table):
    for expected in (2, 4):
        write_table(spark.newSession().range(2), table, "append")
        assert table_statistics(spark, table).n_rows == expected
        spark.table(table).collect()


def test_filters_and_projection_are_pushed_down(spark, table):
    input_df = create_df(
        spark, "a INT, b INT, c INT COMMENT 'kept', d INT", (1, 2, 3, 4), (1, 9, 9, 9)
    )
    write_table(input_df, table)
    result_df = (
        read_table(spark, table, where="a = 1 OR b = 1").where("b < 5").select("c")
    )
    assert_rows_equal(result_df, [(3,)])
    assert get_scan_details(result_df, "ReadSchema") == [
        "struct<a:bigint,b:bigint,c:bigint>"
    ]
    (pushed_filters,) = get_scan_details(result_df, "PushedFilters")
    assert "Or(EqualTo(a,1),EqualTo(b,1))" in pushed_filters
    assert "LessThan(b,5)" in pushed_filters


def test_explicit_schema_resolves_fields_by_name(spark, table, folder):
    rows = [
        ("full", (1, 2, [("x0", "y0"), None, (None, None)])),
        ("empty", (None, None, [])),
        ("nulls", (None, None, None)),
        (None, None),
    ]
    create_df(spark, NESTED_SCHEMA, *rows).write.parquet(folder)
    declare_external(spark, table, folder)
    schema = "nums STRUCT<pairs: ARRAY<STRUCT<y: STRING, x: STRING>>, B: BIGINT>, text STRING"
    expected = [
        (([("y0", "x0"), None, (None, None)], 2), "full"),
        (([], None), "empty"),
        ((None, None), "nulls"),
        (None, None),
    ]
    assert_rows_equal(read_table(spark, table, schema=schema), expected)


def test_explicit_schema_prunes_nested_fields(spark, table):
    write_table(create_df(spark, NESTED_SCHEMA), table)
    df = read_table(spark, table, schema="nums STRUCT<b: BIGINT>")
    assert get_scan_details(df, "ReadSchema") == ["struct<nums:struct<b:bigint>>"]


@pytest.mark.parametrize(
    "schema", ["txet STRING", "nums STRUCT<pairs: ARRAY<STRUCT<z: STRING>>>"]
)
def test_explicit_schema_rejects_unknown_field(spark, table, schema):
    write_table(create_df(spark, NESTED_SCHEMA), table)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, table, schema=schema)


def test_max_parallelism_does_not_shuffle(spark, table):
    write_table(spark.range(0, 800, numPartitions=8), table)
    df = read_table(spark, table, max_parallelism=2)
    assert (get_partition_sizes(df), count_shuffles(df)) == ([400, 400], 0)


def test_even_slices_balances_partitions_after_selective_filter(spark, table):
    write_table(spark.range(0, 80_000, numPartitions=8), table)
    df = read_table(
        spark, table, where="id < 15000", max_parallelism=5, even_slices=True
    )
    sizes = get_partition_sizes(df)
    assert (len(sizes), sum(sizes)) == (5, 15_000)
    assert max(sizes) <= 3_010


def test_wildcard_read_unions_matching_tables_with_suffix_column(spark, table):
    write_table(create_df(spark, "id INT", (1,)), f"{table}_2011")
    write_table(create_df(spark, "likes INT, id INT", (7, 2)), f"{table}_2012")
    write_table(create_df(spark, "id INT", (3,)), f"{table}_undated")
    write_table(create_df(spark, "id INT", (4,)), f"{table}x2012")
    columns = ["id", "likes", "_TABLE_SUFFIX"]
    expected = [(1, None, "2011"), (2, 7, "2012"), (3, None, "undated")]
    assert_rows_equal(load(spark, f"{table}_*", columns=columns), expected)

    suffix_range_df = read_wildcard(
        spark, f"{table}_", suffixes=("2011", "2012"), columns=columns
    )
    assert_rows_equal(suffix_range_df, expected[:2])
    assert len(get_scan_details(suffix_range_df, "ReadSchema")) == 2
    filtered_df = read_wildcard(spark, f"{table}_", where="_TABLE_SUFFIX = 'undated'")
    assert len(get_scan_details(filtered_df, "ReadSchema")) == 1
    assert read_wildcard(spark, f"{table}_", suffixes=("1990", "1999")).isEmpty()


def test_wildcard_read_uses_common_schema_when_no_tables_match(spark, table):
    df = read_wildcard(spark, table, common_schema="id BIGINT")
    assert (df.columns, df.count()) == (["id", "_TABLE_SUFFIX"], 0)


def test_write_shards_round_trips_through_wildcard_read(spark, table, folder):
    suffix = concat(lit("0"), col("id") % 2)
    assert write_shards(spark.range(3), table, suffix, folder) == [
        f"{table}00",
        f"{table}01",
    ]
    assert_rows_equal(read_wildcard(spark, table), [(0, "00"), (1, "01"), (2, "00")])


@pytest.mark.parametrize("suffix", [None, "", "a/b", "A"])
def test_write_shards_rejects_invalid_suffix(spark, table, folder, suffix):
    with pytest.raises(RejectedRowError):
        write_shards(create_df(spark, "s STRING", (suffix,)), table, col("s"), folder)


def test_statistics_are_cached_until_table_changes(spark, table):
    write_table(spark.range(5), table)
    stats = table_statistics(spark, table)
    assert stats.n_rows == 5
    files = list_data_files(get_table_path(spark, table))
    assert stats.size_bytes >= sum(path.stat().st_size for path in files)
    with no_spark_jobs(spark):
        assert table_statistics(spark, table) == stats
        assert count_rows(spark, table) == 5
    for mode, expected in (("append", 7), ("overwrite", 2)):
        write_table(spark.range(2), table, mode)
        assert count_rows(spark, table) == expected
        assert table_statistics(spark, table).n_rows == expected


def test_views_and_external_tables_have_a_count_but_no_statistics(spark, table, folder):
    spark.range(4).write.parquet(folder)
    declare_external(spark, table, folder)
    create_view(spark, f"{table}_view", f"SELECT * FROM {table}")
    for name, kind in ((table, "external"), (f"{table}_view", "view")):
        stats = table_statistics(spark, name)
        assert (stats.kind, stats.n_rows, stats.size_bytes) == (kind, None, None)
        assert (count_rows(spark, name), count_rows(spark, name, where="id > 2")) == (
            4,
            1,
        )


@pytest.mark.parametrize(
    "options", [{}, {"cluster_by": ["text"], "staging": Staging()}]
)
def test_observe_scan_counts_bytes_without_double_counting_retries(
    spark, table, options
):
    input_df = create_df(
        spark, "text STRING, absent STRING", ("é😀", None), ("", None), (None, None)
    )
    observed_df, observation = observe_scan(
        inject_task_failures(input_df), ["text", "absent"]
    )
    write_table(observed_df, table, **options)
    assert observation.get == {"rows_read": 3, "text_bytes": 6, "absent_bytes": 0}
