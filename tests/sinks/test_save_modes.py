"""Tests for each save mode against missing and existing tables, including failed writes."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import length, lit

from stowage import (
    TimePartitioning,
    create_table,
    create_view,
    declare_external,
    drop_table,
    read_table,
    replace_rows,
    write_table,
)
from stowage.catalog import get_table
from stowage.errors import (
    DefinitionError,
    ReadOnlyTableError,
    RejectedRowError,
    SchemaMismatchError,
    TableExistsError,
    TableNotFoundError,
)
from stowage.parallel import run_in_parallel
from stowage.sinks import versions
from tests.support import (
    assert_rows_equal,
    inject_column_failure,
    list_data_files,
    inject_task_failures,
    create_df,
    no_spark_jobs,
    settings,
    get_table_path,
)

SCHEMA = "name STRING, day DATE"
FIRST_BATCH = [("Abc", date(2020, 1, 1)), ("Def", None)]
SECOND_BATCH = [
    ("Xyz", date(2020, 1, 1)),
    ("Pqr", date(2020, 1, 2)),
    ("Pqr", date(2020, 1, 2)),
]

LAYOUTS = {
    "plain": {},
    "partitioned": {"partitioning": TimePartitioning("day")},
    "clustered": {"partitioning": TimePartitioning("day"), "cluster_by": ["name"]},
}


@pytest.fixture(params=LAYOUTS)
def loaded(request, spark, table):
    write_table(create_df(spark, SCHEMA, *FIRST_BATCH), table, **LAYOUTS[request.param])
    return table


@pytest.fixture
def second(spark):
    return create_df(spark, SCHEMA, *SECOND_BATCH)


def list_catalog_entries(spark, qualified_name):
    """Return the number of catalog entries for the table, including its hidden versions."""
    database, table = qualified_name.split(".")
    return spark.sql(f"SHOW TABLES IN {database} LIKE '*{table}*'").count()


@pytest.mark.parametrize("mode", ["append", "overwrite", "errorifexists", "ignore"])
def test_all_modes_create_missing_table(spark, table, second, mode):
    assert write_table(second, table, mode)
    assert_rows_equal(read_table(spark, table), SECOND_BATCH)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_creates_empty_table(spark, table, layout):
    create_table(spark, table, SCHEMA, **LAYOUTS[layout])
    assert read_table(spark, table).columns == ["name", "day"]
    assert read_table(spark, table).isEmpty()


def test_append_preserves_existing_rows_and_files(spark, loaded, second):
    files_before = list_data_files(get_table_path(spark, loaded))
    write_table(second, loaded, "append")
    assert_rows_equal(read_table(spark, loaded), FIRST_BATCH + SECOND_BATCH)
    assert set(files_before) < set(list_data_files(get_table_path(spark, loaded)))


def test_overwrite_replaces_rows_and_schema_but_preserves_layout(spark, loaded, second):
    definition = get_table(spark, loaded).definition
    entry_count = list_catalog_entries(spark, loaded)
    write_table(second.withColumn("size", length("name")), loaded, "overwrite")
    assert_rows_equal(read_table(spark, loaded), [(*row, 3) for row in SECOND_BATCH])
    assert_rows_equal(spark.sql(f"SELECT size FROM {loaded}"), [(3,)] * 3)
    assert get_table(spark, loaded).definition == definition
    assert list_catalog_entries(spark, loaded) == entry_count + 1


def test_overwrite_can_read_from_target_table(spark, loaded):
    write_table(read_table(spark, loaded).where("name = 'Def'"), loaded, "overwrite")
    assert_rows_equal(read_table(spark, loaded), FIRST_BATCH[1:])


def test_overwrite_with_empty_input_truncates_table(spark, loaded, second):
    write_table(second.limit(0), loaded, "overwrite")
    assert read_table(spark, loaded).isEmpty()


def test_errorifexists_and_ignore_run_no_jobs_on_existing_table(spark, loaded, second):
    with no_spark_jobs(spark):
        with pytest.raises(TableExistsError, match=loaded):
            write_table(second, loaded)
        assert not write_table(second, loaded, "ignore")
    assert_rows_equal(read_table(spark, loaded), FIRST_BATCH)


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_missing_table_fails_before_any_job_when_create_is_disabled(
    spark, table, second, mode
):
    with no_spark_jobs(spark), pytest.raises(TableNotFoundError):
        write_table(second, table, mode, create=False)
    assert list_catalog_entries(spark, table) == 0


def test_rejects_unknown_modes_and_options(table, second):
    with pytest.raises(ValueError, match="upsert"):
        write_table(second, table, "upsert")
    with pytest.raises(TypeError, match="clustered"):
        write_table(second, table, clustered=["name"])


@pytest.mark.parametrize("mode", ["append", "overwrite", "replace"])
def test_failed_write_leaves_rows_files_and_catalog_unchanged(
    spark, loaded, second, mode
):
    files_before = list_data_files(get_table_path(spark, loaded))
    entry_count = list_catalog_entries(spark, loaded)
    failing_df = second.unionByName(
        inject_column_failure(second, "name", "name = 'Pqr'")
    )
    with pytest.raises(Exception, match="made to fail"):
        (
            replace_rows(failing_df, loaded)
            if mode == "replace"
            else write_table(failing_df, loaded, mode)
        )
    spark.catalog.refreshTable(get_table(spark, loaded).storage)
    assert_rows_equal(read_table(spark, loaded), FIRST_BATCH)
    assert list_catalog_entries(spark, loaded) == entry_count
    assert list_data_files(get_table_path(spark, loaded)) == files_before


def test_failed_append_exposes_no_rows_with_v2_output_committer(spark, table):
    create_table(spark, table, "id BIGINT")
    failing_df = inject_column_failure(
        spark.range(0, 100, numPartitions=100), "id", "id = 99"
    )
    with settings(spark, {"mapreduce.fileoutputcommitter.algorithm.version": "2"}):
        with pytest.raises(Exception, match="made to fail"):
            write_table(failing_df, table, "append")
    spark.catalog.refreshTable(get_table(spark, table).storage)
    assert read_table(spark, table).isEmpty()


def test_concurrent_appends_write_all_rows(spark, table):
    def append_batch(start):
        write_table(spark.range(start, start + 20, numPartitions=10), table, "append")

    run_in_parallel(spark, append_batch, range(0, 120, 20))
    assert_rows_equal(read_table(spark, table), [(i,) for i in range(120)])


def test_failed_initial_write_can_be_retried(spark, table, second):
    with pytest.raises(Exception, match="made to fail"):
        write_table(inject_column_failure(second, "name"), table)
    assert list_catalog_entries(spark, table) == 0
    write_table(second, table)
    assert_rows_equal(read_table(spark, table), SECOND_BATCH)


def test_retried_tasks_write_rows_exactly_once(spark, loaded, second):
    write_table(inject_task_failures(second), loaded, "append")
    assert_rows_equal(read_table(spark, loaded), FIRST_BATCH + SECOND_BATCH)


def test_append_does_not_commit_orphan_files_from_killed_application(
    spark, table, second
):
    write_table(second, table)
    table_path = get_table_path(spark, table)
    orphan_task_dir = (
        table_path / "_temporary" / "0" / "task_202001010000_0001_m_000000"
    )
    orphan_task_dir.mkdir(parents=True)
    (orphan_task_dir / "part-left-behind.parquet").write_bytes(
        list_data_files(table_path)[0].read_bytes()
    )
    write_table(second, table, "append")
    assert_rows_equal(read_table(spark, table), SECOND_BATCH * 2)


def test_failed_view_swap_preserves_previous_version(spark, table, second, monkeypatch):
    write_table(create_df(spark, SCHEMA, *FIRST_BATCH), table, **LAYOUTS["partitioned"])

    def failing_point_view(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(versions, "point_view", failing_point_view)
    with pytest.raises(OSError, match="made to fail"):
        write_table(second, table, "overwrite")
    assert_rows_equal(read_table(spark, table), FIRST_BATCH)
    assert list_catalog_entries(spark, table) == 2


def test_replace_rows_preserves_schema(spark, loaded, second):
    replace_rows(second.select("day"), loaded)
    assert_rows_equal(
        read_table(spark, loaded), [(None, day) for _, day in SECOND_BATCH]
    )
    with pytest.raises(SchemaMismatchError):
        replace_rows(second.withColumn("more", lit(1)), loaded)


def test_descriptions_and_properties_persist_across_rewrites(spark, table, second):
    # Spark redacts properties like "feed" (its value contains "url") whenever it displays them.
    properties = {"comment": "who's who", "feed": "original_url", "team": "${nobody}"}
    commented_df = second.withMetadata("name", {"comment": "as given"})
    write_table(commented_df, table, properties=properties, compression="gzip")
    replace_rows(second, table)
    assert read_table(spark, table).schema["name"].metadata["description"] == "as given"
    assert get_table(spark, table).properties.items() >= properties.items()
    assert all(
        ".gz." in path.name for path in list_data_files(get_table_path(spark, table))
    )
    write_table(second, table, "overwrite")
    write_table(second, table, "append")
    assert get_table(spark, table).properties.items() >= properties.items()
    assert all(
        ".gz." in path.name for path in list_data_files(get_table_path(spark, table))
    )


def test_replace_rows_is_atomic_for_readers(spark, table, second, monkeypatch):
    write_table(create_df(spark, SCHEMA, *FIRST_BATCH), table)
    reader_session = spark.newSession()
    original_sql = spark.sql
    row_counts = []

    def run_sql_and_record_count(*args, **kwargs):
        result = original_sql(*args, **kwargs)
        row_counts.append(reader_session.table(table).count())
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    replace_rows(second, table)
    assert row_counts == sorted(row_counts)
    assert set(row_counts) == {len(FIRST_BATCH), len(SECOND_BATCH)}


def test_keep_previous_retains_one_version_for_in_flight_reads(spark, table):
    write_table(spark.range(1), table)
    for size in (2, 3):
        snapshot_df = read_table(spark, table)
        replace_rows(spark.range(size), table)
        assert (len(snapshot_df.collect()), read_table(spark, table).count()) == (
            size - 1,
            size,
        )
        assert list_catalog_entries(spark, table) == 3
    write_table(spark.range(1), table, "overwrite", keep_previous=False)
    assert list_catalog_entries(spark, table) == 2
    write_table(spark.range(1), table, "overwrite", keep_previous=True)
    drop_table(spark, table)
    assert list_catalog_entries(spark, table) == 0


def test_views_and_external_tables_are_read_only(spark, table, folder, second):
    second.write.parquet(folder)
    declare_external(spark, table, folder)
    create_view(spark, f"{table}_view", f"SELECT * FROM {table}")
    for name in (table, f"{table}_view"):
        for mode in ("append", "overwrite"):
            with pytest.raises(ReadOnlyTableError):
                write_table(second, name, mode)
        with pytest.raises(ReadOnlyTableError):
            drop_table(spark, name)


def test_rejects_write_to_table_outside_session_catalog(spark, table, second):
    with pytest.raises(ReadOnlyTableError, match="another catalog"):
        write_table(second, f"elsewhere.{table}")
    assert list_catalog_entries(spark, table) == 0


def test_append_to_native_spark_table_matches_columns_by_name(spark, table, second):
    spark.sql(
        f"CREATE TABLE {table} (day DATE, name STRING) USING parquet PARTITIONED BY (name)"
    )
    write_table(second, table, "append")
    assert_rows_equal(read_table(spark, table, columns=["name", "day"]), SECOND_BATCH)


def test_native_spark_table_can_be_overwritten(spark, table, second):
    spark.range(1).write.saveAsTable(table)
    write_table(second, table, "overwrite")
    assert_rows_equal(spark.table(table), SECOND_BATCH)
    assert get_table(spark, table).is_atomic


@pytest.mark.parametrize(
    "name", ["_load_id", "_partition_id", "_PartitionDate", "_PARTITIONTIME"]
)
@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_rejects_reserved_column_names(spark, table, second, name, mode):
    write_table(second, table)
    with pytest.raises(DefinitionError, match="reserved"):
        write_table(second.withColumn(name, lit("mine")), table, mode)


def test_append_rejects_conflicting_options_and_enforces_required_columns(
    spark, table, second
):
    write_table(second, table, partitioning=TimePartitioning("day"))
    for options in (
        {"partitioning": TimePartitioning("day", expiration=timedelta(days=1))},
        {"partitioning": TimePartitioning("day", require_filter=True)},
        {"compression": "gzip"},
        {"row_group_bytes": 1024},
        {"keep_previous": False},
    ):
        with pytest.raises(DefinitionError, match="it takes"):
            write_table(second, table, "append", **options)
    with pytest.raises(RejectedRowError, match="day is null"):
        write_table(
            create_df(spark, SCHEMA, *FIRST_BATCH), table, "append", required=["day"]
        )


def test_drop_table_removes_data_and_all_catalog_entries(spark, loaded):
    table_path = get_table_path(spark, loaded)
    drop_table(spark, loaded)
    assert list_catalog_entries(spark, loaded) == 0
    assert not table_path.exists()


def test_write_preserves_session_conf_and_input_cache(spark, table):
    cached_df = spark.range(3).persist()
    conf_before = spark.conf.getAll
    write_table(cached_df, table)
    write_table(cached_df, table, "append")
    assert spark.conf.getAll == conf_before
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
