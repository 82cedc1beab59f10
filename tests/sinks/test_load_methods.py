"""Tests for staged writes, direct writes, idempotent appends and upserts."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from stowage import (
    Staging,
    TimePartitioning,
    append_once,
    compact_partitions,
    merge_latest,
    read_table,
    write_direct,
    write_table,
)
from stowage.catalog import Table, get_table
from stowage.errors import (
    RowCountMismatchError,
    SchemaMismatchError,
    OutOfOrderLoadError,
    StagingError,
)
from stowage.sinks.pending import PendingWrite
from tests.support import (
    assert_rows_equal,
    inject_column_failure,
    list_data_files,
    inject_task_failures,
    create_df,
    no_spark_jobs,
    collect_rows,
    get_table_path,
    utc,
)

DAYS = [date(2020, 1, day) for day in (1, 2, 3)]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_staging_preserves_values_and_types(spark, table, tmp_path, file_format):
    schema = """
        text STRING COMMENT 'kept', raw BINARY, amount DECIMAL(38, 9), local TIMESTAMP_NTZ,
        at TIMESTAMP, r ARRAY<STRUCT<day: DATE COMMENT 'also kept', n: INT>>
    """
    just_before_epoch = (1969, 12, 31, 23, 59, 59, 999_999)
    df = create_df(
        spark,
        schema,
        (
            " ",
            b"\xff",
            Decimal("1e-9"),
            datetime(*just_before_epoch),
            utc(*just_before_epoch),
            [],
        ),
        (
            "",
            b"",
            Decimal(0),
            datetime(1, 1, 2),
            utc(1582, 10, 10),
            [(date(1582, 10, 10), 1)],
        ),
        (None, None, None, None, None, [(None, None)]),
    )
    write_table(df, f"{table}_unstaged")
    write_table(df, table, staging=Staging(str(tmp_path), file_format))
    staged_df = read_table(spark, table)
    unstaged_df = read_table(spark, f"{table}_unstaged")
    assert staged_df.schema == unstaged_df.schema
    assert_rows_equal(staged_df, collect_rows(unstaged_df))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_staging_preserves_vectors(spark, table, file_format):
    vector = Vectors.sparse(5, [1], [2.0])
    df = spark.createDataFrame([(vector,)], ["v"])
    write_table(df, table, staging=Staging(format=file_format))
    assert repr(read_table(spark, table).first().v) == repr(vector)


def test_failed_load_cleans_up_only_its_staging_files(spark, table, tmp_path):
    (tmp_path / "unrelated.txt").touch()
    null_id_df = create_df(spark, "id INT", (None,))
    for df in (inject_column_failure(spark.range(3), "id"), null_id_df):
        with pytest.raises(Exception, match="made to fail|is null"):
            write_table(
                df.coalesce(1), table, staging=Staging(str(tmp_path)), required=["id"]
            )
    assert [path.name for path in tmp_path.iterdir()] == ["unrelated.txt"]


def test_retained_staging_directory_is_not_reused_or_referenced_by_table(
    spark, table, folder
):
    staging = Staging(folder, keep=True)
    write_table(spark.range(2), table, staging=staging)
    assert_rows_equal(spark.read.parquet(folder), [(0,), (1,)])
    with no_spark_jobs(spark), pytest.raises(StagingError, match="exists"):
        write_table(spark.range(2), table, "append", staging=staging)
    assert not any(
        path.startswith(folder) for path in read_table(spark, table).inputFiles()
    )


@pytest.mark.parametrize("options", [{"format": "csv"}, {"keep": True}])
def test_staging_rejects_invalid_options(options):
    with pytest.raises(StagingError):
        Staging(**options)


def test_avro_staging_succeeds_or_reports_missing_package(spark, table):
    try:
        write_table(spark.range(1), table, staging=Staging(format="avro"))
    except StagingError as exc:
        assert "spark-avro" in str(exc)
        assert not spark.catalog.tableExists(table)
    else:
        assert_rows_equal(read_table(spark, table), [(0,)])


@pytest.mark.parametrize(
    "layout", [{}, {"cluster_by": ["day"]}, {"partitioning": TimePartitioning("day")}]
)
def test_direct_write_returns_exact_row_count_despite_task_retries(
    spark, table, layout
):
    df = create_df(spark, "day DATE, n INT", *((day, 1) for day in DAYS))
    assert write_direct(df, table, **layout) == 3
    assert write_direct(inject_task_failures(df), table) == 3
    assert write_direct(df.where("n = 0"), table) == 0
    assert write_direct(df, table, "ignore") == 0
    assert read_table(spark, table).count() == 6
    assert write_direct(df, table, "overwrite") == 3


@pytest.mark.parametrize(
    "schema",
    ["a INT", "b STRING, a INT", "a STRING, b STRING", "a INT, b STRING, c INT"],
)
def test_direct_write_rejects_schema_mismatch_without_running_jobs(
    spark, table, schema
):
    write_direct(create_df(spark, "a INT, b STRING"), table)
    with no_spark_jobs(spark), pytest.raises(SchemaMismatchError):
        write_direct(create_df(spark, schema), table)


def test_direct_write_detects_missing_rows(spark, table, monkeypatch):
    write_direct(spark.range(3), table)
    table_path = get_table_path(spark, table)
    original_count = PendingWrite.count
    files_before = list_data_files(table_path)

    def delete_file_then_count(pending_write):
        max(set(list_data_files(table_path)) - set(files_before)).unlink()
        return original_count(pending_write)

    monkeypatch.setattr(PendingWrite, "count", delete_file_then_count)
    with pytest.raises(RowCountMismatchError, match="3 rows were sent, but 2"):
        write_direct(spark.range(3, numPartitions=3), table)
    assert list_data_files(table_path) == files_before


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_direct_write_leaves_table_unchanged_on_row_count_mismatch(spark, table, mode):
    write_direct(spark.range(1), table, rows_sent=1)
    with pytest.raises(RowCountMismatchError, match="4 rows were sent"):
        write_direct(spark.range(3), table, mode, rows_sent=4)
    assert_rows_equal(read_table(spark.newSession(), table), [(0,)])


def test_direct_append_does_not_read_existing_files(spark, table):
    write_direct(spark.range(3), table)
    for path in list_data_files(get_table_path(spark, table)):
        path.write_text("damaged on purpose, so that reading it would fail")
    assert write_direct(spark.range(2), table) == 2


LOAD_ROWS = [
    (DAYS[0], "twice"),
    (DAYS[0], "twice"),
    (DAYS[1], "twice"),
    (DAYS[1], "twice"),
    (None, ""),
]


@pytest.fixture
def load(spark):
    return create_df(spark, "day DATE, text STRING", *LOAD_ROWS)


def simulate_interrupted_load(df, table, monkeypatch):
    """Write the data for load 1, then fail before the load is marked as finished."""
    original_set_properties = Table.set_properties

    def failing_set_properties(self, properties):
        if any(key.endswith("finished") for key in properties):
            raise OSError("made to fail")
        original_set_properties(self, properties)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Table, "set_properties", failing_set_properties)
        append_once(df, table, "writer", 1)


def test_append_once_skips_duplicate_load_without_running_jobs(spark, table, load):
    assert append_once(load, table, "writer", 0)
    with no_spark_jobs(spark):
        assert not append_once(load, table, "writer", 0)
    assert append_once(load, table, "writer", 1)
    assert append_once(load, table, "another", 0)
    assert_rows_equal(read_table(spark, table), LOAD_ROWS * 3)


def test_append_once_rejects_out_of_order_load(spark, table, load):
    with pytest.raises(OutOfOrderLoadError, match="load 0"):
        append_once(load, table, "writer", 1)
    append_once(load, table, "writer", 5, first=5)
    with pytest.raises(OutOfOrderLoadError, match="load 6"):
        append_once(load, table, "writer", 7, first=5)
    assert_rows_equal(read_table(spark, table), LOAD_ROWS)


def test_retry_writes_previously_failed_load(spark, table, load):
    write_table(load, table)
    with pytest.raises(Exception, match="made to fail"):
        append_once(inject_column_failure(load, "text"), table, "writer", 0)
    assert append_once(load, table, "writer", 0)
    assert_rows_equal(read_table(spark, table), LOAD_ROWS * 2)


def test_retry_skips_load_that_was_written_but_not_marked_finished(
    spark, table, load, monkeypatch
):
    append_once(load, table, "writer", 0)
    simulate_interrupted_load(load, table, monkeypatch)
    assert not append_once(load, table, "writer", 1)
    assert_rows_equal(read_table(spark, table), LOAD_ROWS * 2)


def test_retry_completes_partially_committed_load(spark, table, load, monkeypatch):
    append_once(load, table, "writer", 0, partitioning=TimePartitioning("day"))
    files_before = list_data_files(get_table_path(spark, table))
    simulate_interrupted_load(load, table, monkeypatch)
    min(set(list_data_files(get_table_path(spark, table))) - set(files_before)).unlink()
    assert append_once(load, table, "writer", 1)
    assert_rows_equal(read_table(spark, table), LOAD_ROWS * 2)


def test_load_recovery_does_not_undo_compaction(spark, table, load, monkeypatch):
    append_once(load, table, "writer", 0, partitioning=TimePartitioning("day"))
    compact_partitions(spark, table)
    write_table(load, table, "append")
    simulate_interrupted_load(load, table, monkeypatch)
    assert not append_once(load, table, "writer", 1)
    assert_rows_equal(read_table(spark, table), LOAD_ROWS * 3)


VERSIONED_SCHEMA = "id INT, version INT, day DATE, tags ARRAY<STRING>"


@pytest.mark.parametrize(
    "layout", [{}, {"partitioning": TimePartitioning("day", require_filter=True)}]
)
def test_merge_upserts_latest_records_and_is_idempotent(spark, table, layout):
    existing = [(1, 5), (2, 5), (3, None), (4, 1), (None, 1)]
    write_table(
        create_df(
            spark, VERSIONED_SCHEMA, *((*pair, DAYS[0], []) for pair in existing)
        ),
        table,
        **layout,
    )
    incoming = [(1, 4), (1, 5), (2, 6), (2, 7), (2, 7), (3, 0), (None, 2), (9, None)]
    source_df = create_df(
        spark, VERSIONED_SCHEMA, *((*pair, DAYS[1], ["new", None]) for pair in incoming)
    )

    changes_df = merge_latest(source_df, table, ["id"], ["version"])
    assert_rows_equal(
        changes_df, [(2, "updated"), (3, "updated"), (None, "updated"), (9, "inserted")]
    )
    unchanged_rows = [(*pair, DAYS[0], []) for pair in [(1, 5), (4, 1)]]
    upserted_rows = [
        (*pair, DAYS[1], ["new"]) for pair in [(2, 7), (3, 0), (None, 2), (9, None)]
    ]
    period = (DAYS[0], None) if layout else None
    assert_rows_equal(
        read_table(spark, table, period=period), unchanged_rows + upserted_rows
    )

    files_before = list_data_files(get_table_path(spark, table))
    assert merge_latest(source_df, table, ["id"], ["version"]).isEmpty()
    assert list_data_files(get_table_path(spark, table)) == files_before


def test_failed_merge_preserves_existing_rows_and_constraints(spark, table):
    existing_row = (1, 1, DAYS[0], [])
    write_table(
        create_df(spark, VERSIONED_SCHEMA, existing_row), table, required=["day"]
    )
    with pytest.raises(Exception, match="day is null"):
        merge_latest(
            create_df(spark, VERSIONED_SCHEMA, (1, 2, None, [])),
            table,
            ["id"],
            ["version"],
        )
    assert_rows_equal(read_table(spark, table), [existing_row])
    assert get_table(spark, table).definition.required == ("day",)


def test_merge_replaces_all_existing_rows_for_key_with_newer_version(spark, table):
    write_table(create_df(spark, "id INT, version INT", (1, 1), (1, 2)), table)
    merge_latest(
        create_df(spark, "id INT, version INT", (1, 3)), table, ["id"], ["version"]
    )
    assert_rows_equal(read_table(spark, table), [(1, 3)])


def test_merge_handles_skewed_key(spark, table):
    write_table(spark.range(3).withColumn("version", lit(0)), table)
    skewed_df = spark.range(100_000).select(
        lit(1).alias("id"), col("id").alias("version")
    )
    merge_latest(skewed_df, table, ["id"], ["version"])
    assert_rows_equal(read_table(spark, table), [(0, 0), (1, 99_999), (2, 0)])
