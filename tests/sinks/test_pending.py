"""Tests that rewrites touch only affected partitions and interrupted or rejected writes are safe."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import size

from stowage import (
    TimePartitioning,
    compact_partitions,
    count_rows,
    drop_table,
    expire_partitions,
    merge_latest,
    read_table,
    set_expiration,
    sync_latest,
    table_statistics,
    write_direct,
    write_table,
)
from stowage.catalog import get_table
from stowage.errors import RejectedRowError
from stowage.operators.logical_types import annotate_logical_types, get_logical_types
from tests.support import assert_rows_equal, list_data_files, create_df, get_table_path

SCHEMA = "id INT, version INT, day DATE"
DAYS = [date(2020, 1, day) for day in (1, 2, 3)]
ROWS = [(1, 1, DAYS[0]), (2, 1, DAYS[1]), (3, 1, DAYS[2]), (4, 1, None)]


@pytest.fixture
def days(spark, table):
    write_table(
        create_df(spark, SCHEMA, *ROWS), table, partitioning=TimePartitioning("day")
    )
    return table


def get_file_paths_by_id(spark, table_name):
    return dict(
        read_table(spark, table_name, columns=["id", "_metadata.file_path"]).collect()
    )


def fail_on_second_switch(spark, patch):
    original_sql, set_location_calls = spark.sql, []

    def failing_sql(statement, **kwargs):
        if "SET LOCATION" in statement:
            set_location_calls.append(statement)
            if len(set_location_calls) == 2:
                raise OSError("made to fail")
        return original_sql(statement, **kwargs)

    patch.setattr(spark, "sql", failing_sql)


def test_merge_rewrites_only_old_and_new_partitions_of_updated_key(spark, days):
    paths_before = get_file_paths_by_id(spark, days)
    updated_row = (4, 2, date(2020, 1, 9))
    merge_latest(create_df(spark, SCHEMA, updated_row), days, ["id"], ["version"])
    assert_rows_equal(read_table(spark, days), [*ROWS[:3], updated_row])
    assert get_file_paths_by_id(spark, days).items() & paths_before.items() == {
        (n, paths_before[n]) for n in (1, 2, 3)
    }


def test_interrupted_merge_completes_on_retry(spark, days, monkeypatch):
    updated_row = (1, 2, DAYS[2])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        fail_on_second_switch(spark, patch)
        merge_latest(create_df(spark, SCHEMA, updated_row), days, ["id"], ["version"])
    merge_latest(create_df(spark, SCHEMA, updated_row), days, ["id"], ["version"])
    assert_rows_equal(read_table(spark, days), [updated_row, *ROWS[1:]])


def test_compaction_interrupted_during_commit_loses_no_data(spark, days, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        fail_on_second_switch(spark, patch)
        compact_partitions(spark, days)
    assert_rows_equal(read_table(spark.newSession(), days), ROWS)
    write_table(create_df(spark, SCHEMA, *ROWS), days, "append")
    assert_rows_equal(read_table(spark, days), ROWS * 2)


def test_old_files_remain_readable_until_next_compaction(spark, days):
    snapshot_df = read_table(spark.newSession(), days)
    old_files = list_data_files(get_table_path(spark, days))
    snapshot_df.collect()
    compact_partitions(spark, days)
    assert len(snapshot_df.collect()) == len(ROWS)
    compact_partitions(spark, days)
    assert not any(path.exists() for path in old_files)
    assert_rows_equal(read_table(spark, days), ROWS)


def test_compacted_partitions_support_append_and_expiration(spark, days):
    compact_partitions(spark, days)
    assert table_statistics(spark, days).n_rows == 4
    write_direct(create_df(spark, SCHEMA, *ROWS), days)
    assert count_rows(spark, days) == 8
    set_expiration(spark, days, timedelta(days=1))
    assert expire_partitions(spark, days, datetime(2020, 1, 2)) == ["20200101"]
    set_expiration(spark, days, None)
    write_table(create_df(spark, SCHEMA, ROWS[0]), days, "append")
    assert_rows_equal(read_table(spark, days), ROWS + ROWS[1:])
    table_path = get_table_path(spark, days)
    drop_table(spark, days)
    assert not table_path.exists()


def test_rejected_append_leaves_schema_and_constraints_unchanged(spark, table):
    write_table(
        create_df(spark, "id INT, name STRING", (1, "a")),
        table,
        required=["id", "name"],
    )
    table_before = get_table(spark, table)
    files_before = list_data_files(get_table_path(spark, table))
    options = {"allow_field_addition": True, "allow_field_relaxation": True}
    invalid_df = create_df(
        spark, "id INT, name STRING, more INT", (2, None, 1), (None, "b", 2)
    )
    with pytest.raises(RejectedRowError, match="id is null"):
        write_table(
            invalid_df,
            table,
            "append",
            required=["id"],
            properties={"by": "me"},
            **options,
        )
    assert read_table(spark, table).columns == ["id", "name"]
    assert get_table(spark, table).properties == table_before.properties
    assert list_data_files(get_table_path(spark, table)) == files_before


def test_sync_skips_already_synced_and_incomplete_partitions(spark, days):
    target_table = f"{days}_current"
    write_table(create_df(spark, SCHEMA), target_table)
    sync_latest(
        spark, days, target_table, ["id"], ["version"], now=datetime(2020, 1, 2, 12)
    )
    assert_rows_equal(read_table(spark, target_table), ROWS[:1])
    for path in list_data_files(get_table_path(spark, days) / "_partition_id=20200101"):
        path.write_text("damaged on purpose, so that reading it would fail")
    for _ in range(2):
        sync_latest(spark.newSession(), days, target_table, ["id"], ["version"])
        assert_rows_equal(read_table(spark, target_table), ROWS[:3])


def test_nested_logical_types_are_persisted_and_enforced_on_append(spark, table):
    schema = "stops ARRAY<STRUCT<times: ARRAY<BIGINT>, fare: STRUCT<exact: STRING>>>"
    logical_types = {"stops.times": "time", "stops.fare.exact": "wide_decimal"}
    df = create_df(
        spark, schema, ([([0, None], ("1.50",)), None, (None, None)],), (None,)
    )
    write_table(annotate_logical_types(df, logical_types), table)
    assert get_logical_types(read_table(spark, table).schema) == logical_types
    for invalid_stop, field_path in (
        (([-1], None), "stops.times"),
        (([], ("1e3",)), "stops.fare.exact"),
    ):
        with pytest.raises(RejectedRowError, match=field_path):
            write_table(create_df(spark, schema, ([invalid_stop],)), table, "append")
    assert_rows_equal(read_table(spark, table).select(size("stops")), [(2,), (0,)])
