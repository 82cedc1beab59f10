"""Tests for time partitioning and clustering: row placement, pruning and partition-level writes."""

from datetime import date, datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stowage import (
    Staging,
    TimePartitioning,
    append_once,
    compact_partitions,
    count_rows,
    create_table,
    expire_partitions,
    list_partitions,
    overwrite_partitions,
    read_table,
    replace_rows,
    set_expiration,
    set_filter_required,
    table_statistics,
    write_direct,
    write_table,
)
from stowage.errors import (
    DefinitionError,
    PartitionFilterRequiredError,
    RejectedRowError,
)
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    inject_column_failure,
    list_data_files,
    create_df,
    no_spark_jobs,
    settings,
    get_table_path,
    utc,
)

SCHEMA = "day DATE, text STRING"
JULY_1, JULY_2, JULY_3 = (date(2020, 7, day) for day in (1, 2, 3))
ROWS = [(JULY_1, "foo"), (JULY_2, "bar"), (None, "undated")]


# Drop the previous version so that only the table's current data files remain on disk.
DROP_PREVIOUS_OPTIONS = {"keep_previous": False}


@pytest.fixture(params=["plain", "clustered"])
def days(request, spark, table):
    options = (
        DROP_PREVIOUS_OPTIONS
        if request.param == "plain"
        else {"cluster_by": ["text"], **DROP_PREVIOUS_OPTIONS}
    )
    write_table(
        create_df(spark, SCHEMA, *ROWS),
        table,
        partitioning=TimePartitioning("day"),
        **options,
    )
    return table


def get_partition_row_counts(spark, table_name):
    return dict(
        list_partitions(spark, table_name).select("partition_id", "n_rows").collect()
    )


def corrupt_partition(spark, table_name, partition_id):
    """Overwrite a partition's files with invalid bytes so that any read that opens them fails."""
    for path in list_data_files(
        get_table_path(spark, table_name) / f"_partition_id={partition_id}"
    ):
        path.write_bytes(b"x" * path.stat().st_size)


@pytest.mark.parametrize(
    ("unit", "expected"),
    [
        ("HOUR", {"0001010100": 1, "1969123123": 1, "2020010100": 1, "2020010123": 2}),
        ("DAY", {"00010101": 1, "19691231": 1, "20200101": 3}),
        ("MONTH", {"000101": 1, "196912": 1, "202001": 3}),
        ("YEAR", {"0001": 1, "1969": 1, "2020": 3}),
    ],
)
@pytest.mark.parametrize("dtype", ["TIMESTAMP", "TIMESTAMP_NTZ"])
def test_partitions_rows_by_utc_period(spark, table, unit, expected, dtype):
    timestamps = [
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59.999999",
        "2020-01-01 00:00:00",
    ]
    timestamps += ["2020-01-01 23:00:00", "2020-01-01 23:59:59.999999"]
    raw_df = create_df(spark, "at STRING", (None,), *((ts + "Z",) for ts in timestamps))
    df = raw_df.select(col("at").cast(dtype))
    write_table(df, table, partitioning=TimePartitioning("at", unit))
    assert get_partition_row_counts(spark, table) == {**expected, None: 1}


@pytest.mark.parametrize(
    ("field", "unit"),
    [
        ("text", "DAY"),
        ("missing", "DAY"),
        ("r.at", "DAY"),
        ("many", "DAY"),
        ("day", "HOUR"),
    ],
)
def test_partitioning_requires_top_level_temporal_column(spark, table, field, unit):
    df = create_df(spark, f"{SCHEMA}, r STRUCT<at: TIMESTAMP>, many ARRAY<DATE>")
    with no_spark_jobs(spark), pytest.raises(DefinitionError):
        write_table(df, table, partitioning=TimePartitioning(field, unit))


@pytest.mark.parametrize("rules", [{"unit": "WEEK"}, {"expiration": timedelta(0)}])
def test_time_partitioning_rejects_invalid_arguments(rules):
    with pytest.raises(DefinitionError):
        TimePartitioning("day", **rules)


def test_rejects_year_outside_partition_id_range(spark, table):
    out_of_range_df = spark.sql(
        "SELECT make_date(10000, 1, 1) + int(id) AS day FROM range(1)"
    )
    with pytest.raises(RejectedRowError, match="years"):
        write_table(out_of_range_df, table, partitioning=TimePartitioning("day"))


def test_append_inherits_table_layout_and_rejects_changes(spark, days):
    append_df = create_df(spark, SCHEMA, (JULY_2, "more"))
    write_table(append_df, days, "append")
    assert get_partition_row_counts(spark, days) == {
        "20200701": 1,
        "20200702": 2,
        None: 1,
    }
    for layout in (
        {"partitioning": TimePartitioning("day", "MONTH")},
        {"cluster_by": ["day"]},
    ):
        with pytest.raises(DefinitionError):
            write_table(append_df, days, "append", **layout)


def test_read_by_partition_or_period_prunes_other_partitions(spark, days):
    corrupt_partition(spark, days, "20200702")
    assert_rows_equal(read_table(spark, days, partition="20200701"), ROWS[:1])
    assert_rows_equal(read_table(spark, days, period=(None, JULY_2)), ROWS[:1])
    assert_rows_equal(read_table(spark, days, partition="20200703"), [])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, days, period=(JULY_2, None)).collect()


def test_period_filters_rows_within_boundary_partitions(spark, table):
    start = utc(2020, 7, 1, 12)
    end = utc(2020, 7, 3, 12)
    epsilon = timedelta(microseconds=1)
    df = create_df(
        spark,
        "at TIMESTAMP",
        (start - epsilon,),
        (start,),
        (end - epsilon,),
        (end,),
        (None,),
    )
    write_table(df, table, partitioning=TimePartitioning("at"))
    assert_rows_equal(
        read_table(spark, table, period=(start, end)), [(start,), (end - epsilon,)]
    )


def test_partition_read_rejects_unpartitioned_table(spark, table):
    create_table(spark, table, SCHEMA)
    with pytest.raises(DefinitionError):
        read_table(spark, table, partition="20200701")


def test_overwrite_append_and_truncate_single_partition(spark, days):
    other_files = [
        f
        for f in list_data_files(get_table_path(spark, days))
        if "20200701" not in f.parent.name
    ]
    df = create_df(spark, SCHEMA, (JULY_1, "baz"))
    write_table(df, days, "overwrite", partition="20200701")
    write_table(df, days, "append", partition="20200701")
    assert_rows_equal(read_table(spark, days), [(JULY_1, "baz")] * 2 + ROWS[1:])
    write_table(df.where("text = 'none'"), days, "overwrite", partition="20200701")
    assert_rows_equal(read_table(spark, days), ROWS[1:])
    assert list_data_files(get_table_path(spark, days)) == other_files


@pytest.mark.parametrize("stray", [JULY_2, None])
def test_rejects_row_outside_target_partition(spark, days, stray):
    df = create_df(spark, SCHEMA, (JULY_1, "inside"), (stray, "outside"))
    with pytest.raises(RejectedRowError, match="outside the partition"):
        write_table(df, days, "overwrite", partition="20200701")
    assert_rows_equal(read_table(spark, days), ROWS)


@pytest.mark.parametrize(
    "wrong", ["202007", "2020070100", "20200231", "2020-7-1", "", "２０２００７０１"]
)
def test_partition_id_must_match_unit_format(wrong):
    with pytest.raises(DefinitionError):
        TimePartitioning("day").start_of(wrong)


def test_invalid_partition_id_or_unpartitioned_target_fails_before_any_job(spark, days):
    for table_name, partition in (
        (days, "202007"),
        (days, ""),
        (f"{days}_new", "20200701"),
    ):
        with no_spark_jobs(spark), pytest.raises(DefinitionError):
            write_table(
                create_df(spark, SCHEMA), table_name, "overwrite", partition=partition
            )


def test_partition_write_supports_schema_evolution_staging_and_direct_writes(
    spark, days
):
    evolved_df = create_df(spark, f"{SCHEMA}, n INT", (JULY_1, "baz", 1))
    options = {
        "partition": "20200701",
        "allow_field_addition": True,
        "staging": Staging(),
    }
    write_table(evolved_df, days, "overwrite", **options)
    for mode in ("overwrite", "append"):
        assert write_direct(evolved_df, days, mode, partition="20200701") == 1
    other_rows = [(*row, None) for row in ROWS[1:]]
    assert_rows_equal(read_table(spark, days), [(JULY_1, "baz", 1)] * 2 + other_rows)


def test_dynamic_overwrite_replaces_only_partitions_in_input(spark, days):
    df = create_df(spark, SCHEMA, (JULY_2, "new"), (JULY_3, "new"), (None, "new"))
    with pytest.raises(Exception, match="made to fail"):
        overwrite_partitions(inject_column_failure(df, "text", "day IS NULL"), days)
    assert_rows_equal(read_table(spark, days), ROWS)
    for _ in range(2):
        overwrite_partitions(df, days)
        assert_rows_equal(read_table(spark, days), [ROWS[0], *map(tuple, df.collect())])


def test_partition_expires_exactly_at_start_plus_ttl(spark, days):
    set_expiration(spark, days, timedelta(days=30))
    expires_at = utc(2020, 7, 31)
    assert expire_partitions(spark, days, expires_at - timedelta(microseconds=1)) == []
    assert_rows_equal(read_table(spark, days, now=expires_at), ROWS[1:])
    assert count_rows(spark, days, now=expires_at) == 2

    with no_spark_jobs(spark):
        assert expire_partitions(spark, days, expires_at) == ["20200701"]
        assert expire_partitions(spark, days, expires_at) == []
    assert_rows_equal(
        list_partitions(spark, days),
        [("20200702", utc(2020, 8, 1), 1), (None, None, 1)],
    )
    assert len(list_data_files(get_table_path(spark, days))) == 2
    assert expire_partitions(spark, days) == ["20200702"]
    assert_rows_equal(read_table(spark, days), ROWS[2:])


def test_no_partitions_expire_when_ttl_is_unset_or_overflows_date_range(spark, days):
    assert expire_partitions(spark, days) == []
    set_expiration(spark, days, timedelta(days=1_000_000))
    assert expire_partitions(spark, days) == []
    assert_rows_equal(read_table(spark, days), ROWS)


def test_required_partition_filter_allows_only_pruned_reads_and_total_counts(
    spark, days
):
    set_filter_required(spark, days, True)
    with no_spark_jobs(spark):
        for read_fn in (read_table, count_rows):
            with pytest.raises(PartitionFilterRequiredError):
                read_fn(spark, days, where="text = 'foo'")
        with pytest.raises(DefinitionError):
            read_table(spark, days, period=(None, None))
    assert count_rows(spark, days) == 3
    assert count_rows(spark, days, period=(JULY_2, JULY_3)) == 1
    set_filter_required(spark, days, False)
    assert_rows_equal(read_table(spark, days), ROWS)


@pytest.fixture
def loads(spark, table):
    for i, now in enumerate(
        [datetime(2019, 1, 1, 23, 59), datetime(2019, 1, 2, 0, 30)]
    ):
        df = spark.range(i, i + 1)
        write_table(
            df, table, "append", partitioning=TimePartitioning(unit="HOUR"), now=now
        )
    return table


def test_pseudo_columns_expose_ingestion_time_and_prune_partitions(spark, loads):
    corrupt_partition(spark, loads, "2019010123")
    for predicate in (
        "_PARTITIONDATE > '2019-01-01'",
        "_PARTITIONTIME >= '2019-01-02 00:00:00Z'",
    ):
        assert_rows_equal(
            read_table(spark, loads, where=predicate),
            [(1, utc(2019, 1, 2), date(2019, 1, 2))],
        )


def test_replace_rows_from_same_table_preserves_ingestion_time(spark, loads):
    replace_rows(read_table(spark, loads), loads)
    assert get_partition_row_counts(spark, loads) == {"2019010123": 1, "2019010200": 1}


def test_write_can_target_earlier_ingestion_time_partition(spark, loads):
    write_table(spark.range(5), loads, "overwrite", partition="2019010123")
    assert get_partition_row_counts(spark, loads) == {"2019010123": 5, "2019010200": 1}


def test_column_partitioned_table_omits_pseudo_columns(spark, loads):
    dated_df = read_table(spark, loads).withColumn("day", lit(JULY_1))
    write_table(dated_df, f"{loads}_copy", partitioning=TimePartitioning("day"))
    assert read_table(spark, f"{loads}_copy").columns == ["id", "day"]


def read_keys_per_file(spark, table_name):
    paths = list_data_files(get_table_path(spark, table_name))
    return [pq.ParquetFile(path).read(["key"])["key"].to_pylist() for path in paths]


def test_clustered_files_are_sorted_disjoint_and_balanced_despite_skew(spark, table):
    skewed_key = when(col("id") % 2 == 0, 500).otherwise(col("id") * 7 % 1000)
    with settings(spark, NO_COALESCE_CONF):
        df = spark.range(0, 16_000, numPartitions=16).select(skewed_key.alias("key"))
        write_table(df, table, cluster_by=["key"])
    keys_per_file = read_keys_per_file(spark, table)
    assert sum(map(len, keys_per_file)) == 16_000
    assert max(map(len, keys_per_file)) < 3_200
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )


def test_large_partition_is_split_and_small_partition_is_single_file(spark, table):
    day = when(col("id") % 1000 == 0, JULY_2).otherwise(JULY_1)
    df = spark.range(0, 200_000, numPartitions=8).withColumns(
        {"day": day, "id": F.hash("id")}
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}):
        write_table(df, table, partitioning=TimePartitioning("day"))
    table_path = get_table_path(spark, table)
    assert len(list_data_files(table_path / "_partition_id=20200701")) > 2
    assert len(list_data_files(table_path / "_partition_id=20200702")) == 1


@pytest.mark.parametrize("field", ["r", "r.x", "many", "missing"])
def test_clustering_requires_top_level_scalar_columns(spark, table, field):
    with pytest.raises(DefinitionError):
        create_table(
            spark, table, "r STRUCT<x: INT>, many ARRAY<INT>", cluster_by=[field]
        )


def test_appends_are_clustered_and_merged_by_compaction(spark, table):
    layout = {
        "partitioning": TimePartitioning("day"),
        "cluster_by": ["key"],
        **DROP_PREVIOUS_OPTIONS,
    }
    for keys in ([3, 1], [4, 2]):
        rows = ((day, key) for key in keys for day in (JULY_2, JULY_1))
        write_table(
            create_df(spark, "day DATE, key INT", *rows), table, "append", **layout
        )
    compact_partitions(spark, table, (JULY_1, JULY_2))
    assert sorted(read_keys_per_file(spark, table)) == [[1, 2, 3, 4], [1, 3], [2, 4]]
    compact_partitions(spark, table)
    assert read_keys_per_file(spark, table) == [[1, 2, 3, 4]] * 2


@pytest.mark.parametrize(
    "layout",
    [
        {},
        DROP_PREVIOUS_OPTIONS,
        {"partitioning": TimePartitioning(), **DROP_PREVIOUS_OPTIONS},
    ],
)
def test_compaction_merges_files_and_preserves_append_idempotency(spark, table, layout):
    df = create_df(spark, "key INT", (1,))
    now = datetime(2020, 1, 1)
    for batch_id in range(3):
        append_once(df, table, "writer", batch_id, now=now, **layout)
    compact_partitions(spark, table)
    assert not append_once(df, table, "writer", 2)
    assert read_keys_per_file(spark, table) == [[1, 1, 1]]


def test_compaction_preserves_rows_appended_by_another_session(spark, days):
    assert_rows_equal(read_table(spark, days), ROWS)
    write_table(create_df(spark.newSession(), SCHEMA, *ROWS), days, "append")
    compact_partitions(spark, days)
    assert_rows_equal(read_table(spark, days), ROWS * 2)


def test_ingestion_time_partitions_are_clustered(spark, table):
    df = create_df(spark, "key INT", (3,), (1,), (2,))
    for _ in range(2):
        write_table(
            df, table, "append", partitioning=TimePartitioning(), cluster_by=["key"]
        )
    assert read_keys_per_file(spark, table) == [[1, 2, 3]] * 2


def test_all_writes_respect_row_group_size_for_large_rows(spark, table):
    array_expr = "transform(sequence(1, 5000), n -> xxhash64(id, n)) AS numbers"
    df = spark.range(0, 12, numPartitions=1).selectExpr(array_expr)
    write_table(df, table, row_group_bytes=100_000)
    write_table(df, table, "overwrite")
    replace_rows(df, table)
    write_table(df, table, "append")
    row_group_counts = [
        pq.read_metadata(f).num_row_groups
        for f in list_data_files(get_table_path(spark, table))
    ]
    assert len(row_group_counts) == 2
    assert min(row_group_counts) >= 4


def test_timestamps_have_parquet_statistics_for_predicate_pushdown(spark, table):
    write_table(create_df(spark, "at TIMESTAMP", (utc(2020, 1, 1),)), table)
    (path,) = list_data_files(get_table_path(spark, table))
    assert pq.read_metadata(path).row_group(0).column(0).statistics.min == utc(
        2020, 1, 1
    )


def test_partition_changes_invalidate_stored_row_count(spark, days):
    set_expiration(spark, days, timedelta(days=1))
    cases = (
        (
            lambda: overwrite_partitions(
                create_df(spark, SCHEMA, ROWS[1], ROWS[1]), days
            ),
            4,
        ),
        (
            lambda: write_table(
                create_df(spark, SCHEMA), days, "overwrite", partition="20200702"
            ),
            2,
        ),
        (lambda: expire_partitions(spark, days), 1),
    )
    assert table_statistics(spark, days).n_rows == 3
    for apply_change, expected in cases:
        apply_change()
        assert table_statistics(spark, days).n_rows == expected
