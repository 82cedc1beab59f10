"""Tests for overwriting a table with deduplicated rows, matching ``distinct`` in one shuffle."""

import pytest
from pyspark.sql.functions import (
    col,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from stowage import TimePartitioning, read_table, replace_rows, write_table
from stowage.catalog import get_table
from stowage.errors import RejectedRowError
from stowage.plans.layout import arrange_distinct
from stowage.plans.partitioning import PARTITION_ID
from tests.support import (
    assert_rows_equal,
    list_data_files,
    create_df,
    get_partition_sizes,
    collect_rows,
    settings,
    count_shuffles,
    get_table_path,
    utc,
)

DAILY_PARTITION_OPTIONS = {"partitioning": TimePartitioning("at")}
SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32000"}

SCHEMA = "period BIGINT, at TIMESTAMP, `a.b` STRING, tags ARRAY<STRING>"
ROWS = [
    (1, utc(2020, 6, 1), "a", ["x"]),
    (1, utc(2020, 6, 1), "A", ["x"]),
    (1, utc(2020, 6, 1), "a ", ["x"]),
    (1, utc(2020, 6, 1), "a", []),
    (1, utc(2020, 6, 2), "a", ["x"]),
    (2, None, "", []),
    (2, None, None, []),
    (None, None, None, []),
]


def arrange_distinct_rows(spark, table_name):
    table = get_table(spark, table_name)
    with settings(spark, SMALL_PARTITION_CONF):
        return arrange_distinct(table.stored_rows, table.definition)


@pytest.mark.parametrize(
    "options",
    [
        DAILY_PARTITION_OPTIONS,
        DAILY_PARTITION_OPTIONS | {"cluster_by": ["period"]},
        {"partitioning": TimePartitioning()},
        {},
    ],
    ids=["by day", "clustered", "by load time", "plain"],
)
def test_removes_only_exact_duplicates(spark, table, options):
    write_table(create_df(spark, SCHEMA, *ROWS, *ROWS[3:]), table, **options)
    definition = get_table(spark, table).definition
    for _ in range(2):
        replace_rows(read_table(spark, table).repartition(3), table, distinct=True)
        assert_rows_equal(
            [row[:4] for row in collect_rows(read_table(spark, table))], ROWS
        )
    assert get_table(spark, table).definition == definition


def test_signed_zeros_and_nans_match_spark_distinct_semantics(spark, table):
    values = [0.0, -0.0, float("nan"), -float("nan"), None, 1.0] * 3
    rows = [(utc(2020, 6, 1), value, (value,)) for value in values]
    write_table(
        create_df(spark, "at TIMESTAMP, x DOUBLE, y STRUCT<z: DOUBLE>", *rows),
        table,
        **DAILY_PARTITION_OPTIONS,
    )
    expected_count = read_table(spark, table).distinct().count()
    replace_rows(read_table(spark, table), table, distinct=True)
    assert read_table(spark, table).count() == expected_count == 4


def test_writes_one_file_per_small_partition_and_leaves_table_unchanged_on_rejected_row(
    spark, table
):
    write_table(
        create_df(spark, SCHEMA, *ROWS[:-1] * 2),
        table,
        required=["period"],
        **DAILY_PARTITION_OPTIONS,
    )
    replace_rows(read_table(spark, table), table, distinct=True)
    assert len(list_data_files(get_table_path(spark, table))) == 3
    with pytest.raises(RejectedRowError, match="period"):
        replace_rows(create_df(spark, SCHEMA, *ROWS), table, distinct=True)
    assert_rows_equal(read_table(spark, table), ROWS[:-1])


def test_replacing_with_empty_input_truncates_table(spark, table):
    write_table(create_df(spark, SCHEMA, *ROWS), table, **DAILY_PARTITION_OPTIONS)
    replace_rows(create_df(spark, SCHEMA), table, distinct=True)
    assert read_table(spark, table).isEmpty()


def test_single_shuffle_splits_skewed_partition_without_mixing_days(spark, table):
    day = when(col("id") < 8_000, 0).otherwise(1 + col("id") % 4)
    df = spark.range(10_000).withColumn("at", timestamp_seconds(day * 86_400))
    write_table(df.union(df.where("id % 100 = 0")), table, **DAILY_PARTITION_OPTIONS)
    result_df = arrange_distinct_rows(spark, table)
    partition_sizes = get_partition_sizes(result_df)
    assert count_shuffles(result_df) == 1
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 1_100
    assert result_df.select(
        spark_partition_id(), PARTITION_ID
    ).distinct().count() == len(partition_sizes)


def test_heavily_duplicated_row_is_deduplicated_before_repartitioning(spark, table):
    capped_id = least("id", lit(7_999))
    timestamp = when(capped_id % 10 < 9, timestamp_seconds(capped_id % 10 * 86_400))
    write_table(
        spark.range(10_000).select(capped_id.alias("id"), timestamp.alias("at")),
        table,
        **DAILY_PARTITION_OPTIONS,
    )
    result_df = arrange_distinct_rows(spark, table)
    assert count_shuffles(result_df) == 2
    assert_rows_equal(result_df.select("id"), [(n,) for n in range(8_000)])
