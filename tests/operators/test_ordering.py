"""Tests that sorting, row numbering and nesting stay correct and distributed under key skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    desc_nulls_last,
    least,
    lit,
)

from stowage.operators.nesting import nest, nest_in_parts
from stowage.operators.ordering import number_rows, sort_rows, top_k, top_k_per_group
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    inject_task_failures,
    lose_shuffle_output,
    get_partition_sizes,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(7)
    keys = rng.choices([None, 1, 2, 3, 4], weights=[20, 60, 1, 1, 18], k=2000)
    return [(key, rng.choice([None, *range(40)])) for key in keys] + [(5, None)]


@pytest.fixture
def rows(spark, pairs):
    return spark.createDataFrame(pairs, "key INT, value INT")


def nulls_first(value):
    return -1 if value is None else value


def test_sort_rows_and_top_k_return_rows_in_global_order(rows, pairs):
    expected = sorted(
        pairs, key=lambda pair: (nulls_first(pair[0]), -nulls_first(pair[1]))
    )
    sort_keys = [asc_nulls_first("key"), desc_nulls_last("value")]
    assert collect_rows(sort_rows(rows, sort_keys)) == expected
    assert collect_rows(top_k(rows, sort_keys, 7)) == expected[:7]


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 64_000, numPartitions=64).select(
        least("id", lit(9)).alias("key")
    )
    assert max(get_partition_sizes(sort_rows(skewed_df, ["key"]))) < 12_000


def test_sort_partitioning_is_deterministic_when_lost_shuffle_output_is_recomputed(
    spark,
):
    skewed_df = spark.range(0, 800, numPartitions=16).withColumn("key", lit(1))
    partitions_rdd = sort_rows(skewed_df, ["key"]).rdd.glom()
    initial_partitions = [sorted(partition) for partition in partitions_rdd.collect()]
    lose_shuffle_output(spark)
    assert [
        sorted(partition) for partition in partitions_rdd.collect()
    ] == initial_partitions
    assert sum(map(bool, initial_partitions)) > 4


@pytest.mark.parametrize("lose_tasks", [False, True])
def test_row_numbers_are_consecutive_and_avoid_single_partition(
    rows, pairs, lose_tasks
):
    numbered_df = number_rows(
        inject_task_failures(rows) if lose_tasks else rows, ["key", "value"]
    )
    sorted_pairs = sorted(pairs, key=lambda pair: tuple(map(nulls_first, pair)))
    assert_rows_equal(
        numbered_df,
        [(*pair, row_num) for row_num, pair in enumerate(sorted_pairs, start=1)],
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_number_rows_handles_empty_input(rows):
    assert_rows_equal(number_rows(rows.where("key = 0"), ["key"]), [])


def test_number_rows_rejects_existing_column_name(rows):
    with pytest.raises(ValueError, match="already"):
        number_rows(rows, ["key"], "value")


def test_top_k_per_group_applies_partial_limit_and_rejects_oversized_k(rows):
    top_df = top_k_per_group(
        rows.where("key IN (1, 5)").distinct(), ["key"], [desc("value")], 2
    )
    assert_rows_equal(top_df, [(1, 39, 1), (1, 38, 2), (5, None, 1)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    with pytest.raises(ValueError, match="at most"):
        top_k_per_group(rows, ["key"], ["value"], 1_000_000)


@pytest.mark.parametrize("max_length", [1, 50, 10_000])
def test_nest_in_parts_splits_sorted_values_into_max_length_chunks(
    rows, pairs, max_length
):
    values_by_key = defaultdict(list)
    for key, value in pairs:
        values_by_key[key] += [] if value is None else [value]
    expected = [
        (key, start // max_length, sorted(values)[start : start + max_length])
        for key, values in values_by_key.items()
        for start in range(0, max(len(values), 1), max_length)
    ]
    assert_rows_equal(nest_in_parts(rows, ["key"], "value", max_length), expected)


def test_nest_collects_large_group_into_single_array(spark):
    df = spark.range(100_001).select(
        lit("all").alias("key"), (-col("id")).alias("value")
    )
    assert collect_rows(nest(df, ["key"], "value")) == [
        ("all", list(range(-100_000, 1)))
    ]
