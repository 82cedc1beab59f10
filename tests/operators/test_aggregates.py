"""Test ratios, top-per-group, counts and column profiles on data with nulls and ties."""

import pytest
from pyspark.sql.functions import lit

from stowage.errors import UnsupportedTypeError
from stowage.operators.aggregates import (
    group_ratio,
    top_per_group,
    top_tokens,
    value_counts,
)
from stowage.operators.profile import describe, describe_numbers
from stowage.operators.required import count_required_violations
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    count_shuffles,
)


def test_group_ratio_is_null_for_zero_denominator_or_null_numerator(spark):
    rows = [
        ("a", 1, 4),
        ("a", None, 4),
        ("zero", 1, 2),
        ("zero", 1, -2),
        (None, None, 1),
    ]
    ratios_df = group_ratio(
        create_df(spark, "k STRING, x INT, y INT", *rows), ["k"], "x", "y"
    )
    assert_rows_equal(
        ratios_df, [("a", 1, 8, 0.125), ("zero", 2, 0, None), (None, None, 1, None)]
    )


def test_top_per_group_uses_partial_aggregation(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, "b"),
        ("a", 2, "c"),
        ("a", None, "zz"),
        (None, None, None),
    ]
    top_df = top_per_group(
        create_df(spark, "k STRING, n INT, w STRING", *rows), ["k"], ["n"]
    )
    assert_rows_equal(top_df, [("a", 2, "c"), (None, None, None)])
    assert "partial_max" in get_physical_plan(top_df)


def test_value_counts_breaks_ties_by_value_with_nulls_first(spark):
    df = create_df(spark, "zip STRING", *((v,) for v in ["b", "b", "a", "", None, "B"]))
    expected = [("b", 2, 1), (None, 1, 2), ("", 1, 3), ("B", 1, 4), ("a", 1, 5)]
    assert_rows_equal(value_counts(df, "zip"), expected)


def test_top_tokens_counts_repeated_and_empty_tokens(spark):
    tags_df = create_df(
        spark, "tags STRING", ("b|b|a",), ("",), ("a|",), ("c",), (None,)
    )
    assert collect_rows(top_tokens(tags_df, "tags", "|", 3)) == [
        ("", 2),
        ("a", 2),
        ("b", 2),
    ]


def test_describe_orders_numbers_numerically_and_strings_by_code_point(spark):
    df = create_df(
        spark,
        "n INT, s STRING, no INT",
        (9, "é", None),
        (11, "Z", None),
        (10, "", None),
    )
    expected = [
        ("n", 3, 10.0, 1.0, "9", "11"),
        ("s", 3, None, None, "", "é"),
        ("no", 0, None, None, None, None),
    ]
    assert_rows_equal(describe(df, df.columns), expected)


def test_quartiles_use_single_pass_and_stay_within_rank_error(spark):
    count = 200_000
    numbers_df = spark.range(0, count, numPartitions=16).selectExpr(
        f"id * 7919 % {count} AS n"
    )
    profile_df = describe_numbers(numbers_df.withColumn("text", lit("skipped")))
    assert count_shuffles(profile_df) == 1
    (stats,) = profile_df.collect()
    for quartile, fraction in ((stats.q25, 0.25), (stats.q50, 0.5), (stats.q75, 0.75)):
        assert abs(quartile - fraction * count) <= 0.001 * count


def test_undefined_stats_are_null_for_single_value_and_all_null_columns(spark):
    profile_df = describe_numbers(create_df(spark, "one INT, none INT", (5, None)))
    assert_rows_equal(
        profile_df, [("one", 1, 5.0, None, 5, 5, 5, 5, 5), ("none", 0, *[None] * 7)]
    )


def test_describe_numbers_rejects_string_only_input(spark):
    with pytest.raises(UnsupportedTypeError):
        describe_numbers(create_df(spark, "s STRING"))


def test_required_violations_are_counted_per_null_and_per_row(spark):
    rows = [([(None,), (None,), None],), ([(None,), (1,)],), (None,), ([],)]
    report_df = count_required_violations(
        create_df(spark, "l ARRAY<STRUCT<x: INT>>", *rows), ["l.x"]
    )
    assert_rows_equal(report_df, [("l.x", 3, 2)])
