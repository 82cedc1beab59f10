"""Test predicates, matching multiple filters in a single scan, and stop word removal."""

from datetime import date, datetime, timedelta

import pytest

from stowage import read_table, write_table
from stowage.functions.predicates import compare, is_in
from stowage.operators.filters import match_filters, remove_stop_words
from tests.support import (
    assert_rows_equal,
    evaluate,
    create_df,
    get_scan_details,
    count_shuffles,
    utc,
)


@pytest.mark.parametrize(
    ("comparison", "value", "expected"),
    [
        ("=", "a%", [True, False, None]),
        ("!=", "a%", [False, True, None]),
        ("<", "ab", [True, False, None]),
        ("<=>", None, [False, False, True]),
        ("starts with", "a%", [True, False, None]),
        ("ends with", "_", [False, False, None]),
        ("contains", "'\\", [False, True, None]),
    ],
)
def test_compare_treats_strings_as_literals_and_null_as_unknown(
    spark, comparison, value, expected
):
    texts = ["a%", "ab'\\c", None]
    assert evaluate(spark, compare("x", comparison, value), "STRING", texts) == expected


def test_compare_rejects_unknown_operator():
    with pytest.raises(ValueError, match="like"):
        compare("x", "like", "a")


def test_is_in_returns_null_for_non_match_when_list_contains_null(spark):
    assert evaluate(spark, is_in("x", [8, None]), "INT", [8, 9, None]) == [
        True,
        None,
        None,
    ]


def test_naive_datetime_is_compared_as_utc_with_microsecond_precision(spark):
    noon = utc(2020, 1, 1, 12)
    timestamps = [noon, noon + timedelta(microseconds=1)]
    is_noon = compare("x", "=", datetime(2020, 1, 1, 12))
    assert evaluate(spark, is_noon, "TIMESTAMP", timestamps) == [True, False]


def test_all_predicate_types_are_pushed_down(spark, table):
    write_table(
        create_df(spark, "n INT, s STRING, d DATE, t TIMESTAMP, r STRUCT<x: INT>"),
        table,
    )
    pushdown_cases = {
        "GreaterThan(n,3)": compare("n", ">", 3),
        "EqualNullSafe(n,3)": compare("n", "<=>", 3),
        "StringStartsWith(s,%)": compare("s", "starts with", "%"),
        "StringEndsWith(s,%)": compare("s", "ends with", "%"),
        "StringContains(s,%)": compare("s", "contains", "%"),
        "In(d, [2020-09-01,2020-11-03])": is_in(
            "d", [date(2020, 9, 1), date(2020, 11, 3)]
        ),
        "LessThanOrEqual(t,": compare("t", "<=", datetime(2020, 1, 1)),
        "EqualTo(r.x,1)": compare("r.x", "=", 1),
    }
    for expected_filter, predicate in pushdown_cases.items():
        assert (
            expected_filter
            in get_scan_details(
                read_table(spark, table, where=predicate), "PushedFilters"
            )[0]
        )


def test_match_filters_uses_single_scan_and_keeps_duplicate_rows(spark, table):
    write_table(
        create_df(
            spark, "n INT, unused INT", (1, 0), (2, 0), (2, 0), (9, 0), (None, 0)
        ),
        table,
    )
    matches_df = match_filters(
        read_table(spark, table), {"low": "n < 3", "two": "n = 2"}, ["n"]
    )
    assert_rows_equal(matches_df, [("low", 1), *[("low", 2), ("two", 2)] * 2])
    assert get_scan_details(matches_df, "ReadSchema") == ["struct<n:bigint>"]
    assert (
        "Or(LessThan(n,3),EqualTo(n,2))"
        in get_scan_details(matches_df, "PushedFilters")[0]
    )
    assert count_shuffles(matches_df) == 0


def test_remove_stop_words_is_case_insensitive(spark):
    words_df = create_df(
        spark, "word STRING", ("THE",), ("Élan",), ("don’t",), ("Don't",), (None,)
    )
    assert_rows_equal(remove_stop_words(words_df, "word"), [("élan",), ("don’t",)])
    assert remove_stop_words(words_df, "word", ["ÉLAN"]).count() == 3
