"""Tests for dummy encoding and transposing, whose output columns depend on the data."""

import pytest
from pyspark.sql.functions import col

from stowage import read_table, write_dummies, write_table
from stowage.errors import TooManyColumnsError
from stowage.operators.dummies import DummyEncoding, dummy_encode
from stowage.operators.transpose import transpose_sums, unpivot_transposed
from stowage.operators.wide import MAX_COLUMNS, get_pivot_keys
from tests.support import assert_rows_equal, create_df, get_scan_details

SCHEMA = "town STRING, n INT, kind STRING"
ROWS = [
    ("a b", 1, "x"),
    ("a_b", 2, None),
    ("A B", 3, "x"),
    ("", 4, "it's \\ ${é}"),
    (None, 5, "x"),
]
SOURCE_CATEGORIES = [
    ("town", ""),
    ("town", "A B"),
    ("town", "a b"),
    ("town", "a_b"),
    ("kind", "it's \\ ${é}"),
    ("kind", "x"),
]
ENCODED_ROWS = [
    (
        n,
        *(
            int({"town": town, "kind": kind}[source] == value)
            for source, value in SOURCE_CATEGORIES
        ),
    )
    for town, n, kind in ROWS
]


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, *ROWS)


def test_dummy_encode_creates_one_indicator_column_per_string_value(rows):
    encoded_df = dummy_encode(rows)
    assert list(get_pivot_keys(encoded_df).values()) == SOURCE_CATEGORIES
    assert_rows_equal(encoded_df, ENCODED_ROWS)


def test_write_dummies_stores_category_indices_and_exposes_indicator_columns(
    spark, table, rows
):
    write_dummies(rows, table, f"{table}_numbers")
    wide_df = read_table(spark, table)
    assert list(get_pivot_keys(wide_df).values()) == SOURCE_CATEGORIES
    assert_rows_equal(wide_df, ENCODED_ROWS)
    indexed_rows = [(3, 1, 6), (4, 2, None), (2, 3, 6), (1, 4, 5), (None, 5, 6)]
    assert_rows_equal(read_table(spark, f"{table}_numbers"), indexed_rows)
    assert get_scan_details(wide_df.select(wide_df.columns[-1]), "ReadSchema") == [
        "struct<kind:bigint>"
    ]


def test_encoding_applies_to_new_data_and_ignores_unseen_categories(spark, rows):
    encoding = DummyEncoding.find(rows, ["kind", "n"])
    encoded_df = encoding.wide(create_df(spark, SCHEMA, ("kept", 2, "new")))
    assert_rows_equal(encoded_df, [("kept", 0, 0, 0, 1, 0, 0, 0)])


def test_dummy_encode_adds_no_columns_without_categories(spark, rows):
    assert dummy_encode(spark.range(1)).columns == ["id"]
    assert dummy_encode(rows.limit(0)).columns == ["n"]


def test_transpose_pivots_groups_to_columns_and_persists_pivot_keys(spark, table):
    reports = [
        ("b", "x", 1, None),
        ("a", "y", 2, 5),
        ("a", "y", -3, None),
        ("a", None, 9, 9),
    ]
    df = create_df(
        spark, "state STRING, county STRING, cases INT, deaths INT", *reports
    )
    write_table(transpose_sums(df, ["state", "county"], ["cases", "deaths"]), table)
    wide_df = read_table(spark, table)
    assert_rows_equal(wide_df, [("cases", -1, 1), ("deaths", 5, None)])
    unpivoted_df = unpivot_transposed(
        wide_df.where("measure = 'deaths'"), ["state", "county"]
    )
    assert_rows_equal(
        unpivoted_df, [("deaths", 1, "a", "y", 5), ("deaths", 2, "b", "x", None)]
    )


def test_exceeding_max_columns_raises_instead_of_truncating(spark):
    ids_df = spark.range(MAX_COLUMNS + 1).withColumn("text", col("id").cast("string"))
    with pytest.raises(TooManyColumnsError):
        dummy_encode(ids_df)
    with pytest.raises(TooManyColumnsError):
        transpose_sums(ids_df, ["text"], ["id"])
