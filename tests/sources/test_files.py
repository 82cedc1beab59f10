"""Tests that data round-trips losslessly through exported files and external tables."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, desc

from stowage import declare_external, export_files, read_files, read_table
from stowage.errors import RejectedRowError
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    list_data_files,
    create_df,
    collect_rows,
    settings,
    utc,
)

# Synthetic test data: every concatenation of three of these edge-case fragments.
TEXT_FRAGMENTS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "null",
    "é😀",
    "\x00",
    "\ufeff",
    "\u2028",
]
TEXTS = [None, *("".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3))]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_special_characters_round_trip(spark, table, folder, file_format):
    df = create_df(
        spark, "a STRING, n INT, b STRING", *((t, n, t) for n, t in enumerate(TEXTS))
    )
    export_files(df, folder, file_format, header=True)
    contents_before = {path: path.read_bytes() for path in list_data_files(folder)}
    declare_external(spark, table, folder, file_format, df.schema, header=True)
    assert_rows_equal(read_table(spark, table), collect_rows(df))
    spark.sql(f"DROP TABLE {table}")
    assert {
        path: path.read_bytes() for path in list_data_files(folder)
    } == contents_before


@pytest.mark.parametrize("first", ["#word", "\n", " ", "", None])
def test_first_value_of_headerless_csv_round_trips(spark, folder, first):
    rows = [(first, 1), (None, None), ("last", 2)]
    export_files(create_df(spark, "word STRING, n INT", *rows), folder, "csv")
    assert_rows_equal(read_files(spark, folder, "csv", "word STRING, n INT"), rows)


def test_quote_all_preserves_leading_byte_order_mark(spark, folder):
    rows = [("\ufeffword", 1)]
    export_files(
        create_df(spark, "word STRING, n INT", *rows), folder, "csv", quoteAll=True
    )
    assert_rows_equal(read_files(spark, folder, "csv", "word STRING, n INT"), rows)


def test_null_in_single_column_csv_requires_null_value_option(spark, folder):
    df = create_df(spark, "word STRING", ("a",), (None,), ("",), (" ",))
    with pytest.raises(RejectedRowError, match="nullValue"):
        export_files(df, f"{folder}_refused", "csv")
    export_files(df, folder, "csv", nullValue="NULL")
    assert list_data_files(folder)[0].read_text() == 'a\nNULL\n""\n \n'


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_preserve_timestamp_and_numeric_precision(
    spark, folder, file_format
):
    schema = "at TIMESTAMP, local TIMESTAMP_NTZ, day DATE, exact DECIMAL(38, 9), rough DOUBLE"
    datetime_parts = [
        (1969, 12, 31, 23, 59, 59, 999_999),
        (1582, 10, 10, 0, 0, 0, 1),
        (9999, 12, 30),
    ]
    numbers = [
        ("1e-9", float("nan")),
        ("-" + "9" * 29, float("-inf")),
        ("0", 0.1 + 0.2),
    ]
    rows = [
        (
            utc(*parts),
            datetime(*parts),
            date(*parts[:3]),
            Decimal(decimal_str),
            double_value,
        )
        for parts, (decimal_str, double_value) in zip(datetime_parts, numbers)
    ]
    export_files(create_df(spark, schema, *rows, (None,) * 5), folder, file_format)
    assert_rows_equal(
        read_files(spark, folder, file_format, schema), [*rows, (None,) * 5]
    )


@pytest.mark.parametrize(
    "moved", [utc(1969, 12, 31, 23, 59, 59, 1000), utc(1582, 10, 10)]
)
def test_orc_export_rejects_only_timestamps_that_cannot_round_trip(
    spark, folder, moved
):
    schema = "times ARRAY<TIMESTAMP>"
    with pytest.raises(RejectedRowError, match="ORC"):
        export_files(create_df(spark, schema, ([moved],)), f"{folder}_refused", "orc")
    valid_timestamps = [
        utc(1969, 12, 31, 23, 59, 59, 999),
        utc(1970, 1, 1),
        utc(1582, 10, 3),
        None,
    ]
    export_files(create_df(spark, schema, (valid_timestamps,)), folder, "orc")
    assert_rows_equal(read_files(spark, folder, "orc"), [(valid_timestamps,)])


def test_export_preserves_row_order_across_files_sorted_by_name(spark, folder):
    with settings(spark, NO_COALESCE_CONF):
        export_files(spark.range(1000).orderBy(desc("id")), folder, "csv")
    files = list_data_files(folder)
    assert len(files) > 1
    assert "".join(f.read_text() for f in files).split() == [
        str(n) for n in range(999, -1, -1)
    ]


@pytest.mark.parametrize("count", [0, 100])
def test_single_file_export_writes_one_file_even_when_empty(spark, folder, count):
    export_files(
        spark.range(100).where(col("id") < count), folder, "csv", single_file=True
    )
    (path,) = list_data_files(folder)
    assert len(path.read_text().split()) == count


def test_export_fails_if_output_path_exists(spark, folder):
    export_files(spark.range(1), folder, "json")
    with pytest.raises(Exception, match="already exists"):
        export_files(spark.range(1), folder, "json")


def test_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("1\none\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_files(spark, str(tmp_path), "csv", "n INT").collect()


def test_read_supports_custom_line_separator(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b'1,a\r\n2,"b"\r\n')
    df = read_files(spark, str(tmp_path), "csv", "n INT, s STRING", lineSep="\r\n")
    assert_rows_equal(df, [(1, "a"), (2, "b")])


def test_export_rejects_unsupported_format(spark, folder):
    with pytest.raises(ValueError, match="xml"):
        export_files(spark.range(1), folder, "xml")


@pytest.mark.parametrize("schema", [None, "id BIGINT, half INT"])
def test_external_table_discovers_partition_directories(spark, table, folder, schema):
    spark.range(2).withColumn("half", col("id")).write.partitionBy("half").parquet(
        folder
    )
    declare_external(spark, table, folder, schema=schema)
    assert_rows_equal(read_table(spark, table), [(0, 0), (1, 1)])
