"""Test which column types tables support and how values are conformed to them."""

import math
import struct
from decimal import Decimal

import pytest

from stowage import write_table
from stowage.errors import RejectedRowError, UnsupportedTypeError
from stowage.operators.conform import conform, conform_types
from tests.support import (
    assert_rows_equal,
    create_df,
    no_spark_jobs,
    collect_rows,
    settings,
)


def build_nested_struct_type(depth):
    return "STRUCT<f: " * depth + "INT" + ">" * depth


def test_widens_nested_types_and_preserves_values(spark):
    schema = "b TINYINT, f FLOAT, r ARRAY<STRUCT<s: SMALLINT, d: DECIMAL(4, 2), l: ARRAY<FLOAT>>>"
    nested_values = [
        None,
        (None, Decimal("1.25"), [math.nan, None, -math.inf]),
        (1, None, None),
    ]
    widened_df = conform_types(
        create_df(spark, schema, (-128, 0.1, nested_values), (None, None, None))
    )
    assert widened_df.schema.simpleString() == (
        "struct<b:bigint,f:double,r:array<struct<s:bigint,d:decimal(38,9),l:array<double>>>>"
    )
    (float32_value,) = struct.unpack("f", struct.pack("f", 0.1))
    assert_rows_equal(
        widened_df, [(-128, float32_value, nested_values), (None, None, None)]
    )
    assert conform_types(widened_df) is widened_df


def test_drops_null_array_elements_but_keeps_structs_with_null_fields(spark):
    schema = "r STRUCT<l: ARRAY<STRUCT<n: INT, m: ARRAY<INT>>>>"
    rows = [(None,), ((None,),), (([None, (None, None), (1, [2, None, 2])],),)]
    conformed_df = conform(create_df(spark, schema, *rows))
    assert collect_rows(conformed_df) == [
        (None,),
        (([],),),
        (([(None, []), (1, [2, 2])],),),
    ]
    assert collect_rows(conform(conformed_df)) == collect_rows(conformed_df)


@pytest.mark.parametrize(
    "dtype",
    [
        "MAP<INT, STRING>",
        "ARRAY<STRUCT<m: MAP<INT, INT>>>",
        "ARRAY<ARRAY<INT>>",
        "INTERVAL DAY TO SECOND",
        "INTERVAL YEAR TO MONTH",
        "DECIMAL(38, 10)",
        "VARIANT",
        "VOID",
        pytest.param(build_nested_struct_type(15), id="15 deep"),
    ],
)
def test_unsupported_types_raise_with_column_name_before_any_spark_job(spark, dtype):
    df = create_df(spark, f"culprit {dtype}")
    with no_spark_jobs(spark), pytest.raises(UnsupportedTypeError, match="culprit"):
        conform_types(df)


def test_supports_structs_nested_fourteen_levels(spark):
    value = 1
    for _ in range(14):
        value = (value,)
    assert collect_rows(
        conform(create_df(spark, f"x {build_nested_struct_type(14)}", (value,)))
    ) == [(value,)]


def test_conforms_deeply_nested_array_in_wide_structs_efficiently(spark):
    dtype, value, expected = "ARRAY<INT>", [None], []
    for _ in range(13):
        dtype = f"STRUCT<a: INT, b: ARRAY<INT>, inner: {dtype}, c: ARRAY<INT>>"
        value = (1, None, value, [2])
        expected = (1, [], expected, [2])
    assert collect_rows(conform(create_df(spark, f"x {dtype}", (value,)))) == [
        (expected,)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_fails_write(spark, table, ansi):
    df = create_df(spark, "r STRUCT<d: ARRAY<DECIMAL(38, 0)>>", (([Decimal(10**29)],),))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        RejectedRowError
    ):
        write_table(df, table)
