"""Tests for schema evolution: name matching, new columns, required fields and descriptions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.ml.linalg import Matrices, Vectors, VectorUDT
from pyspark.sql.functions import lit

from stowage import TimePartitioning, create_table, read_table, write_table
from stowage.catalog import get_table
from stowage.errors import (
    DefinitionError,
    RejectedRowError,
    SchemaMismatchError,
    UnsupportedTypeError,
)
from stowage.functions.decimals import WIDE_MAX
from stowage.operators.logical_types import annotate_logical_types, get_logical_types
from tests.support import assert_rows_equal, create_df, no_spark_jobs

PEOPLE_SCHEMA = (
    "name STRING, friends ARRAY<STRUCT<age: INT, links: ARRAY<STRUCT<uri: STRING>>>>"
)


def test_fields_match_by_name_at_any_depth_and_missing_fields_are_null(spark, table):
    create_table(
        spark, table, "a INT, b STRING, r ARRAY<STRUCT<x: INT, y: INT, z: INT>>"
    )
    df = create_df(
        spark, "R ARRAY<STRUCT<Y: SMALLINT, x: BIGINT>>, A TINYINT", ([(2, 1)], 7)
    )
    write_table(df, table, "append")
    assert_rows_equal(read_table(spark, table), [(7, None, [(1, 2, None)])])


def test_missing_array_field_defaults_to_empty_array(spark, table):
    create_table(spark, table, PEOPLE_SCHEMA)
    write_table(create_df(spark, "name STRING", ("Abc",)), table, "append")
    write_table(
        create_df(spark, "friends ARRAY<STRUCT<age: INT>>", ([(3,)],)), table, "append"
    )
    assert_rows_equal(read_table(spark, table), [("Abc", []), (None, [(3, [])])])


def test_supports_field_names_with_dots_spaces_and_braces(spark, table):
    schema = "`a.b` INT, `c d` STRUCT<`e.f`: ARRAY<INT>>, `{g}` DATE"
    df = create_df(spark, schema, (1, ([2, None],), date(2020, 1, 1)))
    options = {
        "cluster_by": ["a.b"],
        "partitioning": TimePartitioning("{g}"),
        "required": ["a.b"],
    }
    write_table(df, table, **options)
    write_table(df, table, "append")
    assert_rows_equal(read_table(spark, table), [(1, ([2],), date(2020, 1, 1))] * 2)


@pytest.mark.parametrize(
    "schema",
    [
        "a STRING",
        "a DOUBLE",
        "a ARRAY<INT>",
        "r INT",
        "r STRUCT<x: DATE>",
        "r STRUCT<y: INT>",
    ],
)
def test_rejects_type_mismatch_or_new_nested_field_without_running_jobs(
    spark, table, schema
):
    create_table(spark, table, "a INT, r STRUCT<x: INT>")
    with no_spark_jobs(spark), pytest.raises(SchemaMismatchError):
        write_table(
            create_df(spark, schema), table, "append", allow_field_addition=True
        )


@pytest.mark.parametrize("options", [{}, {"partitioning": TimePartitioning("day")}])
def test_new_columns_require_opt_in_and_are_null_in_existing_rows(
    spark, table, options
):
    day = date(2020, 1, 1)
    write_table(create_df(spark, "id INT, day DATE", (1, day)), table, **options)
    evolved_df = create_df(
        spark, "cost STRUCT<net: DECIMAL>, id INT, day DATE", ((Decimal(3),), 2, day)
    )
    with pytest.raises(SchemaMismatchError, match="cost"):
        write_table(evolved_df, table, "append")
    assert_rows_equal(read_table(spark, table), [(1, day)])

    write_table(evolved_df, table, "append", allow_field_addition=True)
    assert_rows_equal(
        read_table(spark, table), [(1, day, None), (2, day, (Decimal(3),))]
    )
    assert "cost" in spark.table(table).columns


def test_fields_declared_not_null_become_required(spark, table):
    create_table(
        spark, table, "id INT NOT NULL, note STRING, r STRUCT<x: INT NOT NULL, y: INT>"
    )
    assert get_table(spark, table).definition.required == ("id", "r.x")


@pytest.mark.parametrize(
    ("row", "field"),
    [
        ((None, []), "name"),
        (("Abc", [(1, []), (None, [])]), "friends.age"),
        (("Abc", [(1, [("a",), (None,)])]), "friends.links.uri"),
    ],
)
def test_null_in_required_field_fails_entire_load(spark, table, row, field):
    create_table(
        spark,
        table,
        PEOPLE_SCHEMA,
        required=["name", "friends.age", "friends.links.uri"],
    )
    with pytest.raises(RejectedRowError, match=f"field {field} is null"):
        write_table(create_df(spark, PEOPLE_SCHEMA, ("Def", []), row), table, "append")
    assert read_table(spark, table).isEmpty()


def test_null_arrays_null_structs_and_empty_strings_pass_required_checks(spark, table):
    df = create_df(
        spark, PEOPLE_SCHEMA, ("", None), ("Abc", [None, (1, None), (2, [None, ("",)])])
    )
    write_table(df, table, required=["name", "friends.age", "friends.links.uri"])
    assert_rows_equal(
        read_table(spark, table), [("", []), ("Abc", [(1, []), (2, [("",)])])]
    )


def test_missing_required_column_fails_load(spark, table):
    create_table(
        spark, table, "original_url STRING, title STRING", required=["original_url"]
    )
    with pytest.raises(RejectedRowError, match="original_url"):
        write_table(create_df(spark, "title STRING", ("a",)), table, "append")


@pytest.mark.parametrize("field", ["nothing", "friends", "friends.height"])
def test_only_existing_non_array_fields_can_be_required(spark, table, field):
    with pytest.raises(DefinitionError):
        create_table(spark, table, PEOPLE_SCHEMA, required=[field])


def test_field_relaxation_requires_opt_in_and_keeps_source_not_null_fields_required(
    spark, table
):
    write_table(
        create_df(spark, "id INT NOT NULL, name STRING NOT NULL", (1, "Abc")), table
    )
    null_name_df = create_df(spark, "id INT NOT NULL, name STRING", (2, None))
    with no_spark_jobs(spark), pytest.raises(SchemaMismatchError, match="name"):
        write_table(null_name_df, table, "append", required=["id"])
    with pytest.raises(RejectedRowError):
        write_table(null_name_df, table, "append")
    assert get_table(spark, table).definition.required == ("id", "name")

    write_table(null_name_df, table, "append", allow_field_relaxation=True)
    assert get_table(spark, table).definition.required == ("id",)
    assert_rows_equal(read_table(spark, table), [(1, "Abc"), (2, None)])


@pytest.mark.parametrize(
    ("notes", "text"),
    [
        ({"description": "a"}, "a"),
        ({"comment": "it's \\ ${b}"}, "it's \\ ${b}"),
        ({"description": "a", "comment": "b"}, "b"),
        ({}, None),
    ],
)
@pytest.mark.parametrize("exists", [False, True])
def test_comment_overrides_description_and_populates_both_keys(
    spark, table, notes, text, exists
):
    df = create_df(spark, "c1 INT", (100,), (200,))
    if exists:
        write_table(df, table)
    write_table(df.withMetadata("c1", notes), table, "append")
    metadata = read_table(spark, table).schema["c1"].metadata
    assert (metadata.get("description"), metadata.get("comment")) == (text, text)
    assert spark.catalog.listColumns(table)[0].description == text


def test_preserves_nested_field_descriptions(spark, table):
    schema = "r ARRAY<STRUCT<x: INT COMMENT 'across', l: ARRAY<INT> COMMENT 'listed'>>"
    write_table(create_df(spark, schema, ([(1, None)],)), table)
    element_type = read_table(spark, table).schema["r"].dataType.elementType
    assert [field.metadata["description"] for field in element_type] == [
        "across",
        "listed",
    ]


def test_source_char_and_varchar_length_limits_are_not_enforced_on_target(spark, table):
    spark.sql(
        f"CREATE TABLE {table}_source (a VARCHAR(3), r STRUCT<b: CHAR(3)>) USING parquet"
    )
    write_table(read_table(spark, f"{table}_source"), table)
    write_table(
        create_df(spark, "a STRING, r STRUCT<b: STRING>", ("longer", ("z",))),
        table,
        "append",
    )
    assert_rows_equal(read_table(spark, table), [("longer", ("z",))])


def test_vectors_and_matrices_preserve_type_sparsity_and_description(spark, table):
    rows = [
        (1, Vectors.dense([1.0, 0.0]), Matrices.dense(1, 2, [1.0, 2.0])),
        (2, Vectors.sparse(9, [4], [2.5]), Matrices.sparse(2, 1, [0, 1], [1], [3.0])),
    ]
    source_df = spark.createDataFrame(rows, ["id", "v", "m"]).withMetadata(
        "v", {"comment": "features"}
    )
    write_table(source_df.where("id = 1"), table)
    write_table(source_df.where("id = 2").select("m", "v", "id"), table, "append")
    stored_df = read_table(spark, table)
    assert stored_df.schema["v"].dataType == VectorUDT()
    assert stored_df.schema["v"].metadata["description"] == "features"
    assert [repr(tuple(row)) for row in stored_df.orderBy("id").collect()] == [
        repr(tuple(row)) for row in source_df.orderBy("id").collect()
    ]


@pytest.mark.parametrize(
    ("mark", "dtype", "good", "bad"),
    [
        ("wide_decimal", "STRING", WIDE_MAX, "1" + WIDE_MAX),
        ("datetime", "STRING", "2019-03-18T01:23", "2019-02-29T01:23"),
        ("time", "BIGINT", 86_399_999_999, 86_400_000_000),
    ],
)
def test_logical_type_round_trips_and_is_enforced_on_append(
    spark, table, mark, dtype, good, bad
):
    write_table(
        annotate_logical_types(
            create_df(spark, f"x {dtype}", (good,), (None,)), {"x": mark}
        ),
        table,
    )
    assert get_logical_types(read_table(spark, table).schema) == {"x": mark}
    with pytest.raises(RejectedRowError, match=mark):
        write_table(create_df(spark, f"x {dtype}", (bad,)), table, "append")
    assert_rows_equal(read_table(spark, table), [(good,), (None,)])


def test_added_column_preserves_logical_type(spark, table):
    write_table(spark.range(1), table)
    geography_df = annotate_logical_types(
        spark.range(1).withColumn("at", lit("POINT(1 2)")), {"at": "geography"}
    )
    write_table(geography_df, table, "append", allow_field_addition=True)
    assert get_logical_types(read_table(spark, table).schema) == {"at": "geography"}


@pytest.mark.parametrize("mark", ["money", "wide_decimal"])
def test_rejects_unknown_or_incompatible_logical_type(spark, mark):
    with pytest.raises(UnsupportedTypeError):
        annotate_logical_types(spark.range(1), {"id": mark})
