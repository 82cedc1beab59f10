"""Tests for partition pruning and partitioning rules across table, SQL and view reads."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from stowage import (
    TimePartitioning,
    append_once,
    create_view,
    load,
    read_table,
    write_table,
)
from stowage.errors import PartitionFilterRequiredError
from stowage.scratch import scratch_table
from stowage.sqltext import quote
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    get_scan_details,
    utc,
)

SCHEMA = "at TIMESTAMP, day INT"
ROWS = [
    *((utc(2020, 1, day, hour), day) for day in range(1, 6) for hour in (0, 23)),
    (None, 0),
]


@pytest.fixture(scope="module")
def guarded(spark):
    table_name = scratch_table(spark, "guarded")
    partitioning = TimePartitioning("at", require_filter=True)
    append_once(
        create_df(spark, SCHEMA, *ROWS),
        table_name,
        "writer",
        0,
        partitioning=partitioning,
    )
    create_view(spark, f"{table_name}_view", f"SELECT * FROM {table_name}")
    return table_name


def routes(name):
    return name, f"SELECT * FROM {name}", f"{name}_view", f"SELECT * FROM {name}_view"


def get_scanned_days(df):
    """Return the day of month of each scanned partition, using 0 for the null partition."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    files = scan.selectedPartitions().toPartitionArray()
    partition_ids = [
        str(file.partitionValues().toString()).strip("[]") for file in files
    ]
    return sorted({int(pid[-2:]) if pid.isdigit() else 0 for pid in partition_ids})


@pytest.mark.parametrize(
    ("condition", "days"),
    [
        ("at >= '2020-01-02T00:00:00Z' AND at < '2020-01-04T00:00:00Z'", [2, 3]),
        (
            "at BETWEEN '2020-01-02T12:00:00Z' AND '2020-01-04T00:00:00Z' AND day > 0",
            [2, 3, 4],
        ),
        ("'2020-01-02T00:00:00Z' > at OR at > '2020-01-04T23:59:59.999999Z'", [1, 5]),
        ("at = TIMESTAMP '2020-01-02T23:00:00Z' + INTERVAL 1 HOUR", [3]),
        (
            "at IN (TIMESTAMP '2020-01-01T00:00:00Z', TIMESTAMP '2020-01-05T23:00:00Z')",
            [1, 5],
        ),
        ("at IS NULL", [0]),
        ("AT >= '2020-01-04T00:00:00Z' OR At IS NULL", [0, 4, 5]),
    ],
)
def test_filter_prunes_partitions(spark, guarded, condition, days):
    expected = collect_rows(create_df(spark, SCHEMA, *ROWS).where(condition))
    dfs = [load(spark, source, where=condition) for source in routes(guarded)]
    for df in (*dfs, load(spark, f"SELECT * FROM {guarded} WHERE {condition}")):
        assert_rows_equal(df, expected)
        assert get_scanned_days(df) == days


@pytest.mark.parametrize(
    "condition",
    [
        None,
        "day = 1",
        "at IS NOT NULL",
        "at != '2020-01-02'",
        "at > '2020-01-02' OR day = 1",
    ],
)
def test_all_read_paths_require_partition_filter(spark, guarded, condition):
    for source in routes(guarded):
        with pytest.raises(
            PartitionFilterRequiredError, match=quote(*guarded.split("."))
        ):
            load(spark, source, where=condition)


def test_partition_id_filter_is_case_insensitive(spark, guarded):
    df = read_table(spark, guarded, where="_PARTITION_ID = '20200102'")
    assert_rows_equal(df, ROWS[2:4])


def test_date_filter_in_session_time_zone_scans_both_overlapping_partitions(
    spark, guarded
):
    df = read_table(spark, guarded, where="DATE(at) = '2020-01-03'")
    assert_rows_equal(df, ROWS[3:5])
    assert get_scanned_days(df) == [2, 3]


def test_every_scan_in_query_requires_partition_filter(spark, guarded):
    query = f"""
        WITH late AS (SELECT * FROM {guarded} WHERE at >= '2020-01-04T00:00:00Z')
        SELECT day FROM late WHERE day > (SELECT 3 + max(day) FROM {guarded} WHERE {{}})"""
    assert_rows_equal(
        load(spark, query.format("at < '2020-01-02T00:00:00Z'")), [(5,), (5,)]
    )
    with pytest.raises(PartitionFilterRequiredError):
        load(spark, query.format("day = 1"))


def test_long_date_in_list_prunes_monthly_partitions(spark, table):
    days = [date(2020, 1, 25) + timedelta(days=offset) for offset in range(60)]
    input_df = create_df(spark, "day DATE", *((day,) for day in days))
    write_table(
        input_df,
        table,
        partitioning=TimePartitioning("day", "MONTH", require_filter=True),
    )
    result_df = read_table(spark, table, where=col("day").isin(days[:12]))
    assert_rows_equal(result_df, [(day,) for day in days[:12]])
    assert "IN (202001,202002)" in get_scan_details(result_df, "PartitionFilters")[0]


@pytest.mark.parametrize("field", ["at", None])
def test_all_read_paths_return_same_unexpired_rows_and_columns(spark, table, field):
    partitioning = TimePartitioning(field, expiration=timedelta(days=2))
    for batch_id, row in enumerate([ROWS[0], ROWS[7]]):
        append_once(
            create_df(spark, SCHEMA, row),
            table,
            "w",
            batch_id,
            partitioning=partitioning,
            now=row[0],
        )
    create_view(spark, f"{table}_view", f"SELECT * FROM {table}")
    pseudocolumn_values = () if field else (utc(2020, 1, 4), date(2020, 1, 4))
    for source in routes(table):
        assert_rows_equal(
            load(spark, source, now=utc(2020, 1, 5)), [(*ROWS[7], *pseudocolumn_values)]
        )
    write_table(
        load(spark, f"SELECT * FROM {table}", now=utc(2020, 1, 5)), f"{table}_copy"
    )
    assert_rows_equal(read_table(spark, f"{table}_copy"), [ROWS[7]])


def test_wildcard_query_prunes_by_suffix_and_requires_ingestion_date_filter(
    spark, table
):
    partitioning = TimePartitioning(require_filter=True)
    for suffix, day in (("a", 1), ("a", 3), ("b", 3)):
        options = {"partitioning": partitioning, "now": utc(2020, 1, day)}
        write_table(spark.range(day, day + 1), f"{table}_{suffix}", "append", **options)
    query = f"SELECT _TABLE_SUFFIX, id, '`no_table*`' FROM `{table}_*` WHERE _TABLE_SUFFIX = 'a'"
    df = load(spark, f"{query} AND _PARTITIONDATE > '2020-01-01'")
    assert_rows_equal(df, [("a", 3, "`no_table*`")])
    assert len(get_scan_details(df, "PartitionFilters")) == 1
    with pytest.raises(PartitionFilterRequiredError):
        load(spark, query)
