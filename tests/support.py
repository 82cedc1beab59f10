"""Test helpers for DataFrame assertions, plan and file inspection, and fault injection."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stowage.catalog import get_table
from stowage.scratch import unique_name

# Disable AQE partition coalescing so small shuffles use as many tasks as large ones.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: StructType | str, *rows: tuple | dict
) -> DataFrame:
    """Create a single-partition DataFrame from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(v) for v in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, converting structs to tuples and timestamps to UTC."""
    return _arrow_to_tuples(df.toArrow())


def evaluate(
    spark: SparkSession, expression: Column, dtype: str, inputs: Iterable
) -> list:
    """Evaluate an expression over column ``x`` and return one result per input."""
    df = create_df(spark, f"x {dtype}", *((value,) for value in inputs))
    return [row[0] for row in collect_rows(df.select(expression.alias("result")))]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def _row_sort_key(row: tuple) -> tuple[str, str]:
    """Sort by non-float values first so that rounding differences do not reorder rows."""
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}, first: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def _run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(sql: str, data_dir: Path) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    return _arrow_to_tuples(_run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = _run_sql(sql, data_dir)
    schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == schema
    ), f"{df.schema.simpleString()} is not {schema}"
    assert_rows_equal(df, _arrow_to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's read schema and filters."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_scan_details(df: DataFrame, label: str) -> list[str]:
    """Return ``ReadSchema``, ``PushedFilters`` or ``PartitionFilters`` of each scan that has it."""
    return re.findall(rf"^{label}: (.*)$", get_physical_plan(df), re.MULTILINE)


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def to_local_path(location: str) -> Path:
    return Path(unquote(urlparse(location).path))


def get_table_path(spark: SparkSession, name: str) -> Path:
    metadata_df = spark.sql(f"DESCRIBE EXTENDED {get_table(spark, name).storage}")
    return to_local_path(metadata_df.where("col_name = 'Location'").first().data_type)


def list_data_files(folder: Path | str) -> list[Path]:
    """List files recursively in sorted order, excluding checksums and success markers."""
    paths = to_local_path(str(folder)).rglob("*")
    return sorted(path for path in paths if path.is_file() and path.name[0] not in "._")


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def inject_column_failure(
    df: DataFrame, name: str, condition: str = "true"
) -> DataFrame:
    """Make column ``name`` raise an error when evaluated on rows matching ``condition``."""
    failing_col = when(expr(condition), raise_error(lit("made to fail"))).otherwise(
        col(name)
    )
    return df.withColumn(name, failing_col)


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Make each task fail on its first attempt, after emitting all of its rows unchanged."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    return df.mapInArrow(fail_first_attempt, df.schema)


def lose_shuffle_output(spark: SparkSession) -> None:
    """Simulate the loss of a host by unregistering all of its shuffle map outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)


@contextmanager
def no_spark_jobs(spark: SparkSession) -> Iterator[None]:
    """Assert that the block starts no Spark jobs, and therefore reads or writes no rows."""
    job_group = unique_name("watched")
    sc = spark.sparkContext
    sc.setJobGroup(job_group, "must stay empty")
    try:
        yield
    finally:
        sc.setJobGroup(unique_name("marker"), "starts after any job of the block")
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(job_group), "the block ran a job"


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
