"""Helpers for reading the jobs' source tables and splitting them into ingestion batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from stowage.functions.predicates import compare
from stowage.scratch import scratch_table
from stowage.sources.external import declare_external

TRIPS_CUTOFF = datetime(2020, 7, 1)
CRAWL_CUTOFF = date(2020, 5, 1)

IS_EARLY_TRIP_SQL = "received_at < TIMESTAMPTZ '2020-07-01 00:00:00+00'"


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from Parquet."""
    return spark.read.parquet(source_path(data_dir, name))


def register_source_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a source as an external table and return its catalog name. No data is copied."""
    table = scratch_table(spark, name)
    declare_external(spark, table, source_path(data_dir, name))
    return table


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into rows where ``condition`` is true and rows where it is false or null."""
    return df.where(condition), df.where(~condition | condition.isNull())


def split_trip_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those received before July 2020 and those received later."""
    trips = source(spark, data_dir, "bike_trips")
    is_early = compare("received_at", "<", TRIPS_CUTOFF)
    return trips.where(is_early), trips.where(~is_early)


def split_people_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``people`` into the initial load and all subsequent loads."""
    people = source(spark, data_dir, "people")
    return people.where("load_no = 1"), people.where("load_no != 1")


def split_package_crawls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split package versions into those crawled before May 2020 and those crawled later."""
    packages = source(spark, data_dir, "packages")
    is_early = compare("crawled_on", "<", CRAWL_CUTOFF)
    return packages.where(is_early), packages.where(~is_early)


def build_run_log(
    spark: SparkSession, schema: str, steps: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame of per-step results from literals, so no Python worker is needed."""
    fields = StructType.fromDDL(schema).fields
    structs = (
        struct(
            *(
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(step, fields)
            )
        )
        for step in steps
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
