"""Write sharded tables that share a name prefix, such as one table per year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from stowage.errors import reject
from stowage.folders import list_subfolders
from stowage.operators.conform import conform
from stowage.sinks.commands import writing_partitions
from stowage.sources.external import declare_external

_SHARD_SUFFIX = "shard_suffix"


def write_shards(df: DataFrame, prefix: str, suffix: Column, folder: str) -> list[str]:
    """Create one table per ``suffix`` value, named ``prefix`` plus the value, and return the names.

    The data is written to the new ``folder`` in a single pass, regardless of the number of shards.
    Each shard is an external table over its own subfolder.
    """
    spark, conformed_df = df.sparkSession, conform(df)
    validated_suffix = when(suffix.rlike(r"\A[0-9a-z_]+\z"), suffix).otherwise(
        reject("a table suffix must consist of digits, small letters and underscores")
    )
    with writing_partitions(spark):
        sharded_df = conformed_df.withColumn(_SHARD_SUFFIX, validated_suffix).hint(
            "rebalance", _SHARD_SUFFIX
        )
        sharded_df.write.partitionBy(_SHARD_SUFFIX).parquet(folder)
    table_names = []
    for subfolder in list_subfolders(spark, folder):
        table_names.append(prefix + subfolder.removeprefix(f"{_SHARD_SUFFIX}="))
        declare_external(
            spark, table_names[-1], f"{folder}/{subfolder}", schema=conformed_df.schema
        )
    return table_names
