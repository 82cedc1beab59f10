"""Deterministic, hash-based train/test splits."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from stowage.sqltext import column

# The ten buckets held out for the test set by default.
HELD_OUT_BUCKETS = (22, 39, 25, 55, 23, 47, 38, 71, 5, 98)

_FRACTION_BITS = 53


def assign_buckets(
    df: DataFrame, key: str, held_out: Collection[int] = HELD_OUT_BUCKETS, seed: int = 0
) -> DataFrame:
    """Add ``bucket``, a uniform value from 0 to 100 rounded to an integer, and ``held_out``.

    The bucket is derived from a hash of the key. A random value could change on every
    recomputation or task retry, leaking test rows into the training set.
    """
    hash_bits = shiftrightunsigned(
        xxhash64(column(key), lit(seed)), 64 - _FRACTION_BITS
    )
    bucket = F.round(hash_bits / float(2**_FRACTION_BITS) * 100).cast("int")
    return df.withColumns({"bucket": bucket, "held_out": bucket.isin(list(held_out))})


def split_holdout(
    bucketed_df: DataFrame, label: str = "label"
) -> tuple[DataFrame, DataFrame]:
    """Return the training set with labels and the test set without them."""
    train_df = bucketed_df.where(~col("held_out"))
    test_df = bucketed_df.where("held_out")
    return train_df.drop("held_out"), test_df.drop("held_out", label)


def with_bucket_sizes(bucketed_df: DataFrame) -> DataFrame:
    """Add ``bucket_rows``. There are at most 101 buckets, so their sizes are safe to broadcast."""
    sizes_df = bucketed_df.groupBy("bucket").agg(count("*").alias("bucket_rows"))
    return bucketed_df.join(broadcast(sizes_df), "bucket")
