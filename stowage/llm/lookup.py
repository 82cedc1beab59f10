"""Skew-aware lookup of a corpus's words or n-grams in a table that is too large to broadcast.

The hot (most frequent) keys are broadcast, up to a fixed byte limit, and serve nearly all lookups
map-side. The remaining cold keys are resolved with a join. Hot keys are therefore never shuffled,
and the result does not depend on the cutoff between hot and cold keys.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    when,
)

from stowage.llm.batches import (
    SLICE_BYTES,
    to_filtered_list_array,
    map_texts,
    iter_text_slices,
)
from stowage.llm.columns import columns_except, unpack_row, text_or_empty
from stowage.llm.storage import stored

BROADCAST_BYTES = 32 * 2**20

# Maps texts to a flat array of keys (at least one per text) and each text's offset in that array.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class LookupTable(NamedTuple):
    """A materialized table with the frequency (``uses``) and numeric values of each corpus ``key``."""

    keys_of: KeyExtractor
    table: DataFrame

    @property
    def value_types(self) -> dict[str, str]:
        return dict(self.table.drop("key", "uses").dtypes)


def split_hot_keys(
    table: DataFrame, row_bytes: Column, budget_bytes: int, min_uses: int = 1
) -> tuple[pa.Table, DataFrame]:
    """Split ``table`` into hot rows, collected to the driver, and a DataFrame of cold rows.

    Hot rows are those with the most ``uses`` that fit in ``budget_bytes``. The cutoff comes from a
    histogram of at most 504 buckets, which avoids sorting the table. Rows with fewer than
    ``min_uses`` uses are always cold, even if they would fit.
    """
    bucket = when(col("uses") >= min_uses, floor(8 * log2("uses"))).otherwise(-1)
    max_cold_bucket = -1
    for bucket_id, bucket_bytes in sorted(
        table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            max_cold_bucket = bucket_id
            break
    return table.where(bucket > max_cold_bucket).toArrow(), table.where(
        bucket <= max_cold_bucket
    )


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count each ``key`` in all documents (``uses``) and in training documents (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_train_split in (True, False):
                texts = batch["text"].filter(pc.equal(batch["trains"], is_train_split))
                for text_slice in iter_text_slices(texts, 2 * SLICE_BYTES):
                    keys, key_counts = np.unique(
                        extract_keys(texts[text_slice])[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "key": keys,
                            "uses": key_counts,
                            "trained": key_counts * is_train_split,
                        }
                    )

    rows = docs.select(
        text_or_empty().alias("text"), is_training.eqNullSafe(True).alias("trains")
    )
    partial_counts = rows.mapInArrow(
        count_partition, "key long, uses long, trained long"
    ).groupBy("key")
    return partial_counts.agg(
        F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
    )


def sum_lookup_values(
    docs: DataFrame,
    lookups: Sequence[LookupTable],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``text`` with the sum of each lookup value column over the text's keys."""
    hot_lookups = []
    cold_lookups = []
    schema_fields = []
    totals = {}
    for i, lookup in enumerate(lookups):
        value_cols, cold_keys_col = list(lookup.value_types), f"rare_keys_{i}"
        # The row size covers the key, the values and the entry in a task's hash index.
        hot_table, cold_df = split_hot_keys(
            lookup.table, lit(8 * len(value_cols) + 40), broadcast_bytes
        )
        hot_lookups.append(
            (
                lookup.keys_of,
                _broadcast_hot_keys(docs, hot_table, value_cols),
                cold_keys_col,
            )
        )
        cold_lookups.append((cold_df, value_cols, cold_keys_col))
        schema_fields += [
            *(f"{name} double" for name in value_cols),
            f"{cold_keys_col} array<long>",
        ]
        for name, dtype in lookup.value_types.items():
            totals[name] = (col(name) + coalesce(f"rare_{name}", lit(0))).cast(dtype)

    def sum_hot_values(texts: pa.Array) -> dict[str, object]:
        output = {}
        for extract_keys, hot_broadcast, cold_keys_col in hot_lookups:
            keys, offsets = extract_keys(texts)
            index, columns = hot_broadcast.value
            positions = index.get_indexer(keys)
            for name, values in columns.items():
                output[name] = np.add.reduceat(values[positions], offsets[:-1])
            output[cold_keys_col] = to_filtered_list_array(keys, offsets, positions < 0)
        return output

    # The struct of passthrough columns cannot be empty, so add a placeholder for the first total.
    passthrough = struct(
        *columns_except(docs, ["text", *totals]), lit(0).alias(next(iter(totals)))
    )
    rows = docs.select(
        passthrough.alias("row"),
        map_texts(sum_hot_values, ", ".join(schema_fields)).alias("of"),
    )
    # Materialize so that the generated row ids are stable for later tasks, even after executor loss.
    rows = stored(
        rows.select("row", "of.*", monotonically_increasing_id().alias("number"))
    )
    result = rows
    for cold_df, value_cols, cold_keys_col in cold_lookups:
        cold_matches = rows.select("number", explode(cold_keys_col).alias("key")).join(
            cold_df, "key"
        )
        cold_sums = cold_matches.groupBy("number").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
        )
        result = result.join(cold_sums, "number", "left")
    return unpack_row(result, **totals)


def _broadcast_hot_keys(
    docs: DataFrame, hot_table: pa.Table, value_cols: list[str]
) -> Broadcast:
    """Broadcast the key index and value columns. A trailing zero serves missing keys (index -1)."""
    columns = {name: np.append(hot_table[name].to_numpy(), 0.0) for name in value_cols}
    return docs.sparkSession.sparkContext.broadcast(
        (pd.Index(hot_table["key"].to_numpy()), columns)
    )
