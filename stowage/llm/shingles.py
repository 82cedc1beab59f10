"""Shingle set construction and the first pass of the prefix filter.

Shingles unique to one document sort first in frequency order. If they fill a document's entire
prefix, it cannot match any other document, which is true for most of a corpus. This module counts
them with one compact shuffle, so only the remaining documents' sets need to be stored and indexed.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    to_json,
    when,
    xxhash64,
)

from stowage.llm.batches import (
    SLICE_BYTES,
    to_string_array,
    to_filtered_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    raw_bytes,
    split_words,
    iter_text_slices,
)
from stowage.llm.columns import document_key, text_or_empty, with_struct_fields
from stowage.llm.storage import Workspace

# A task processes one bucket at a time, so the bucket size alone bounds its memory usage.
_TEXT_BYTES_PER_BUCKET = 2**24
_MAX_TASKS = 2**17

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sentinel owner for a shingle that a task has already seen in multiple documents.
_MULTIPLE_OWNERS = 0


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or
    none if it is empty.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    offsets = sizes_to_offsets(np.maximum(n_words - width + 1, np.minimum(n_words, 1)))
    pad_offsets = np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(words.codes) + len(texts) * (width - 1), np.uint64)
    padded[np.arange(len(words.codes)) + np.repeat(pad_offsets, n_words)] = (
        words.hashes().view(np.uint64)
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        window_hashes = (
            window_hashes + padded[step : step + len(window_hashes)]
        ) * _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)
    shifts = np.repeat(
        words.offsets[:-1] + pad_offsets - offsets[:-1], np.diff(offsets)
    )
    hashes = window_hashes[np.arange(offsets[-1]) + shifts].view(np.int64)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = _differs_from_previous(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], sizes_to_offsets(is_first)[offsets]


def build_prefiltered_sets(
    workspace: Workspace, docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, 128-bit ``set_id`` and ``shingles``.

    Identical sets share an id, except that empty sets never match each other. ``shingles`` is left
    empty for documents that cannot match any other, and for most duplicates of a set.
    """
    keyed_df = docs.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    keyed_df = keyed_df.withColumn("owner", xxhash64("document"))
    counts_df = workspace.store(
        _count_unshared_shingles(keyed_df.select("owner", "text"), width)
    )

    @arrow_udf("struct<set_id: string, n_shingles: long, shingles: array<long>>")
    def prefilter_udf(texts: pa.Array, unshared_counts: pa.Array) -> pa.Array:
        batches = [
            _prefilter_batch(texts[s], unshared_counts[s], width, threshold)
            for s in iter_text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    joined_df = keyed_df.join(counts_df, "owner", "left")
    sets_df = with_struct_fields(
        joined_df, prefilter_udf("text", coalesce("unshared", lit(0)))
    )
    set_id = when(col("n_shingles") > 0, col("set_id")).otherwise(to_json("document"))
    return workspace.store(
        sets_df.select("document", "n_shingles", set_id.alias("set_id"), "shingles")
    )


def _prefilter_batch(
    texts: pa.Array, unshared_counts: pa.Array, width: int, threshold: Fraction
) -> pa.RecordBatch:
    hashes, offsets = hash_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    set_ids = [
        xxhash.xxh3_128_hexdigest(hashes[start:end]) for start, end in pairwise(offsets)
    ]
    keep_mask = np.zeros(len(set_ids), bool)
    keep_mask[np.unique(set_ids, return_index=True)[1]] = True
    keep_mask &= (
        sizes - unshared_counts.to_numpy()
    ) * threshold.denominator >= sizes * threshold.numerator
    shingles = to_filtered_list_array(hashes, offsets, np.repeat(keep_mask, sizes))
    return pa.record_batch(
        {"set_id": set_ids, "n_shingles": sizes, "shingles": shingles}
    )


def _count_unshared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return, per ``owner``, a lower bound on the number of shingles unique to that document.

    Shingles are shuffled in packed batches, as a bucket number and a 32-bit fingerprint. Colliding
    shingles are treated as shared, which can only keep extra candidates. A task emits each shingle
    once per slice of texts, regardless of how many of those texts contain it.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, text_bytes // _TEXT_BYTES_PER_BUCKET + 1)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                yield _partition_shingles(
                    batch["owner"][text_slice],
                    batch["text"][text_slice],
                    width,
                    n_buckets,
                )

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        return parcels.repartition(min(2 * n_buckets, _MAX_TASKS), "bucket").groupBy(
            "bucket"
        )

    grouped_shingles = group_by_bucket(
        docs.mapInArrow(partition_batches, "bucket long, marks binary, owners binary")
    )
    partial_counts_df = grouped_shingles.applyInArrow(
        lambda parcels: _count_unshared_in_bucket(parcels, n_buckets),
        "bucket long, owners binary, counts binary",
    )
    return group_by_bucket(partial_counts_df).applyInArrow(
        _sum_unshared_counts, "owner long, unshared long"
    )


def _partition_shingles(
    owners: pa.Array, texts: pa.Array, width: int, n_buckets: int
) -> pa.RecordBatch:
    hashes, offsets = hash_shingle_sets(texts, width)
    owners = owners.to_numpy()[offsets_to_parent_indices(offsets)]
    order = np.argsort(hashes)
    is_first = _differs_from_previous(hashes[order])
    owners[order[~_is_singleton(is_first)]] = _MULTIPLE_OWNERS
    keep_mask = np.empty(len(hashes), bool)
    keep_mask[order] = is_first
    hashes = hashes[keep_mask]
    owners = owners[keep_mask]
    return _pack_by_bucket(
        (hashes >> 32) % n_buckets, marks=hashes.astype(np.int32), owners=owners
    )


def _count_unshared_in_bucket(parcels: pa.Table, n_buckets: int) -> pa.Table:
    fingerprints = _unpack_column(parcels["marks"], np.int32)
    owners = _unpack_column(parcels["owners"], np.int64)
    order = np.argsort(fingerprints)
    singleton_owners = owners[
        order[_is_singleton(_differs_from_previous(fingerprints[order]))]
    ]
    owners, counts = np.unique(
        singleton_owners[singleton_owners != _MULTIPLE_OWNERS], return_counts=True
    )
    return pa.table(
        _pack_by_bucket(
            owners % n_buckets, owners=owners, counts=counts.astype(np.int32)
        )
    )


def _sum_unshared_counts(parcels: pa.Table) -> pa.Table:
    owners, owner_indices = np.unique(
        _unpack_column(parcels["owners"], np.int64), return_inverse=True
    )
    totals = np.bincount(owner_indices, _unpack_column(parcels["counts"], np.int32))
    return pa.table({"owner": owners, "unshared": totals.astype(np.int64)})


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with its values from each column packed as bytes."""
    # A stable sort keeps equal owners adjacent, so they compress well in the shuffle.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(_differs_from_previous(buckets[order]))
    offsets = np.append(starts, len(order))
    packed = {
        name: to_string_array(values[order], offsets * values.itemsize).view(
            pa.binary()
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **packed})


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return raw_bytes(column.combine_chunks())[0].view(dtype)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _is_singleton(is_first: np.ndarray) -> np.ndarray:
    return is_first & np.roll(is_first, -1)
