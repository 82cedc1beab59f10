"""Exact top-k search by inner product, without random access (Fagin, Lotem and Naor, 2001).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is a task
of bounded size. Within a tile, each dimension has a list of candidates sorted by descending
component magnitude, so one ordering serves queries of either sign. The lists are scanned in order.
Scanned entries give each candidate a partial score, and the magnitudes at the scan position bound
the remainder. A query terminates once no upper bound outside its top k exceeds the k-th lower
bound. Exact scores are computed only for the top k, and Spark merges the results of all tiles.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from stowage.llm.batches import sizes_to_offsets, offsets_to_parent_indices

# Scan depths, as fractions of the list length, at which the score bounds are checked.
_SCAN_DEPTH_FRACTIONS = (0.5, 0.75, 0.875, 0.95, 1.0)
_QUERY_BATCH_SIZE = 32
_MAX_TASKS = 2**16
_TILE_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to ``floor(scale * x)``. Return null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query
    never matches its own id. If there are fewer than ``k`` candidates, all are returned. Rows with
    a null id, vector or component are ignored, duplicate rows are dropped, and shorter vectors are
    zero-padded. Distinct vectors that share an id are ranked separately. The job fails if a top-k
    score overflows 64 bits.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_rows
    )
    tile_keys = ["query_block", "candidate_block"]
    # Use several times more partitions than tiles, so few tiles hash to the same partition.
    n_partitions = min(4 * n_query_blocks * n_candidate_blocks, _MAX_TASKS)

    def replicate_to_tiles(
        df: DataFrame, other_block_col: str, n_blocks: int
    ) -> DataFrame:
        block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
        return df.withColumn(other_block_col, block_ids).repartition(
            n_partitions, *tile_keys
        )

    query_groups = replicate_to_tiles(
        queries, "candidate_block", n_candidate_blocks
    ).groupBy(*tile_keys)
    candidate_groups = replicate_to_tiles(
        candidates, "query_block", n_query_blocks
    ).groupBy(*tile_keys)
    matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda q, c: _search_tile(q, c, k), _TILE_RESULT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = matches_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    df: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    n_blocks = max(1, math.ceil(valid_df.count() / block_rows))
    hashed_df = valid_df.distinct().withColumn("hash", xxhash64("vec_id", "vector"))
    return (
        hashed_df.withColumn(block_col, pmod("hash", lit(n_blocks)).cast("int")),
        n_blocks,
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        matches.extend(_iter_top_k_matches(queries, candidates.sort_by("vec_id"), k))
    return pa.table(
        list(np.hstack(matches)), ["query_id", "query_hash", "vec_id", "score"]
    )


def _iter_top_k_matches(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    weights = _to_matrix(queries["vector"])
    vectors = _to_matrix(candidates["vector"])
    n_dims = min(weights.shape[1], vectors.shape[1])
    dtype = _choose_exact_dtype(weights[:, :n_dims], vectors[:, :n_dims])
    weights = weights[:, :n_dims].astype(dtype)
    vectors = vectors[:, :n_dims].astype(dtype)
    query_ids = queries["vec_id"].to_numpy()
    query_hashes = queries["hash"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    segments = build_sorted_lists(vectors)
    for start in range(0, len(weights), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        is_self_match = query_ids[batch, None] == candidate_ids
        for query_idx, candidate_idx in scan_with_early_termination(
            segments, weights[batch], is_self_match, k
        ):
            query_idx = query_idx + start
            scores = (
                (weights[query_idx] * vectors[candidate_idx])
                .sum(axis=1)
                .astype(np.int64)
            )
            yield np.stack(
                [
                    query_ids[query_idx],
                    query_hashes[query_idx],
                    candidate_ids[candidate_idx],
                    scores,
                ]
            )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    sizes = list_array.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    rows = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(sizes), max(1, sizes.max())), np.int64)
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = list_array.flatten().to_numpy()
    return matrix


def _choose_exact_dtype(weights: np.ndarray, vectors: np.ndarray) -> type:
    """Prefer float64, which is fastest and is exact if a score and its tie-breaker fit 53 bits."""
    score_bound = np.abs(weights.astype(float)).max(axis=0) @ np.abs(
        vectors.astype(float)
    ).max(axis=0)
    return np.float64 if (score_bound + 1) * len(vectors) < 2**52 else object


class SortedListSegment(NamedTuple):
    """One depth range of all sorted lists, indexed by dimension and candidate."""

    entries: np.ndarray
    # Upper bound on each entry still unread after this segment: its list's last scanned magnitude.
    unread_bounds: np.ndarray


def build_sorted_lists(vectors: np.ndarray) -> list[SortedListSegment]:
    """Build one list per dimension, sorted by descending magnitude and split into segments."""
    values = vectors.T
    order = np.argsort(-np.abs(values), axis=1, kind="stable")
    depths = np.argsort(order, axis=1)
    magnitudes = np.abs(np.take_along_axis(values, order, axis=1))
    ends = sorted(
        {math.ceil(fraction * len(vectors)) for fraction in _SCAN_DEPTH_FRACTIONS}
    )
    return [
        SortedListSegment(
            np.ascontiguousarray(values * ((start <= depths) & (depths < end))),
            magnitudes[:, end - 1 : end] * (depths >= end),
        )
        for start, end in zip([0, *ends], ends)
    ]


def scan_with_early_termination(
    segments: list[SortedListSegment], weights: np.ndarray, excluded: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each segment, yield the query and candidate indices of the newly final top-k matches.

    ``excluded`` masks the candidates that a query must not match. Bounds are compared as
    ``score * n_candidates - index``, so they are all distinct and ties go to the lower index.
    """
    active_queries = np.arange(excluded.shape[0])
    active_candidates = np.arange(excluded.shape[1])
    dtype = segments[0].entries.dtype
    weights = weights.astype(dtype) * len(active_candidates)
    partial_scores = np.where(excluded, -math.inf, -active_candidates.astype(dtype))
    for segment in segments:
        partial_scores += weights @ segment.entries.take(active_candidates, axis=1)
        unread_bound = np.abs(weights) @ segment.unread_bounds.take(
            active_candidates, axis=1
        )
        lower = partial_scores - unread_bound
        upper = partial_scores + unread_bound
        kth = max(0, len(active_candidates) - k)
        kth_lower = np.partition(lower, kth, axis=1)[:, kth, None]
        is_viable = upper >= np.maximum(kth_lower, np.finfo(float).min)
        is_done = np.count_nonzero(is_viable, axis=1) <= k
        rows, columns = np.nonzero(is_viable[is_done])
        query_idx = active_queries[is_done][rows]
        candidate_idx = active_candidates[columns]
        is_allowed = ~excluded[query_idx, candidate_idx]
        yield query_idx[is_allowed], candidate_idx[is_allowed]
        if is_done.all():
            return
        keep_mask = is_viable[~is_done].any(axis=0)
        active_queries = active_queries[~is_done]
        weights = weights[~is_done]
        active_candidates = active_candidates[keep_mask]
        partial_scores = partial_scores[~is_done].compress(keep_mask, axis=1)
