"""Mixing sources to target weights by Poisson resampling.

A source's sampling *rate* is its target size in the mixture divided by its actual size. The number
of copies of each document follows a Poisson distribution with that mean. It is drawn by inverse
transform sampling from a hash of the document, so it needs no coordination between tasks and is
deterministic across retries, partitionings and runs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    length,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from stowage.llm.columns import indices, let, unpack_row, pack_row, text_or_empty
from stowage.llm.storage import stored

_MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_SOURCE = 64

# Larger means are split into a sum of Poisson draws, so that exp(-mean) cannot underflow.
_MAX_POISSON_MEAN_PER_DRAW = 64


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    total: float | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per ``source`` with its ``size``, ``target_share`` and sampling ``rate``.

    Shares are proportional to ``weights``, which need not sum to 1; unlisted sources get a share of
    0. Without weights, shares are proportional to ``size ** (1 / temperature)``. Null is treated as
    a regular source. ``size`` is the document size expression and defaults to the character count;
    null and negative sizes count as 0. ``total`` is the expected size of the mixture and defaults
    to the corpus size. The share of a source with size 0 or no documents is redistributed among
    the other sources.
    """
    if temperature <= 0 or (total is not None and not 0 <= total < math.inf):
        raise ValueError(
            "temperature must be positive, and total finite and not negative"
        )
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")
    doc_size = greatest((length("text") if size is None else size).cast("long"), lit(0))
    source_sizes = stored(docs.groupBy("source").agg(F.sum(doc_size).alias("size")))
    max_source_size, corpus_size = source_sizes.agg(
        F.max("size"), F.sum("size")
    ).first()
    if weights is None:
        raw_weight = F.pow(col("size") / (max_source_size or 1), 1 / temperature)
    else:
        raw_weight = _source_weight(weights)
    weight = when(col("size") > 0, raw_weight).otherwise(0.0)
    # Sum as decimals so that the result does not depend on the aggregation order.
    total_weight = float(
        source_sizes.agg(F.sum(weight.cast("decimal(38,24)"))).first()[0] or 1
    )
    share = weight / total_weight
    target_size = share * float((corpus_size or 0) if total is None else total)
    rate = coalesce(try_divide(target_size, "size"), lit(0.0))
    return source_sizes.withColumns({"target_share": share, "rate": rate})


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    max_weight = max(weights.values(), default=0) or 1
    scaled_weights = {
        name: weight / max_weight
        for name, weight in weights.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(scaled_weights)).cast("array<string>"),
        lit(list(scaled_weights.values())).cast("array<double>"),
    )
    fallback_weight = when(
        col("source").isNull(), weights.get(None, 0) / max_weight
    ).otherwise(0.0)
    return coalesce(try_element_at(weight_map, col("source")), fallback_weight)


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return a Poisson-distributed number of copies of each document, in globally random order.

    ``rates`` has one ``rate`` per ``source``; documents from other sources are dropped. The result
    adds ``copy_number``, which distinguishes copies of a document, and is sorted by the added
    ``shuffle_key``. The number of copies depends only on ``seed``, the rate, ``doc_id`` and the
    text, so rows that match on these get the same count. Documents are not partitioned by source.
    """
    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    hashed_docs = docs.select(pack_row(docs), doc_hash.alias("draw"))
    rates = rates.select("source", "rate").where("rate > 0")
    name_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    max_rate, table_bytes = rates.agg(
        F.max("rate"), F.sum(name_bytes + _BYTES_PER_SOURCE)
    ).first()
    if (table_bytes or 0) <= _MAX_BROADCAST_BYTES:
        rates = broadcast(rates)
    n_terms = ceil(col("rate") / _MAX_POISSON_MEAN_PER_DRAW)
    terms = hashed_docs.join(rates, col("row.source").eqNullSafe(col("source"))).select(
        "row",
        "draw",
        n_terms.alias("n_terms"),
        (col("rate") / n_terms).alias("mean"),
        explode(indices(n_terms)).alias("term"),
    )
    if (max_rate or 0) > _MAX_POISSON_MEAN_PER_DRAW:
        terms = terms.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "draw", "term"
        )
    n_copies = poisson_quantile(col("mean"), _hash_to_uniform(xxhash64("draw", "term")))
    copies = terms.withColumn("copy", explode(indices(n_copies)))
    copy_number = col("copy") * col("n_terms") + col("term")
    resampled = unpack_row(
        copies, copy_number=copy_number, shuffle_key=xxhash64(copy_number, "draw")
    )
    return resampled.orderBy("shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    total: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run :func:`resample_documents` with the rates from :func:`compute_source_rates`.

    Empty input produces an empty result.
    """
    return resample_documents(
        docs, compute_source_rates(docs, weights, temperature, total, size), seed
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``."""

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), cdf.alias("cumulative"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * mean / count
        next_state = make_state(count, pmf, acc["cumulative"] + pmf)
        return when(acc["cumulative"] > probability, acc).otherwise(next_state)

    # The tail probability beyond this bound is below double precision.
    counts = sequence(lit(1), (mean + 9 * sqrt(mean) + 12).cast("int"))
    initial_state = make_state(lit(0), exp(-mean), exp(-mean))
    return let(
        aggregate(counts, initial_state, accumulate_cdf),
        lambda final_state: final_state["count"],
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(2**53)
