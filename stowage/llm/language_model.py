"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted bit by bit, and each of the 255 possible binary decisions has its own context
tree over the preceding bytes. Every node holds a Krichevsky-Trofimov estimate, which is mixed in
equal parts with the product of its children. The root is therefore a mixture over all prunings of
the tree, in which deep contexts contribute only where the training data supports them.

The trees are stored as one table per depth and grow with the corpus. A node has at most 256
children, so neither the bottom-up aggregations nor the top-down joins have skewed keys. Counts are
fixed during scoring, so a byte's code length depends only on its context and is computed once per
context.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log10,
    log1p,
    sequence,
    when,
    zeroifnull,
)

from stowage.llm.batches import raw_bytes, split_words
from stowage.llm.lookup import (
    BROADCAST_BYTES,
    LookupTable,
    count_keys,
    sum_lookup_values,
)
from stowage.llm.storage import Workspace, stored

MAX_DEPTH = 6

# This byte never occurs in UTF-8. It pads the start of a text and is predicted as its end marker.
_BOUNDARY_BYTE = b"\xff"
_END_TOKEN = 0


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    beside: Sequence[LookupTable] = (),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    ``text`` is replaced by ``score``, the log10 probability of its ASCII-lowercased bytes plus the
    end marker; ``n_bytes``, which includes the end marker; and ``bits_per_byte``. Contexts are up
    to ``depth`` bytes long. Totals for any additional models in ``beside`` are computed in the same
    pass.

    Null text is treated as empty and a null condition as false. Duplicate rows are each used for
    training and each scored. With no training rows, every byte costs eight bits.
    """
    models = [fit_context_tree_model(docs, is_training, depth), *beside]
    bits_per_byte = -col("score") * math.log2(10) / col("n_bytes")
    return sum_lookup_values(docs, models, broadcast_bytes).withColumn(
        "bits_per_byte", bits_per_byte
    )


def fit_context_tree_model(
    docs: DataFrame, is_training: Column, depth: int
) -> LookupTable:
    """Fit the model and return a lookup table of ``score`` per (context, byte) pair in ``docs``."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    key_fn = partial(_byte_context_keys, depth=depth)
    with Workspace(docs.sparkSession) as workspace:
        decisions = _expand_bit_decisions(
            workspace.store(count_keys(docs, key_fn, is_training))
        )
        leaves = _predict_leaf_probabilities(
            _compute_level_weights(workspace, decisions, depth)
        )
        bit_probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
        grouped_by_key = decisions.join(leaves, "node").groupBy("key", "uses")
        table = stored(grouped_by_key.agg(F.sum(log10(bit_probability)).alias("score")))
    return LookupTable(key_fn, table.withColumn("n_bytes", lit(1).cast("long")))


def fit_unigram_model(docs: DataFrame, is_training: Column) -> tuple[LookupTable, int]:
    """Fit a unigram baseline and return it with the number of training tokens.

    Tokens are the lowercased words plus one end token per text. The model provides ``n_tokens``,
    ``n_known`` and ``base_score``, the log10 probability with additive smoothing of 0.5 over the
    training vocabulary plus one out-of-vocabulary token.
    """
    counts = stored(count_keys(docs, _unigram_keys, is_training))
    train_count = col("trained")
    n_train_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum(train_count)), count_if(train_count > 0)
    ).first()
    table = counts.select(
        "key",
        "uses",
        lit(1).cast("long").alias("n_tokens"),
        (train_count > 0).cast("long").alias("n_known"),
        log10((train_count + 0.5) / (n_train_tokens + 0.5 * (vocab_size + 1))).alias(
            "base_score"
        ),
    )
    return LookupTable(_unigram_keys, table), n_train_tokens


def _unigram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    keys = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)
    return keys, words.offsets + np.arange(len(texts) + 1)


def _byte_context_keys(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each byte and end marker as an integer key with its context in the high-order bytes."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(_BOUNDARY_BYTE * 7, lowercased, _BOUNDARY_BYTE, b"")
    )
    sliding_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    padding_window_indices = (offsets[1:-1, None] - np.arange(1, 8)).ravel()
    keys = np.delete(sliding_windows & _context_mask(depth), padding_window_indices)
    return keys, offsets - 7 * np.arange(len(offsets))


def _context_mask(depth: int) -> int:
    """Return a bitmask for the low byte (a key's byte or node's decision) and ``depth`` context bytes."""
    return 256 ** (depth + 1) - 1


def _expand_bit_decisions(counts: DataFrame) -> DataFrame:
    """Explode each key into eight rows, one per bit.

    ``node`` is the key with its low byte replaced by a leading 1 and the bits decided so far.
    """
    exploded = counts.withColumn("shift", explode(sequence(lit(7), lit(0))))
    return exploded.select(
        *counts.columns,
        expr("(key & ~255) | shiftright(256 | (key & 255), shift + 1)").alias("node"),
        expr("shiftright(key, shift) & 1").alias("bit"),
    )


def _compute_level_weights(
    workspace: Workspace, decisions: DataFrame, depth: int
) -> list[DataFrame]:
    """Return each level, roots first, with node counts and the posterior stopping ``weight``."""
    bit, train_count = col("bit"), col("trained")
    log_estimate = _log_kt_estimate(col("zeros"), col("ones"))
    leaves = decisions.groupBy("node").agg(
        F.sum(train_count * (1 - bit)).alias("zeros"),
        F.sum(train_count * bit).alias("ones"),
    )
    levels = [
        workspace.store(
            leaves.withColumns({"weighted": log_estimate, "weight": lit(1.0)})
        )
    ]
    log_p_node = col("own")
    log_p_children = col("split")
    log_sum_exp = greatest(log_p_node, log_p_children) + log1p(
        exp(-F.abs(log_p_node - log_p_children))
    )
    for parent_depth in reversed(range(depth)):
        nodes = levels[-1].groupBy(
            col("node").bitwiseAND(_context_mask(parent_depth)).alias("node")
        )
        nodes = nodes.agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("split"),
        )
        mixture_cols = {
            "weighted": log_sum_exp - math.log(2),
            "weight": 1 / (1 + exp(log_p_children - log_p_node)),
        }
        nodes = nodes.withColumn("own", log_estimate).withColumns(mixture_cols)
        levels.append(workspace.store(nodes.drop("own", "split")))
    return levels[::-1]


def _predict_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf's ``zero`` and ``one`` probabilities, mixed along its path from the root."""

    def accumulate_level(nodes: DataFrame) -> DataFrame:
        scale = col("rest") * col("weight") / (col("zeros") + col("ones") + 1)
        return nodes.select(
            "node",
            (col("zero") + scale * (col("zeros") + 0.5)).alias("zero"),
            (col("one") + scale * (col("ones") + 0.5)).alias("one"),
            (col("rest") * (1 - col("weight"))).alias("rest"),
        )

    initial_state = {"zero": lit(0.0), "one": lit(0.0), "rest": lit(1.0)}
    probabilities = accumulate_level(levels[0].withColumns(initial_state))
    for parent_depth, level in enumerate(levels[1:]):
        nodes = level.withColumn(
            "parent", col("node").bitwiseAND(_context_mask(parent_depth))
        )
        probabilities = accumulate_level(
            nodes.join(probabilities.withColumnRenamed("node", "parent"), "parent")
        )
    return probabilities


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, accurate to about 12 digits."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    log_gamma_z = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + series
    return log_gamma_z - log(math.prod((x + i for i in range(1, 8)), start=x))
