"""Test context-tree weighting scores against a reference implementation using exact fractions."""

import math
from collections import defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median

from stowage.llm import queries
from stowage.llm.language_model import score_texts, fit_unigram_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    lowered,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    inject_task_failures,
    collect_rows,
)

ROWS = [*((n, generate_text(n, 25, vocabulary=30)) for n in range(12)), *EDGE_CASE_ROWS]


def extract_bit_contexts(text, depth):
    """Yield (earlier bits of the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * depth + lowered(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


@cache
def estimate(zeros, ones):
    numerator = math.prod(
        Fraction(2 * n + 1, 2) for count in (zeros, ones) for n in range(count)
    )
    return Fraction(numerator) / math.factorial(zeros + ones)


def build_reference_scorer(training_texts, depth):
    """Score each bit as the ratio of the root's weighted probability with and without that bit."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        entry for text in training_texts for entry in extract_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted_prob(prefix, node, context=None, bit=None):
        zeros, ones = counts[prefix, node]
        node_prob = estimate(zeros + (bit == 0), ones + (bit == 1))
        if len(node) == depth:
            return node_prob
        path_child = context and context[: len(node) + 1]
        off_path_prob = math.prod(
            weighted_prob(prefix, child)
            for child in children[prefix, node] - {path_child}
        )
        return (
            node_prob
            + off_path_prob
            * (weighted_prob(prefix, path_child, context, bit) if context else 1)
        ) / 2

    return lambda text: sum(
        math.log10(
            weighted_prob(prefix, b"", context, bit) / weighted_prob(prefix, b"")
        )
        for prefix, context, bit in extract_bit_contexts(text, depth)
    )


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(0, 0), (2, 3_000)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, broadcast_bytes
):
    docs = add_conflicting_columns(
        inject_task_failures(documents(spark, ROWS)), "Score", "number", "key"
    )
    docs = docs.withColumn("copy", col("text"))
    scored_df = score_texts(
        docs, col("doc_id") % 3 > 0, depth, broadcast_bytes=broadcast_bytes
    )
    reference_scorer = build_reference_scorer(
        [text for i, text in ROWS if i is not None and i % 3], depth
    )
    assert_rows_equal(scored_df.select("doc_id", "copy"), ROWS)
    assert preserves_conflicting_columns(scored_df)
    metrics_df = scored_df.select("copy", "score", "n_bytes", "bits_per_byte")
    for text, score, n_bytes, bits_per_byte in collect_rows(metrics_df):
        assert score == pytest.approx(reference_scorer(text), rel=1e-8)
        assert n_bytes == len((text or "").encode()) + 1
        assert bits_per_byte == pytest.approx(-score * math.log2(10) / n_bytes)


def test_untrained_model_scores_eight_bits_per_byte_at_any_text_length(spark):
    docs = documents(spark, [(1, "a b " * 1_500_000), (2, None)])
    train_filter = lit(False)
    baseline, train_tokens = fit_unigram_model(docs, train_filter)
    scored_df = score_texts(docs, train_filter, depth=6, beside=[baseline])
    result_df = scored_df.select(
        "n_tokens", "n_known", "base_score", F.round("bits_per_byte", 6)
    )
    assert_rows_equal(result_df, [(3_000_001, 0, 0.0, 8.0), (1, 0, 0.0, 8.0)])
    assert train_tokens == 0


def test_empty_corpus_has_no_scores(spark):
    docs = documents(spark, [])
    assert score_texts(
        docs, lit(True), 1, [fit_unigram_model(docs, lit(True))[0]]
    ).isEmpty()


def test_job_matches_baseline_sql_and_compresses_held_out_texts(spark, sample):
    scored_df = queries.language_model_scores(spark, str(sample))
    assert_matches_sql(
        scored_df.select(scored_df.columns[:6]), queries.WORD_BASELINE_SQL, sample
    )
    assert 1 < scored_df.where("held_out").agg(median("bits_per_byte")).first()[0] < 3
