"""Test top-k search against a brute-force sort of all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stowage.llm import queries
from stowage.llm.top_k import (
    quantize,
    scan_with_early_termination,
    build_sorted_lists,
    top_k_inner_products,
)
from tests.support import assert_matches_sql, assert_rows_equal, evaluate, create_df

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(rows, k):
    valid_rows = {
        (i, tuple(v))
        for i, v in rows
        if i is not None and v is not None and None not in v
    }
    for query_id, query in valid_rows:
        scored = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in valid_rows
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_nearest_vectors_matches_sql(spark, sample):
    result_df = queries.nearest_vectors(spark, str(sample))
    assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, sample)


@pytest.mark.parametrize("k", [3, 100])
def test_blocked_search_matches_brute_force_with_ties_and_edge_cases(spark, k):
    rows = list(enumerate(np.random.default_rng(0).integers(-2, 3, (60, 4)).tolist()))
    rows += [rows[0], (1, [9, 9]), (70, []), (73, [1] * 9)]
    rows += [(71, None), (72, [1, None]), (None, [1])]
    vectors_df = create_df(spark, SCHEMA, *rows).withColumns(
        dict.fromkeys(["score", "hash"], lit("x"))
    )
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df, k, block_rows=25),
        brute_force_top_k(rows, k),
    )


def test_empty_input_or_self_match_only_returns_no_rows(spark):
    df = create_df(spark, SCHEMA, (1, [1]))
    assert top_k_inner_products(df, df, 5).isEmpty()
    assert top_k_inner_products(df, df.limit(0), 5).isEmpty()
    assert top_k_inner_products(df.limit(0), df.limit(0), 5).isEmpty()


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2**31 + n % 2, n]) for n in range(6)]
    vectors_df = create_df(spark, SCHEMA, *rows)
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df, 2), brute_force_top_k(rows, 2)
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.999, -0.001], [math.nan], [-math.inf], [None], None, []]
    actual = evaluate(spark, quantize(col("x"), 64), "ARRAY<FLOAT>", vectors)
    assert actual == [[63, -1], None, None, None, None, []]


@pytest.mark.parametrize("seed", range(30))
def test_early_termination_returns_exact_top_k(seed):
    rng = np.random.default_rng(seed)
    n_vectors, dim, k, max_abs = rng.integers(1, [200, 12, 25, 30])
    vectors, weights = (
        rng.integers(-max_abs, max_abs + 1, (n, dim)) for n in (n_vectors, 9)
    )
    excluded = rng.random((9, n_vectors)) < 0.2
    batches = scan_with_early_termination(
        build_sorted_lists(vectors.astype(float)), weights, excluded, k
    )
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    ranked = np.argsort(-(weights @ vectors.T), axis=1, kind="stable")
    assert actual == sorted(
        (q, c) for q in range(9) for c in ranked[q][~excluded[q, ranked[q]]][:k]
    )


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.vstack([np.full((2, 4), 50.0), np.ones((98, 4))])
    no_exclusions = np.zeros((1, 100), bool)
    batches = scan_with_early_termination(
        build_sorted_lists(vectors), np.ones((1, 4)), no_exclusions, 2
    )
    assert [candidates.tolist() for _, candidates in batches] == [[0, 1]]
