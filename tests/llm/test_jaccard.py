"""Test Jaccard join links and components against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import size

from stowage.llm import prefix_filter, queries
from stowage.llm.components import connected_components
from stowage.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from stowage.llm.prefix_filter import PrefixIndex
from stowage.llm.storage import Workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowered,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    inject_task_failures,
    create_df,
)


def shingles(text, width):
    words = split_words(lowered(text))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def compute_expected_similarities(rows, width, threshold):
    shingle_sets = {shingles(text, width) for _, text in rows} - {frozenset()}
    pairs = (
        (x, y, Fraction(len(x & y), len(x | y)))
        for x, y in combinations(shingle_sets, 2)
    )
    return [
        (x, y, similarity)
        for x, y, similarity in pairs
        if similarity >= Fraction(str(threshold))
    ]


def min_doc_id(rows):
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


def components(rows, width, threshold):
    """Return, for each row, all rows in its connected component."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = {row_set: {row_set} for row_set in shingle_sets}
    for x, y, _ in compute_expected_similarities(rows, width, threshold):
        groups.update(dict.fromkeys(groups[x] | groups[y], groups[x] | groups[y]))
    return [
        [
            other
            for other, other_set in zip(rows, shingle_sets)
            if (other_set in groups[row_set] if row_set else other == row)
        ]
        for row, row_set in zip(rows, shingle_sets)
    ]


def generate_near_duplicates():
    """Generate chains of small edits so that many pairs fall just above or below any threshold."""
    rng, texts = random.Random(1), []
    for seed in range(25):
        words = generate_text(seed, rng.choice([6, 23, 45, 120]), vocabulary=40).split()
        for _ in range(10):
            texts.append(
                " ".join(words) + rng.choice(["", "", "\nA footer on many pages"])
            )
            pos = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[pos : pos + 1] = generate_text(
                len(texts), rng.randint(1, 2), 40
            ).split()
    long_text = generate_text(99, 30_000)
    texts += [texts[0], texts[0].upper(), long_text, long_text + " and an end"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


ROWS = generate_near_duplicates()


def test_near_duplicate_groups_matches_sql(spark, sample):
    result_df = queries.near_duplicate_groups(spark, str(sample))
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_GROUPS_SQL, sample)


def test_components_are_exact_despite_task_failures(spark):
    expected = [
        (doc_id, len(shingles(text, 4)), min_doc_id(members), len(members))
        for (doc_id, text), members in zip(ROWS, components(ROWS, 4, 0.85))
    ]
    docs = add_conflicting_columns(
        inject_task_failures(documents(spark, ROWS)), "component_id", "owner"
    )
    assert_rows_equal(jaccard_components(docs, 4, 0.85), expected)


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.8), (3, 0.5)])
def test_links_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(prefix_filter, "_POSTINGS_PER_SLICE", 3)
    rows_by_shingles = {}
    for row in ROWS:
        rows_by_shingles.setdefault(shingles(row[1], width), []).append(row)
    expected = [
        (
            *sorted([min_doc_id(rows_by_shingles[x]), min_doc_id(rows_by_shingles[y])]),
            float(similarity),
        )
        for x, y, similarity in compute_expected_similarities(ROWS, width, threshold)
    ]
    assert any(similarity == threshold for *_, similarity in expected)
    links = jaccard_links(documents(spark, ROWS), width, threshold)
    assert_rows_equal(links.pairs, expected)
    expected_membership = [
        (i, min_doc_id(rows) if shingle_set else i)
        for shingle_set, rows in rows_by_shingles.items()
        for i, _ in rows
    ]
    assert_rows_equal(links.membership, expected_membership)


def test_dedup_keeps_one_row_per_component_with_all_columns(spark):
    docs = add_conflicting_columns(documents(spark, ROWS), "turn")
    groups = {frozenset(members) for members in components(ROWS, 5, 0.8)}
    representatives = [
        next(row for row in group if row[0] == min_doc_id(group)) for group in groups
    ]
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, *["extra"] * 4) for row in representatives]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_links(spark, rows):
    assert_rows_equal(
        jaccard_components(documents(spark, rows)), [(i, 0, i, 1) for i, _ in rows]
    )


def test_prefix_extends_over_rare_tokens_and_stops_at_frequent_tokens(spark):
    frequent_tokens = list(range(1000, 1015))
    token_sets = (
        [[*range(20)]] * 2
        + [[*range(100, 105), *frequent_tokens]] * 2
        + [frequent_tokens] * 500
    )
    df = create_df(spark, "node BIGINT, tokens ARRAY<BIGINT>", *enumerate(token_sets))
    with Workspace(spark) as workspace:
        index = PrefixIndex(
            workspace, df.withColumn("size", size("tokens")), Fraction(4, 5)
        )
        matches = dict(index.prefixes.select("node", "matches").collect())
    assert matches[0] > matches[2] == 1


def test_long_shuffled_chain_and_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 200)), (7, 7)]
    with Workspace(spark) as workspace:
        roots_df = connected_components(
            workspace, create_df(spark, "a BIGINT, b BIGINT", *edges)
        )
        expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
            [*range(101, 200), 999], 100
        )
        assert_rows_equal(roots_df, expected.items())
