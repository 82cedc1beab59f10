"""Test line deduplication against a brute-force reference that extends every pair of equal lines."""

import random
from itertools import pairwise

import pytest

from stowage.jobs.dataset import source
from stowage.llm import queries
from stowage.llm.line_dedup import drop_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


def compute_expected_line_dedup(rows, min_lines, min_words):
    results, seen_suffixes = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        line_numbers = [i for i, line in enumerate(lines) if split_words(line)]
        nonblank_lines, removed = [lines[i] for i in line_numbers], set()
        for start, line in enumerate(nonblank_lines):
            for suffix in seen_suffixes.setdefault(line, []):
                pairs = zip([*nonblank_lines[start:], 0], [*suffix, 1])
                run_length = next(
                    n for n, (left, right) in enumerate(pairs) if left != right
                )
                n_words = len(
                    split_words(" ".join(nonblank_lines[start : start + run_length]))
                )
                if run_length >= min_lines or n_words >= min_words:
                    removed.update(line_numbers[start : start + run_length])
            seen_suffixes[line].append(nonblank_lines[start:])
        for before, after in pairwise(line_numbers):
            removed.update(range(before, after) if {before, after} <= removed else ())
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed))
    return [results[row] for row in rows]


def outcome(deduped_df):
    return deduped_df.select("doc_id", "text", "n_removed_lines")


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (5, 8)])
def test_random_corpora_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        *(
            generate_text(n, size)
            for n, size in enumerate([1, 1, 1, 2, 3, 5, 30, 49, 50])
        ),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    rows += [rows[5], (None, rows[6][1]), *EDGE_CASE_ROWS]
    docs = add_conflicting_columns(documents(spark, rows), "runs", "N_Removed_Lines")
    deduped_df = drop_repeated_runs(docs, min_lines, min_words)
    assert_rows_equal(
        outcome(deduped_df), compute_expected_line_dedup(rows, min_lines, min_words)
    )
    assert preserves_conflicting_columns(deduped_df)


def test_job_matches_brute_force_without_python_udfs(spark, sample):
    rows = collect_rows(
        source(spark, str(sample), "documents").select("doc_id", "text")
    )
    deduped_df = queries.deduplicated_lines(spark, str(sample))
    assert_rows_equal(outcome(deduped_df), compute_expected_line_dedup(rows, 3, 50))
    assert "Python" not in get_physical_plan(deduped_df)


def test_very_long_run_is_reported_as_single_run(spark):
    long_text = "\n".join(map(str, range(60_000)))
    docs = documents(
        spark,
        [(2, f"head\n{long_text}\ntail"), (1, long_text), (3, "again\n" * 20_000)],
    )
    expected = [
        (1, long_text, []),
        (2, "head\ntail", [(1, 60_000)]),
        (3, "again\n", [(1, 19_999)]),
    ]
    assert_rows_equal(drop_repeated_runs(docs).drop("n_removed_lines"), expected)


def test_empty_corpus_returns_no_rows(spark):
    assert drop_repeated_runs(documents(spark, [])).isEmpty()
