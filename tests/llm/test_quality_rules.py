"""Test quality metrics, and that policies and ablations need only the precomputed rule results."""

from collections import Counter

import pytest

from stowage.jobs.dataset import source
from stowage.llm import queries
from stowage.llm.quality_rules import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    Policy,
    Rule,
    compute_ablations,
    apply_policy,
    build_rule_results,
    evaluate_rules,
    filter_by_policy,
    measure,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    count_shuffles,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(0, 60)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_sql_and_rejects_only_low_quality_or_baseline_failures(
    spark, sample
):
    verdicts_df = queries.rule_verdicts(spark, str(sample))
    assert_matches_sql(verdicts_df, queries.RULE_VERDICTS_SQL, sample)
    labelled_df = verdicts_df.join(source(spark, str(sample), "labels"), "doc_id")
    assert labelled_df.where("kept != (quality = 1 AND NOT base_failed)").isEmpty()


def test_metrics_match_reference(spark):
    texts = [generate_text(seed, seed, vocabulary=3) for seed in range(60)]
    texts += [
        "a " * 5,
        "a " * 6,
        "x\n\nx\n \n \nx \nx\r\nx",
        "#*$%&|<>!",
        generate_text(1, 150_000, 12),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics_df = measure(add_conflicting_columns(documents(spark, rows), "N_Words"))
    assert_rows_equal(
        metrics_df.select("doc_id", *BASE_METRICS),
        [(i, *compute_expected_metrics(text)) for i, text in rows],
    )
    assert preserves_conflicting_columns(metrics_df)


def test_each_policy_applies_its_rules_to_shared_rule_results(spark):
    texts = [
        CLEAN_TEXT,
        generate_text(0, 20),
        CLEAN_TEXT.upper(),
        CLEAN_TEXT.replace(" ", " | "),
        f"{CLEAN_TEXT} " * 2,
        None,
    ]
    rule_results_df = build_rule_results(documents(spark, enumerate(texts)))
    assert "text" not in rule_results_df.columns
    for policy, expected_ids in (
        (MINIMAL, [0, 1, 2, 3]),
        (STANDARD, [0, 1]),
        (STRICT, [0]),
    ):
        assert_rows_equal(
            apply_policy(rule_results_df, policy).where("kept").select("doc_id"),
            zip(expected_ids),
        )
    failed_rules = dict(
        collect_rows(apply_policy(rule_results_df).select("doc_id", "broken_rules"))
    )
    assert failed_rules[0] == []
    assert [failed_rules[n] for n in (2, 3, 5)] == [
        ["shouting"],
        ["many_symbols"],
        ["too_few_words"],
    ]


def test_ablations_count_rows_rejected_solely_by_each_rule(spark):
    rows = [(0b000, 1), (0b001, 2), (0b001, 4), (0b011, 8), (0b111, 16), (0b1010, 32)]
    rule_results_df = create_df(spark, "failed_bits BIGINT, n_words BIGINT", *rows)
    policy = Policy("trial", RULES[:3])
    expected = [
        (0, 4, 2, 6, 0, 0b110),
        (1, 3, 1, 32, 0, 0b101),
        (2, 1, 0, 0, 0b011, 0b011),
    ]
    assert_rows_equal(
        compute_ablations(rule_results_df, policy).drop("policy_version", "rule"),
        expected,
    )
    assert_rows_equal(
        compute_ablations(rule_results_df.limit(0), policy).select("n_failed"),
        [(0,)] * 3,
    )


def test_ablation_job_reports_every_standard_rule(spark, sample):
    report = dict(
        collect_rows(
            queries.rule_ablations(spark, str(sample)).select("rule", "n_rescued")
        )
    )
    assert list(report) == [rule.name for rule in STANDARD.rules]
    assert report["many_symbols"] > 0


def test_filter_computes_metrics_once_in_jvm_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), *EDGE_CASE_ROWS]),
        "failed_bits",
    )
    filtered_df = filter_by_policy(docs)
    assert_rows_equal(filtered_df, [(1, CLEAN_TEXT, *["extra"] * 4)] * 2)
    plan = get_physical_plan(filter_by_policy(docs))
    assert (
        plan.count("regexp_replace") == 2
        and "Python" not in plan
        and not count_shuffles(filtered_df)
    )
    assert filter_by_policy(docs.limit(0)).isEmpty()


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="same bit"):
        evaluate_rules(documents(spark, []), [*RULES, Rule(0, "again", "true")])
