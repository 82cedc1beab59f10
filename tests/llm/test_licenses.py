"""Test the indexed license scan against brute-force matching of every template at every position."""

import random
import re

import pytest

from stowage.llm import queries
from stowage.llm.license_templates import LICENSE_WORD, TEMPLATES, Template
from stowage.llm.licenses import license_word_idf, scan_licenses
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
    get_physical_plan,
    collect_rows,
    count_shuffles,
)


def find_expected_licenses(text, slack=20):
    words = re.findall(LICENSE_WORD, lowered(text))
    matches = []
    for template in TEMPLATES:
        anchor, *other_phrases = template.key_phrases
        for pos in range(len(words)):
            if tuple(words[pos : pos + len(anchor.words)]) == anchor.words:
                start = pos - anchor.offset
                window = " ".join(
                    words[max(0, start - slack) : start + len(template.words) + slack]
                )
                if all(
                    f" {' '.join(phrase.words)} " in f" {window} "
                    for phrase in other_phrases
                ):
                    matches.append((pos, " ".join(anchor.words), template.label))
    return (
        len(words),
        [pos for pos, *_ in sorted(matches)],
        [label for *_, label in sorted(matches)],
    )


def test_license_report_matches_sql_and_extends_baseline_labels(spark, sample):
    report_df = queries.license_report(spark, str(sample))
    assert_matches_sql(
        report_df.select(report_df.columns[:6]),
        queries.BASE_LICENSE_PHRASES_SQL,
        sample,
    )
    rows = collect_rows(report_df.select("base_labels", "labels", "score").distinct())
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for base_labels, labels, _ in rows
    )
    assert all(0 < score <= 1 if labels else score == 0 for _, labels, score in rows)
    assert ("", "gpl-3", 1.0) in rows


def test_locates_complete_truncated_and_repeated_notices(spark):
    rng = random.Random(0)
    notices = [template.text for template in TEMPLATES]
    truncated = [
        text[rng.randrange(20) : -rng.randrange(1, 20)] for text in notices * 2
    ]
    texts = [
        *notices,
        *truncated,
        "\n".join(truncated).upper(),
        "cc by cc by nc CC-BY-NC",
        "by nc",
        "cc by",
    ]
    texts += [
        f"{generate_text(1, 50_000)} under\nthe_MIT (license)",
        "under the mİt license",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scanned_df = scan_licenses(
        add_conflicting_columns(documents(spark, rows), "Notices", "word")
    )
    result_df = scanned_df.select(
        "doc_id", "n_words", "notices.first_word", "notices.label"
    )
    assert_rows_equal(
        result_df, [(doc_id, *find_expected_licenses(text)) for doc_id, text in rows]
    )
    assert preserves_conflicting_columns(scanned_df)
    assert not count_shuffles(scanned_df) and "Python" not in get_physical_plan(
        scanned_df
    )


def test_keep_text_false_reads_input_once_and_returns_same_scores(spark, folder):
    # The toy license is synthetic, and the notices are deliberately truncated and scrambled.
    templates = [*TEMPLATES, Template("toy", "une {licence ÉTÉ libre} sans {garantie}")]
    notices = [template.text for template in templates]
    texts = [*notices, *(text[7:-9] for text in notices), "licence été libre garantie"]
    texts += [
        "cc x by nc",
        "nc by cc",
        f"{generate_text(1, 300)} under the MIT license {generate_text(2, 300)}",
    ]
    input_df = documents(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, notices[0])] * 2]
    )
    add_conflicting_columns(input_df, "Notices", "outline", "present").write.parquet(
        folder
    )
    docs = spark.read.parquet(folder)
    scanned_df = scan_licenses(docs, templates, keep_text=False)
    expected_df = scan_licenses(docs, templates).drop("text")
    assert scanned_df.dtypes == expected_df.dtypes
    assert_rows_equal(scanned_df, collect_rows(expected_df))
    assert set(scanned_df.inputFiles()).isdisjoint(
        docs.inputFiles()
    ) and not count_shuffles(scanned_df)
    assert scan_licenses(documents(spark, []), keep_text=False).isEmpty()


def test_only_ascii_separators_split_words_and_regex_has_no_ranges(spark):
    # Synthetic notices, each with a different character between its words.
    characters = [*map(chr, range(0x180)), "\u212a", "\u2028", "\ufffd", "😀"]
    rows = [(ord(char), char.join(["CC", "by", "nc"])) for char in characters]
    scanned_df = scan_licenses(
        documents(spark, [*rows, *rows, (None, None), (None, "")])
    )
    expected = [
        (
            (ord(c), 3, ["cc-by-nc"])
            if c.isascii() and not c.isalnum()
            else (ord(c), 1, [])
        )
        for c in characters
    ]
    result_df = scanned_df.select("doc_id", "n_words", "notices.label")
    assert_rows_equal(result_df, [*expected, (None, 0, [])] * 2)
    (separators,) = set(re.findall(r"\[\^(.*?)\]\+", get_physical_plan(scanned_df)))
    assert "-" not in separators


def test_key_phrases_may_shift_within_slack_and_scores_are_idf_weighted(spark):
    # Synthetic license for this test.
    template = Template("toy", "the {toy licence} allows play {without warranty}")
    texts = [
        "the toy licence allows play without warranty",
        "a toy licence allows play without warranty the",
        "the toy licence allows work without warranty",
        "the toy licence allows play in parks without warranty",
        "the toy licence allows play in all the parks without warranty",
        "the licence toy allows play without warranty",
        *["the"] * 20,
    ]
    docs = documents(spark, enumerate(texts))
    idf = license_word_idf(docs, [template])
    scanned_df = scan_licenses(docs, [template], idf, slack_words=2).orderBy("doc_id")
    scores = [
        doc_scores for (doc_scores,) in collect_rows(scanned_df.select("notices.score"))
    ]
    exact, common_changed, rare_changed, shifted, beyond_slack, swapped = scores[:6]
    assert (
        [1.0]
        == exact
        > common_changed
        > rare_changed
        > shifted
        > beyond_slack
        == swapped
        == []
    )


def test_empty_corpus_has_no_notices_and_template_requires_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrases"):
        Template("vague", "no braces here")
