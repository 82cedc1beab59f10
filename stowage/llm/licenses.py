"""License detection with a positional inverted index of rare words, using only DataFrame functions.

Each template is indexed by the words in its first key phrase with the highest inverse document
frequency (IDF) in the corpus. A posting holds the template id and the word's offset within it.
Document words are looked up in the index, and each matching posting votes for a template start
position. Key phrases are verified only at positions where all of a template's postings agree.
Because key phrases are mandatory, the index prunes candidates without causing false negatives.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stowage.llm.columns import (
    ascii_lower,
    indices,
    let,
    matches,
    text_or_empty,
    with_struct_fields,
)
from stowage.llm.license_templates import LICENSE_WORD, TEMPLATES, Template
from stowage.llm.storage import stored

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string, n_postings: int, words: array<string>, weights: array<double>,
    anchor: string, anchor_offset: int, anchor_size: int, other_phrases: array<string>>>"""


def license_word_idf(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Compute the smoothed IDF over all documents, for the template vocabulary only."""
    vocabulary = _build_vocabulary(templates)
    matched_words = _distinct_vocabulary_words(_words(), vocabulary)
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    occurrences = docs.select(explode(array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(occurrences.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
    rare_words: int = 2,
    slack_words: int = 20,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words`` and the license ``notices`` found in each text, ordered by position.

    Each notice has ``first_word`` (the zero-based start of the first key phrase), that ``phrase``,
    the template's ``label``, and a ``score``: the IDF-weighted fraction of template words found at
    their expected positions. The remaining key phrases may be shifted by up to ``slack_words``.
    Matching ignores case, ASCII punctuation and line breaks.

    Each template is indexed by ``rare_words`` words. Computing ``idf`` takes a pass over ``docs``
    unless it is supplied from an earlier scan; it affects scores and speed, but not which notices
    are found. Rows are scanned without a shuffle, and duplicates get the same result. Null or
    empty text yields no words or notices.

    If ``keep_text`` is false, ``text`` is dropped from the result. Each text is then read and
    tokenized only once, and a compact summary is materialized for both the IDF pass and the scan.
    """
    if not templates or rare_words < 1 or slack_words < 0:
        raise ValueError("a scan needs templates, rare_words >= 1 and slack_words >= 0")
    corpus = docs
    if not keep_text:
        docs = stored(docs.withColumn("text", _summarize_text(templates)))
        corpus = docs.select(col("text.present").alias("text"))
    idf = license_word_idf(corpus, templates) if idf is None else idf
    postings, entries = _build_inverted_index(templates, idf, rare_words)
    index = _nested_literal(postings, _POSTINGS_TYPE)
    template_metadata = _nested_literal(entries, _TEMPLATES_TYPE)

    def scan_words(words: Column, n_words: Column) -> Column:
        hit_positions = F.filter(
            indices(size(words)), lambda i: words[i].isin(list(postings))
        )
        votes = transform(
            hit_positions, lambda i: _postings_to_votes(index[words[i]], i)
        )
        candidates = let(
            sort_array(flatten(votes)),
            lambda sorted_votes: _intersect_postings(sorted_votes, template_metadata),
        )
        notices = transform(
            candidates,
            lambda candidate: _verified(
                words,
                template_metadata[candidate["template"]],
                candidate["start"],
                slack_words,
            ),
        )
        verified_notices = sort_array(
            F.filter(notices, lambda notice: notice.isNotNull())
        )
        return struct(
            n_words.cast("long").alias("n_words"), verified_notices.alias("notices")
        )

    if keep_text:
        return with_struct_fields(
            docs, let(_words(), lambda words: scan_words(words, size(words)))
        )
    masked_words = split("text.outline", " ")
    n_words = col("text.n_words")
    return with_struct_fields(
        docs, let(masked_words, partial(scan_words, n_words=n_words))
    ).drop("text")


def _words() -> Column:
    return matches(ascii_lower(text_or_empty()), LICENSE_WORD)


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({word for template in templates for word in template.words})


def _distinct_vocabulary_words(words: Column, vocabulary: list[str]) -> Column:
    return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))


def _summarize_text(templates: Sequence[Template]) -> Column:
    """Return a struct of ``n_words``, the template words ``present``, and a text ``outline``.

    The outline preserves word positions but masks out-of-vocabulary words with empty strings. It
    is empty unless the text contains all key phrase words of some template, as any match must.
    """
    vocabulary = _build_vocabulary(templates)
    key_phrase_words = _nested_literal(
        [
            [word for phrase in template.key_phrases for word in phrase.words]
            for template in templates
        ],
        "array<array<string>>",
    )

    def build_summary(words: Column, matched_words: Column) -> Column:
        may_match = exists(
            key_phrase_words,
            lambda required: forall(
                required, lambda word: array_contains(matched_words, word)
            ),
        )
        masked_words = transform(
            words, lambda word: when(word.isin(vocabulary), word).otherwise("")
        )
        return struct(
            size(words).alias("n_words"),
            concat_ws(" ", matched_words).alias("present"),
            when(may_match, concat_ws(" ", masked_words))
            .otherwise("")
            .alias("outline"),
        )

    return let(
        _words(),
        lambda words: let(
            _distinct_vocabulary_words(words, vocabulary), partial(build_summary, words)
        ),
    )


def _nested_literal(value: object, dtype: str) -> Column:
    """Build a nested value that Spark constant-folds into a single literal in the query plan."""
    return from_json(lit(json.dumps(value)), dtype)


def _build_inverted_index(
    templates: Sequence[Template], idf: Mapping[str, float], rare_words: int
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Return the posting list for each word and the verification metadata for each template."""
    postings, entries = defaultdict(list), []
    for template_id, template in enumerate(templates):
        anchor, *other_phrases = template.key_phrases
        anchor_postings = enumerate(anchor.words, anchor.offset)
        rarest_postings = sorted(anchor_postings, key=lambda posting: -idf[posting[1]])[
            :rare_words
        ]
        for offset, word in rarest_postings:
            postings[word].append({"template": template_id, "offset": offset})
        entries.append(
            {
                "label": template.label,
                "n_postings": len(rarest_postings),
                "words": template.words,
                "weights": [idf[word] for word in template.words],
                "anchor": " ".join(anchor.words),
                "anchor_offset": anchor.offset,
                "anchor_size": len(anchor.words),
                "other_phrases": [
                    f" {' '.join(phrase.words)} " for phrase in other_phrases
                ],
            }
        )
    return postings, entries


def _postings_to_votes(postings: Column, position: Column) -> Column:
    def to_vote(posting: Column) -> Column:
        start = position - posting["offset"]
        return struct(posting["template"].alias("template"), start.alias("start"))

    return transform(postings, to_vote)


def _intersect_postings(votes: Column, template_metadata: Column) -> Column:
    """Return the candidates in sorted ``votes`` that have a vote from every template posting."""

    def has_all_postings(vote: Column, i: Column) -> Column:
        last_index = i + template_metadata[vote["template"]]["n_postings"] - 1
        return get(votes, last_index).eqNullSafe(vote)

    return F.filter(votes, has_all_postings)


def _verified(
    words: Column, template: Column, start: Column, slack_words: int
) -> Column:
    """Return the notice for a template aligned at ``start``, or null if a key phrase is missing."""

    def join_words(span_start: Column, length: Column) -> Column:
        return concat_ws(
            " ", transform(indices(length), lambda i: get(words, span_start + i))
        )

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    def weight_if_matched(weight: Column, offset: Column) -> Column:
        is_match = get(words, start + offset) == template["words"][offset]
        return when(is_match, weight).otherwise(0.0)

    first_word = start + template["anchor_offset"]
    context = join_words(start - slack_words, size(template["words"]) + 2 * slack_words)
    padded_context = concat(lit(" "), context, lit(" "))
    has_anchor = join_words(first_word, template["anchor_size"]) == template["anchor"]
    has_other_phrases = forall(
        template["other_phrases"], lambda phrase: padded_context.contains(phrase)
    )
    score = sum_weights(
        transform(template["weights"], weight_if_matched)
    ) / sum_weights(template["weights"])
    notice = struct(
        first_word.cast("long").alias("first_word"),
        template["anchor"].alias("phrase"),
        template["label"].alias("label"),
        score.alias("score"),
    )
    return when(has_anchor & has_other_phrases, notice)
