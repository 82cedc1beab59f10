"""Rule-based quality filtering with results stored as a bitmask, using only DataFrame functions.

Scanning a corpus is expensive and quality criteria change, so every rule is evaluated once. The
results table holds each document's metrics and one failure bit per rule. A policy is a mask over
those bits, so applying a policy or running a rule ablation does not read the text again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stowage.llm.columns import (
    WORD_PATTERN,
    indices,
    let,
    matches,
    text_or_empty,
    with_struct_fields,
)
from stowage.llm.storage import stored

_WINDOW_WORDS = 5
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on the document metrics, and its bit position (0 to 62).

    A bit's meaning must never change. To change a threshold, add a new rule with a new bit.
    """

    bit: int
    name: str
    fails_when: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit <= 62:
            raise ValueError(f"the bit of rule {self.name} must be between 0 and 62")

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "n_symbols > 3 AND 10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 3 AND 2 * n_dup_lines > n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 20 * n_words"),
    Rule(6, "shouting", "2 * n_capitals > word_chars"),
    Rule(7, "many_exclamations", "2 * n_exclamations > n_words"),
    Rule(8, "few_letters", "2 * n_letters < word_chars"),
    Rule(9, "under_fifty_words", "n_words < 50"),
    Rule(10, "short_lines", "n_words < 3 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules to enforce."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def broken_bits(self) -> Column:
        """Return ``failed_bits`` masked to the rules in this policy."""
        return col("failed_bits").bitwiseAND(self.mask)


MINIMAL = Policy("1-minimal", RULES[:2])
STANDARD = Policy("2-standard", RULES[:9])
STRICT = Policy("3-strict", RULES)


def measure(docs: DataFrame) -> DataFrame:
    """Add the metric columns that rules reference. All are 0 for a null or empty text.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a five-word window that occurs more than once.
    ``n_symbols``, ``n_exclamations``, ``n_letters`` and ``n_capitals`` count characters.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_window_words(words),
            "n_lines": size(lines),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_letters": F.length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.length(regexp_replace(text, r"\P{Lu}+", "")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(matches(text).alias("words"), lines.alias("lines"))
    return with_struct_fields(
        docs, let(parts, lambda part: compute_metrics(part["words"], part["lines"]))
    )


def _count_repeated_window_words(words: Column) -> Column:
    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )

    def count_repeated(windows: Column) -> Column:
        indexed = transform(
            windows, lambda text, pos: struct(text.alias("text"), pos.alias("at"))
        )
        starts = let(sort_array(indexed), _duplicate_window_starts)
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    return let(
        transform(indices(size(words) - _WINDOW_WORDS + 1), window_at), count_repeated
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_text = get(ordered, index - 1)["text"]
        next_text = get(ordered, index + 1)["text"]
        return window["text"].eqNullSafe(prev_text) | window["text"].eqNullSafe(
            next_text
        )

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_WINDOW_WORDS)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the metric columns and ``failed_bits`` to each row, without a shuffle.

    A rule whose condition evaluates to null passes. Duplicate rows get identical results.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules have the same bit")
    bits = (when(expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules)
    failed_bits = reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long")
    )
    return measure(docs).withColumn("failed_bits", failed_bits)


def build_rule_results(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate the rules and materialize the results, keeping all input columns except ``text``."""
    return stored(evaluate_rules(docs, rules).drop("text"))


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``kept``, ``broken_rules`` (the names of the failed rules) and ``policy_version``."""
    failed_bits = policy.broken_bits()
    names = (
        when(failed_bits.bitwiseAND(rule.mask) != 0, rule.name) for rule in policy.rules
    )
    return rule_results.withColumns(
        {
            "kept": failed_bits == 0,
            "broken_rules": array_compact(array(*names).cast("array<string>")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the documents that pass every rule in the policy, with their columns unchanged."""
    packed = docs.select(struct("*").alias("row"), "text")
    return (
        evaluate_rules(packed, policy.rules)
        .where(policy.broken_bits() == 0)
        .select("row.*")
    )


def compute_ablations(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per rule, describing the effect of removing it from the policy.

    ``n_failed`` counts the documents that fail the rule. ``n_rescued`` counts those that fail no
    other rule, and ``rescued_words`` is their total word count. ``always_with_bits`` is the mask of
    other rules failed by all of the failing documents; any such rule makes this one redundant.
    ``ever_with_bits`` is the mask of other rules failed by at least one. Empty input gives zeros.
    """
    counts_by_mask = rule_results.groupBy(policy.broken_bits().alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    bits = col("bits")

    def summarize_rule(rule: Rule) -> Column:
        fails_rule = bits.bitwiseAND(rule.mask) != 0
        is_only_failure = bits == rule.mask
        other_bits = when(fails_rule, bits.bitwiseXOR(rule.mask))
        totals = {
            "n_failed": F.sum(when(fails_rule, col("documents"))),
            "n_rescued": F.sum(when(is_only_failure, col("documents"))),
            "rescued_words": F.sum(when(is_only_failure, col("words"))),
            "always_with_bits": bit_and(other_bits),
            "ever_with_bits": bit_or(other_bits),
        }
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            lit(rule.bit).alias("bit"),
            *(coalesce(total, lit(0)).alias(name) for name, total in totals.items()),
        )

    reports = counts_by_mask.agg(
        array(*map(summarize_rule, policy.rules)).alias("reports")
    )
    return reports.select(inline("reports"))
