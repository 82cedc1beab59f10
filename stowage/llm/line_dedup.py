"""Corpus-wide deduplication of runs of lines, using only DataFrame functions.

A *window* is the shortest run starting or ending at a line that meets the line or word threshold.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) uses each window's minimum line hash as its
fingerprint. Identical windows select the same line, so duplicates that meet the threshold are
guaranteed to share a fingerprint.

Each occurrence of a duplicate fingerprint is then extended in both directions to the bounds of
every window that selected it. Identical extensions are found by grouping rather than pairwise
comparison, so a line in a third of the corpus costs no more per document than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stowage.llm.columns import (
    WORD_PATTERN,
    document_key,
    indices,
    let,
    unpack_row,
    pack_row,
    text_or_empty,
)
from stowage.llm.storage import Workspace, stored


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return the ``document`` key and duplicate line ``runs`` of each document that has any.

    Each run has a zero-based ``first_line`` and ``last_line``. See :func:`drop_repeated_runs`.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    fingerprints = let(
        _hash_lines(min_words), lambda lines: _winnow(lines, min_lines, min_words)
    )
    position = struct("document", "first_line")
    with Workspace(docs.sparkSession) as workspace:
        occurrences = workspace.store(
            docs.select(document_key().alias("document"), inline(fingerprints))
        )
        fingerprint_counts = occurrences.groupBy("fingerprint").count()
        duplicate_fingerprints = workspace.store(
            fingerprint_counts.where("count > 1").select("fingerprint")
        )
        candidates = occurrences.join(duplicate_fingerprints, "fingerprint")
        candidates = workspace.store(
            candidates.select("document", "fingerprint", inline("extensions"))
        )
        first_occurrences = workspace.store(
            candidates.groupBy("fingerprint", "extension")
            .agg(F.min(position).alias("original"), F.count("*").alias("count"))
            .where("count > 1")
        )
        duplicates = candidates.join(first_occurrences, ["fingerprint", "extension"])
        spans = sort_array(collect_set(struct("first_line", "last_line", "next_line")))
        per_document = duplicates.where(position > col("original")).groupBy("document")
        duplicate_spans = per_document.agg(spans.alias("spans"))
        return stored(
            duplicate_spans.select("document", _merge_spans(col("spans")).alias("runs"))
        )


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words from ``text``.

    A run is a duplicate if it occurs in a document with a smaller ``doc_id`` or earlier in the same
    document. Null ids sort last, and ties are broken by text hash. Rows with the same id and text
    are treated as one document and get the same result. Lines are compared without normalization,
    by 64-bit hash. Lines with no words are ignored, and are removed only if they fall between two
    removed lines. The first occurrence of a line is always kept.

    All rows are returned, with ``removed_runs`` and ``n_removed_lines`` added. Null text stays
    null, and fully duplicated text becomes empty.
    """
    # Force a sort-merge join: the runs grow with the corpus, and their compressed size is not a
    # safe estimate of their broadcast size.
    duplicate_runs = find_repeated_runs(docs, min_lines, min_words).hint("merge")
    keyed_docs = docs.select(pack_row(docs), document_key().alias("document"))
    text, runs = col("row.text"), col("runs")
    removed_runs = coalesce(runs, array())
    run_lengths = transform(
        removed_runs, lambda run: run["last_line"] - run["first_line"] + 1
    )
    return unpack_row(
        keyed_docs.join(duplicate_runs, "document", "left"),
        text=when(runs.isNull(), text).otherwise(_remove_line_runs(text, runs)),
        removed_runs=removed_runs,
        n_removed_lines=aggregate(
            run_lengths, lit(0).cast("long"), lambda acc, n: acc + n
        ),
    )


def _hash_lines(min_words: int) -> Column:
    """Return the hash, line number and word count (capped at ``min_words``) of lines with words."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.size(split(line, WORD_PATTERN, min_words + 1)) - 1
        return struct(
            xxhash64(line).alias("hash"),
            line_number.alias("number"),
            n_words.alias("words"),
        )

    lines = transform(split(text_or_empty(), "\n"), to_line_struct)
    return F.filter(lines, lambda line: line["words"] > 0)


def _winnow(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return the hash of each window's minimum line, with the windows that selected that line."""

    def build_windows(start: Column) -> Column:
        def slice_lines(size: Column) -> Column:
            return transform(indices(size), lambda offset: lines[start + offset])

        sizes = sequence(lit(1), least(lit(min_lines), F.size(lines) - start))
        runs = F.filter(transform(sizes, slice_lines), is_window)
        return transform(
            runs, lambda run: fingerprint_window(run, get(lines, start + F.size(run)))
        )

    def is_window(run: Column) -> Column:
        n_words = aggregate(run["words"], lit(0), lambda acc, count: acc + count)
        max_boundary_words = greatest(run[0]["words"], element_at(run, -1)["words"])
        meets_threshold = (F.size(run) == min_lines) | (n_words >= min_words)
        return meets_threshold & (n_words - max_boundary_words < min_words)

    def fingerprint_window(window: Column, next_line: Column) -> Column:
        extension = struct(
            xxhash64(window["hash"]).alias("extension"),
            window[0]["number"].alias("first_line"),
            element_at(window, -1)["number"].alias("last_line"),
            next_line["number"].alias("next_line"),
        )
        return struct(array_min(window).alias("line"), extension.alias("extension"))

    windows = flatten(transform(indices(F.size(lines)), build_windows))
    return let(sort_array(windows), _group_by_fingerprint)


def _group_by_fingerprint(windows: Column) -> Column:
    """Group sorted windows by the line selected as their fingerprint."""

    def find_boundaries(offset: int) -> Column:
        def differs_from_neighbor(i: Column) -> Column:
            return ~windows[i]["line"].eqNullSafe(get(windows, i + offset)["line"])

        return F.filter(indices(F.size(windows)), differs_from_neighbor)

    def build_group(first: Column, last: Column) -> Column:
        extensions = transform(sequence(first, last), lambda i: windows[i]["extension"])
        fingerprint = windows[first]["line"]["hash"]
        return struct(fingerprint.alias("fingerprint"), extensions.alias("extensions"))

    return zip_with(find_boundaries(-1), find_boundaries(1), build_group)


def _merge_spans(spans: Column) -> Column:
    """Merge sorted window spans into maximal runs. Relies on span ends being non-decreasing."""

    def overlaps_or_adjoins(left: Column, right: Column) -> Column:
        left_bound = coalesce(left["next_line"], left["last_line"])
        return (left_bound >= right["first_line"]).eqNullSafe(True)

    start_spans = F.filter(
        spans, lambda span, i: ~overlaps_or_adjoins(get(spans, i - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, i: ~overlaps_or_adjoins(span, get(spans, i + 1))
    )
    return zip_with(
        start_spans["first_line"],
        end_spans["last_line"],
        lambda first, last: struct(first.alias("first_line"), last.alias("last_line")),
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    removed_indices = flatten(
        transform(runs, lambda run: sequence(run["first_line"], run["last_line"]))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indices(F.size(lines)), removed_indices)
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return let(split(text, "\n"), join_remaining_lines)
