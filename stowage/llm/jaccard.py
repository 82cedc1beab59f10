"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Each document is represented by its set of distinct word shingles, after ASCII lowercasing. A
document shorter than one shingle uses its whole word sequence as its only shingle. A document with
null text or no words has an empty set and matches nothing. Shingles are compared by 64-bit hash,
and the threshold is applied as an exact fraction.

Documents with identical sets are deduplicated before the join. Rows are identified by both id and
text, so a null or duplicate id does not by itself link two texts.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    size,
    when,
    xxhash64,
)

from stowage.llm.columns import document_key, pack_row
from stowage.llm.components import connected_components, with_root
from stowage.llm.prefix_filter import PrefixIndex
from stowage.llm.shingles import build_prefiltered_sets
from stowage.llm.storage import Workspace, stored


class SimilarityLinks(NamedTuple):
    """All similar pairs in a corpus, with identical shingle sets collapsed to one representative."""

    # left_id, right_id and similarity for each pair of similar representatives.
    pairs: DataFrame
    # Maps each row's doc_id to its representative_id, the smallest id with the same shingle set.
    membership: DataFrame


def jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityLinks:
    """Find all pairs of distinct shingle sets with a similarity of at least ``threshold``.

    A group of n near-duplicates yields about n * n / 2 pairs; :func:`jaccard_components` avoids
    this quadratic growth.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_sets, distinct_sets, index = _build_prefix_index(
            workspace, docs, shingle_words, threshold
        )
        representatives = doc_sets.groupBy("set_id").agg(
            _doc_id_from_key(F.min("document")).alias("representative_id")
        )
        representatives = workspace.store(representatives)
        node_to_id = workspace.store(
            distinct_sets.join(representatives, "set_id").select(
                "node", "representative_id"
            )
        )
        edges = index.links_between()
        pairs = edges.join(node_to_id.toDF("a", "one"), "a").join(
            node_to_id.toDF("b", "other"), "b"
        )
        sorted_ids = array_sort(array("one", "other"))
        pairs = pairs.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )
        doc_id = _doc_id_from_key(col("document")).alias("doc_id")
        membership = doc_sets.join(representatives, "set_id").select(
            doc_id, "representative_id"
        )
        return SimilarityLinks(stored(pairs), stored(membership))


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_rows`` for each row.

    Each connected component of the similarity graph is identified by its smallest document id.
    """
    return _compute_components(docs, shingle_words, threshold).select(
        _doc_id_from_key(col("document")).alias("doc_id"),
        "n_shingles",
        _doc_id_from_key(col("first")).alias("component_id"),
        "component_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component. Null ids sort last."""
    representatives = _compute_components(docs, shingle_words, threshold).where(
        "document = first"
    )
    keyed_docs = docs.select(pack_row(docs), document_key().alias("document"))
    dedup_window = Window.partitionBy("document").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = keyed_docs.withColumn("turn", row_number().over(dedup_window)).where(
        "turn = 1"
    )
    return deduplicated.join(
        representatives.select("document").distinct(), "document", "semi"
    ).select("row.*")


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Assign rows to components, skipping already connected pairs to keep large groups cheap."""
    with Workspace(docs.sparkSession) as workspace:
        doc_sets, distinct_sets, index = _build_prefix_index(
            workspace, docs, shingle_words, threshold
        )
        roots = connected_components(workspace, index.links_to_leaders())
        roots = connected_components(workspace, index.links_between(roots), roots)
        set_roots = with_root(
            distinct_sets.select("set_id", "node"), roots, "node", "node"
        )
        component = coalesce(col("node").cast("string"), "set_id").alias("component")
        members = doc_sets.join(set_roots, "set_id", "left").select(
            "document", "n_shingles", component
        )
        members = workspace.store(members)
        agg_exprs = F.min("document").alias("first"), count("*").alias("component_rows")
        components = workspace.store(members.groupBy("component").agg(*agg_exprs))
        return stored(members.join(components, "component").drop("component"))


def _build_prefix_index(
    workspace: Workspace, docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame, PrefixIndex]:
    """Return the row-to-set mapping, the distinct candidate sets, and their prefix index."""
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < exact_threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    doc_sets = build_prefiltered_sets(workspace, docs, shingle_words, exact_threshold)
    distinct_sets = doc_sets.selectExpr(
        "set_id", "n_shingles AS size", "shingles AS tokens"
    )
    distinct_sets = distinct_sets.where(size("tokens") > 0).dropDuplicates(["set_id"])
    # Materialize the generated node ids so they stay stable for later tasks if executors are lost.
    distinct_sets = workspace.store(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )
    return (
        doc_sets.drop("shingles"),
        distinct_sets,
        PrefixIndex(workspace, distinct_sets.drop("set_id"), exact_threshold),
    )


def _doc_id_from_key(doc_key: Column) -> Column:
    return when(~doc_key["unnamed"], doc_key["id"])
