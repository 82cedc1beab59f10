"""Set similarity join with adaptive prefix filtering (Wang, Li and Feng, 2012).

Tokens are sorted by ascending frequency. Two sets that share at least ``overlap`` tokens must share
one among the first ``size - overlap + 1`` of each, and m if the prefixes are extended by m - 1.
Longer prefixes cost more to compare but prune more candidates before verification, which shuffles
whole sets. Each set therefore uses the prefix length with the lowest estimated cost, and a pair is
verified only if it has the number of matches required by the smaller of its two extensions.

Sets have the columns ``node``, ``size`` and ``tokens``. Pairs have the columns ``a`` and ``b``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stowage.llm.components import with_root
from stowage.llm.storage import Workspace

_MAX_MATCHES = 16
_POSTINGS_PER_SLICE = 1024


class PrefixIndex:
    """Set prefixes, with an inverted index on the tokens where a first match can occur."""

    def __init__(self, work: Workspace, sets: DataFrame, threshold: Fraction) -> None:
        self._work = work
        self._sets = sets
        self._threshold = threshold
        self.prefixes = work.store(self._adaptive_prefixes())

    def links_to_leaders(self) -> DataFrame:
        """Return verified edges from each set to the leader of each of its prefix tokens.

        A token's leader is its set with the highest ``typicality``. This takes one comparison per
        posting and connects almost all members of a near-duplicate cluster.
        """
        postings = self._postings()
        leader = F.max(struct("typicality", "node", "size", "reach")).alias("leader")
        leaders = postings.groupBy("token").agg(leader, F.count("*").alias("count"))
        leaders = self._work.store(
            leaders.where("count > 1").select("token", "leader.*")
        )
        posting_pairs = postings.alias("x").join(leaders.alias("y"), "token")
        return self._verified(posting_pairs.where("x.node != y.node"))

    def links_between(self, roots: DataFrame | None = None) -> DataFrame:
        """Return all verified edges between sets not already in the same component in ``roots``.

        For each token, only sets outside its largest component probe the index. Probes are first
        joined to buckets of postings with the same set size, and large buckets are salted.
        """
        postings = self._postings_in_doubt(roots)
        n_slices = ceil(F.count("*") / _POSTINGS_PER_SLICE).alias("n_slices")
        buckets = postings.groupBy("token", "size").agg(
            F.max("reach").alias("widest"), n_slices
        )
        buckets = self._work.store(buckets)
        probes = (
            postings.where("is_outsider")
            .join(buckets.withColumnRenamed("size", "shelf"), "token")
            .where("shelf <= reach AND size <= widest")
            .withColumn("slice", explode(sequence(lit(0), col("n_slices") - 1)))
        )
        salted = postings.join(buckets, ["token", "size"]).withColumns(
            {"shelf": col("size"), "slice": pmod(xxhash64("node"), "n_slices")}
        )
        posting_pairs = probes.alias("x").join(
            salted.alias("y"), ["token", "shelf", "slice"]
        )
        dedup_filter = "NOT y.is_outsider OR x.node < y.node"
        return self._verified(
            posting_pairs.where("x.component != y.component").where(dedup_filter)
        )

    def _adaptive_prefixes(self) -> DataFrame:
        """Compute each set's ``prefix``, omitting the ``n_unshared`` tokens unique to that set.

        The first ``n_leading`` tokens form the prefix needed for a single match.
        """
        set_tokens = self._sets.select("node", "size", explode("tokens").alias("token"))
        token_counts = set_tokens.groupBy("token").agg(
            (F.count("*") - 1).alias("others")
        )
        shared_tokens = self._work.store(token_counts.where("others > 0"))
        ranked_tokens = sort_array(collect_list(struct("others", "token"))).alias(
            "ranked"
        )
        sets = (
            set_tokens.join(shared_tokens, "token")
            .groupBy("node", "size")
            .agg(ranked_tokens)
        )
        ranked = col("ranked")
        size = col("size")
        n_leading = col("n_leading")
        min_overlap = _ceil_multiply(size, self._threshold)

        def estimate_cost(matches: Column) -> Column:
            # Each candidate needs `matches` hits, and repeated chance hits are rare, so divide twice.
            hits = _total(F.slice(ranked["others"], 1, n_leading + matches - 1))
            candidates = hits / (matches * matches)
            return struct(
                (hits + candidates * size).alias("cost"), matches.alias("matches")
            )

        match_counts = sequence(lit(1), least(lit(_MAX_MATCHES), min_overlap))
        return (
            sets.withColumn("n_leading", F.size(ranked) - min_overlap + 1)
            .where(n_leading > 0)
            .withColumn(
                "matches", array_min(transform(match_counts, estimate_cost))["matches"]
            )
            .select(
                "node",
                "size",
                "n_leading",
                "matches",
                (size - F.size(ranked)).alias("n_unshared"),
                (_total(ranked["others"]) / size).alias("typicality"),
                F.slice(ranked["token"], 1, n_leading + col("matches") - 1).alias(
                    "prefix"
                ),
            )
        )

    def _postings(self) -> DataFrame:
        """Return one posting per set and leading prefix token.

        ``reach`` is the largest set size that can still match, given the tokens remaining from
        this position.
        """
        leading = posexplode(F.slice("prefix", 1, "n_leading")).alias("place", "token")
        remaining = col("size") - col("n_unshared") - col("place")
        max_size = _floor_multiply(
            remaining, (1 + self._threshold) / self._threshold
        ) - col("size")
        postings = self.prefixes.select(
            "node", "size", "typicality", "n_unshared", leading
        )
        return postings.select(
            "token", "node", "size", "typicality", max_size.alias("reach")
        )

    def _postings_in_doubt(self, roots: DataFrame | None) -> DataFrame:
        """Return the postings of tokens that occur in more than one component."""
        postings = (
            self._postings().drop("typicality").withColumn("component", col("node"))
        )
        if roots is not None:
            postings = self._work.store(with_root(postings, roots, "node", "component"))
        component_counts = postings.groupBy("token", "component").count()
        largest = F.max(struct("count", "component"))["component"].alias("largest")
        tokens = component_counts.groupBy("token").agg(
            largest, F.count("*").alias("components")
        )
        tokens = self._work.store(tokens.where("components > 1").drop("components"))
        is_outside_largest = col("component") != col("largest")
        unresolved = postings.join(tokens, "token").withColumn(
            "is_outsider", is_outside_largest
        )
        return self._work.store(unresolved.drop("largest"))

    def _verified(self, posting_pairs: DataFrame) -> DataFrame:
        """Verify postings ``x`` and ``y`` that share a token; return edges with ``similarity``."""
        nodes = least("x.node", "y.node").alias("a"), greatest(
            "x.node", "y.node"
        ).alias("b")
        pairs = (
            posting_pairs.where("x.size <= y.reach AND y.size <= x.reach")
            .select(*nodes)
            .distinct()
        )
        total_size = col("x.size") + col("y.size")
        min_overlap = _ceil_multiply(
            total_size, self._threshold / (1 + self._threshold)
        )
        min_matches = least("x.matches", "y.matches")

        def slice_prefix(side: Column) -> Column:
            length = side["size"] - min_overlap + min_matches - side["n_unshared"]
            return F.slice(side["prefix"], 1, greatest(length, lit(0)).cast("int"))

        n_matches = F.size(
            array_intersect(slice_prefix(col("x")), slice_prefix(col("y")))
        )
        candidates = (
            _join_pair_nodes(pairs, self.prefixes)
            .where(n_matches >= min_matches)
            .select("a", "b")
        )
        overlap = F.size(array_intersect("x.tokens", "y.tokens"))
        edges = _join_pair_nodes(candidates, self._sets).where(overlap >= min_overlap)
        return edges.select(
            "a", "b", (overlap / (total_size - overlap)).alias("similarity")
        )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair to the rows of its two nodes, as the struct columns ``x`` and ``y``."""
    left = nodes.select(col("node").alias("a"), struct("*").alias("x"))
    right = nodes.select(col("node").alias("b"), struct("*").alias("y"))
    return pairs.join(left, "a").join(right, "b")


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _floor_multiply(count: Column, factor: Fraction) -> Column:
    return call_function("div", count * factor.numerator, lit(factor.denominator))


def _ceil_multiply(count: Column, factor: Fraction) -> Column:
    dividend = count * factor.numerator + factor.denominator - 1
    return call_function("div", dividend, lit(factor.denominator)).cast("int")
