"""Word segmentation over a relational lattice, using only DataFrame functions.

Every substring of a word, up to the length of the longest piece, is joined with the piece table.
The matches form the edges of the lattice. Edges are grouped by word, and the Viterbi algorithm
runs as an array aggregation over them, ordered by end position.

For a unigram model, the path cost is the sum of the piece costs. BPE scores are ranks, so summing
them would produce different token ids than the model does. For BPE, the path cost is instead the
sorted list of merges that build its pieces, compared lexicographically. BPE always applies the
lowest-ranked available merge, so the minimum-cost path in this order is exactly the BPE result.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    from_json,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from stowage.llm.columns import indices, let, matches
from stowage.llm.piece_model import MAX_POSITIONS, PieceModel

# Terminates every merge list, so that a list with an additional merge sorts first.
_MERGE_SENTINEL = 2**63 - 1


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of each distinct, non-empty ``word``.

    Input that is already partitioned by ``word`` is not shuffled. The piece table is broadcast,
    since its size is bounded by the model's vocabulary.
    """
    piece_table = model.piece_table()
    max_piece_length = pc.max(pc.utf8_length(piece_table["piece"])).as_py()
    pieces = broadcast(words.sparkSession.createDataFrame(piece_table))
    end, length = col("end"), col("length")
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), F.length("word"))))
        .withColumn(
            "length", explode(sequence(lit(1), least(end, lit(max_piece_length))))
        )
        .withColumn("piece", substring("word", end - length + 1, length))
    )
    # Keep out-of-vocabulary characters as edges too; they are encoded with byte fallback.
    edges = substrings.join(pieces, "piece", "left").where(
        "id IS NOT NULL OR length = 1"
    )
    edge = struct(
        _edge_key(end - length, end).alias("span"), "length", "start", "id", "cost"
    )
    edges = edges.withColumn("start", end - length)
    lattices = edges.groupBy(*words.columns).agg(
        sort_array(collect_list(edge)).alias("edges")
    )
    best_cuts = _viterbi(
        col("edges"), _BpePaths() if model.is_bpe else _UnigramPaths(model.unknown_cost)
    )
    ids = let(best_cuts, lambda cuts: _token_ids_from_cuts(cuts, col("edges"), model))
    return lattices.select(*words.columns, ids.alias("ids"))


class _UnigramPaths:
    """Path operations for unigram models. A path holds its total cost and its cut positions."""

    def __init__(self, unknown_cost: float) -> None:
        self._unknown_cost = unknown_cost

    def empty(self) -> Column:
        return struct(lit(0.0).alias("total"), array(lit(0)).alias("cuts"))

    def with_piece(self, path: Column, edge: Column) -> Column:
        total_cost = path["total"] + coalesce(edge["cost"], lit(self._unknown_cost))
        cuts = array_append(path["cuts"], edge["start"] + edge["length"])
        return struct(total_cost.alias("total"), cuts.alias("cuts"))

    with_character = with_piece

    def cuts(self, path: Column) -> Column:
        return path["cuts"]


class _BpePaths:
    """Path operations for BPE models. A path is a sorted merge list; unmerged positions are cuts."""

    def empty(self) -> Column:
        return array(lit(_MERGE_SENTINEL))

    def with_piece(self, path: Column, edge: Column) -> Column:
        def append_merge(merges: Column, merge: Column) -> Column:
            return array_append(merges, merge + edge["start"])

        return sort_array(aggregate(edge["cost"], path, append_merge))

    def with_character(self, path: Column, _: Column) -> Column:
        return path

    def cuts(self, path: Column) -> Column:
        merge_positions = transform(
            path, lambda merge: (merge % MAX_POSITIONS).cast("int")
        )
        return array_except(sequence(lit(0), F.length("word")), merge_positions)


def _viterbi(edges: Column, path_ops: _UnigramPaths | _BpePaths) -> Column:
    """Return the cut positions of the minimum-cost path.

    The state holds the best path to each earlier position and the best path found so far to the
    current end position. For each end position, the single-character edge is processed first.
    """

    def make_state(prefix_paths: Column, best_path: Column) -> Column:
        return struct(prefix_paths.alias("earlier"), best_path.alias("best"))

    def relax_edge(acc: Column, edge: Column) -> Column:
        prefix_paths = acc["earlier"]
        best_path = acc["best"]
        advanced = make_state(
            array_append(prefix_paths, best_path),
            path_ops.with_character(best_path, edge),
        )
        relaxed = make_state(
            prefix_paths,
            least(best_path, path_ops.with_piece(prefix_paths[edge["start"]], edge)),
        )
        return when(edge["length"] == 1, advanced).otherwise(relaxed)

    initial_state = make_state(array_repeat(path_ops.empty(), 0), path_ops.empty())
    return aggregate(
        edges, initial_state, relax_edge, lambda acc: path_ops.cuts(acc["best"])
    )


def _edge_key(start: Column, end: Column) -> Column:
    """Return a unique edge key that sorts by end position, then by ascending length."""
    return end * MAX_POSITIONS - start


def _token_ids_from_cuts(cuts: Column, edges: Column, model: PieceModel) -> Column:
    def encode_segment(i: Column) -> Column:
        start, end = cuts[i], cuts[i + 1]
        piece_id = edges[array_position(edges["span"], _edge_key(start, end)) - 1]["id"]
        fallback_ids = _byte_fallback_ids(substring("word", end, 1), model)
        return let(
            piece_id,
            lambda token_id: when(token_id.isNull(), fallback_ids).otherwise(
                array(token_id)
            ),
        )

    return flatten(transform(indices(size(cuts) - 1), encode_segment))


def _byte_fallback_ids(character: Column, model: PieceModel) -> Column:
    byte_ids = from_json(lit(str(model.byte_ids)), "array<int>")
    hex_bytes = matches(F.hex(character), "..")
    return transform(hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")])
