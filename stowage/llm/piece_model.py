"""Loading a SentencePiece model file and building the lookup tables used by the encoder."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stowage.llm.batches import (
    EncodedWords,
    to_string_array,
    encode_words,
    sizes_to_offsets,
    raw_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Merges are encoded as ``rank * MAX_POSITIONS + position``, so they sort in the order applied.
MAX_POSITIONS = 2**16

# SentencePiece's whitespace marker. This module replaces it with a plain space.
_SPACE_MARK = "▁"
_PieceType = ModelProto.SentencePiece


class Alphabet(NamedTuple):
    """Lookup tables that tasks use to pre-tokenize texts into words and decode token ids."""

    # Indexed by byte pair as a 16-bit integer; true if no piece or character spans the boundary.
    cuts: np.ndarray
    spellings: pa.Array
    # The dummy prefix (a space) that the model prepends to each text, or empty if disabled.
    prefix: str

    def words(self, texts: pa.Array) -> EncodedWords:
        """Split texts at boundaries that no piece spans, so each word encodes independently."""
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ").cast(pa.string())
        prefixes = pc.if_else(pc.equal(unescaped, ""), "", self.prefix)
        data, offsets = raw_bytes(pc.binary_join_element_wise(prefixes, unescaped, ""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return encode_words(
            to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_index = len(self.spellings) - 1
        ids = np.where((ids < 0) | (ids > unknown_index), unknown_index, ids)
        data, token_offsets = raw_bytes(self.spellings.take(ids))
        offsets = token_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        decoded = to_string_array(data, offsets).view(pa.binary())
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(decoded, self.prefix), unprefixed, decoded)


class PieceModel:
    """A SentencePiece BPE or unigram model with byte fallback and no text normalization.

    ``path`` must be readable from the driver. It defaults to ``piece_bpe_32k.model`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._proto = ModelProto.FromString(Path(path).read_bytes())
        self._require_supported()
        pieces = list(enumerate(self._proto.pieces))
        self.is_bpe = self._proto.trainer_spec.model_type == TrainerSpec.BPE
        self._ids = {
            _unescape_spaces(p.piece): i
            for i, p in pieces
            if p.type == _PieceType.NORMAL
        }
        byte_to_id = {
            _piece_to_bytes(p)[0]: i for i, p in pieces if p.type == _PieceType.BYTE
        }
        self.byte_ids = [byte_to_id[value] for value in range(256)]
        self._costs = {
            piece: -self._proto.pieces[i].score for piece, i in self._ids.items()
        }
        # Matches SentencePiece's unigram penalty for an out-of-vocabulary character.
        self.unknown_cost = max(self._costs.values()) + 10

    def _require_supported(self) -> None:
        trainer = self._proto.trainer_spec
        normalizer = self._proto.normalizer_spec
        piece_types = {piece.type for piece in self._proto.pieces}
        checks = {
            "is neither BPE nor unigram": trainer.model_type
            not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
            "has no byte fallback": not trainer.byte_fallback,
            "normalizes text": normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.escape_whitespaces,
            "puts spaces after words": trainer.treat_whitespace_as_suffix,
            "has user-defined or unused pieces": piece_types
            & {_PieceType.USER_DEFINED, _PieceType.UNUSED},
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"cannot encode with a model that {' and '.join(errors)}")

    def piece_table(self) -> pa.Table:
        """Return a table of ``piece``, ``id`` and ``cost`` (negated score, or merge list for BPE)."""
        costs = self._costs
        if self.is_bpe:
            cost_to_rank = {
                cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
            }
            ranks = {piece: cost_to_rank[cost] for piece, cost in costs.items()}
            costs = {piece: _bpe_merge_ranks(piece, ranks) for piece in ranks}
        cost_type = pa.list_(pa.int64()) if self.is_bpe else pa.float64()
        columns = list(self._ids), pa.array(self._ids.values(), pa.int32())
        table = pa.table(
            [*columns, pa.array(costs.values(), cost_type)], ["piece", "id", "cost"]
        )
        return table.drop_null()

    def alphabet(self) -> Alphabet:
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            can_split[left_byte, right_byte] = False
        pieces = self._proto.pieces
        unk_surface = self._proto.trainer_spec.unk_surface.encode()
        piece_bytes = [
            unk_surface if p.type == _PieceType.UNKNOWN else _piece_to_bytes(p)
            for p in pieces
        ]
        prefix = " " if self._proto.normalizer_spec.add_dummy_prefix else ""
        return Alphabet(
            can_split.ravel(),
            pa.array([*piece_bytes, unk_surface], pa.large_binary()),
            prefix,
        )

    def without_prefix(self) -> bytes:
        """Serialize the model without the dummy prefix, so SentencePiece can encode text fragments."""
        proto = ModelProto.FromString(self._proto.SerializeToString())
        proto.normalizer_spec.add_dummy_prefix = False
        return proto.SerializeToString()


def _unescape_spaces(piece: str) -> str:
    return piece.replace(_SPACE_MARK, " ")


def _piece_to_bytes(piece: ModelProto.SentencePiece) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        _unescape_spaces(piece.piece).encode()
        if piece.type == _PieceType.NORMAL
        else b""
    )


def _bpe_merge_ranks(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build ``piece`` from its characters, or None if unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        spans = (
            (piece[start:end], position)
            for start, position, end in zip(boundaries, boundaries[1:], boundaries[2:])
        )
        candidates = [
            (ranks[merged], position) for merged, position in spans if merged in ranks
        ]
        if not candidates:
            return None
        rank, position = min(candidates)
        if merges and rank < merges[-1] // MAX_POSITIONS:
            raise ValueError(
                f"cannot encode with a model that ranks {piece!r} before its parts"
            )
        merges.append(rank * MAX_POSITIONS + position)
        boundaries.remove(position)
    return merges
