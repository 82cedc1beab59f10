"""Test that lattice encoding matches the SentencePiece library and that decoding round-trips."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stowage.llm import queries
from stowage.llm.piece_model import DEFAULT_MODEL, PieceModel
from stowage.llm.sentence_pieces import decode, encode
from stowage.llm.storage import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    inject_task_failures,
    create_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def rows(library):
    """Return rows with random piece sequences, runs with tied merges and words of varied length."""
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(259, id_limit), k=12))
        for id_limit in [600, 32_000] * 150
    ]
    texts += ["".join(rng.choices("ae -=\r\n", k=40)) for _ in range(100)]
    runs = [unit * n for unit in ("a", " ", "-", "in") for n in range(40)]
    texts += [*runs, *(run + "x" for run in runs), generate_text(0, 600_000, 500)]
    texts += ["a" * 255, "a" * 256, "ab" * 20_000, "<s> <unk> <0x41>", "a▁b"]
    return [*enumerate(texts, 1000), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, model, library, rows, broadcast_bytes
):
    docs = add_conflicting_columns(
        inject_task_failures(documents(spark, rows)), "Token_Ids", "entries", "word"
    )
    encoded_df = stored(encode(docs, model, broadcast_bytes))
    expected = [(i, library.encode(text or ""), text != "a▁b") for i, text in rows]
    assert_rows_equal(encoded_df.select("doc_id", "token_ids", "round_trip"), expected)
    assert preserves_conflicting_columns(encoded_df)
    expected_texts = [(i, (text or "").replace("▁", " ")) for i, text in rows]
    assert_rows_equal(
        decode(encoded_df, model).select("doc_id", "text"), expected_texts
    )


def test_unigram_model_finds_most_likely_segmentation(
    spark, model_file, rows, tmp_path
):
    # Reuse the same pieces with synthetic scores that sum without rounding error.
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(256, 4096) / 256
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = dict([*rows[:300], EDGE_CASE_ROWS[4]])
    encoded_df = encode(
        documents(spark, texts.items()), PieceModel(tmp_path / "unigram.model")
    )
    for doc_id, ids, round_trip in collect_rows(encoded_df):
        expected_ids = library.encode(texts[doc_id])
        assert round_trip and sum(map(library.get_score, ids)) == sum(
            map(library.get_score, expected_ids)
        )


def test_job_matches_sentencepiece_token_ids(spark, sample, library):
    docs = pq.read_table(sample / "documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: library.encode(doc["text"]) for doc in docs}
    expected = [(doc_id, ids, True, len(ids)) for doc_id, ids in ids_by_doc.items()]
    assert_rows_equal(queries.encoded_documents(spark, str(sample)), expected)


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, 3 + 0xC3],
        [*word_ids, 32_000, None, -1],
    ]
    decoded_df = decode(
        create_df(spark, "token_ids ARRAY<INT>", *((ids,) for ids in id_lists)), model
    )
    expected = [None, "", "word", "word�", "word" + " ⁇ " * 3]
    assert [text for (text,) in collect_rows(decoded_df.select("text"))] == expected


def test_encode_handles_invalid_utf8_and_empty_corpus(spark, model, library):
    docs = documents(spark, [(1, "")]).withColumn("text", lit(b"a\xffb").cast("string"))
    assert_rows_equal(
        encode(docs, model).select("token_ids"), [(library.encode("a�b"),)]
    )
    assert encode(documents(spark, []), model).isEmpty()


def test_rejects_model_with_unsupported_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalizes text"):
        PieceModel(tmp_path / "other.model")
