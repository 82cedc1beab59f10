"""SentencePiece encoding and decoding, with token ids that match the SentencePiece library.

Texts are split into words at boundaries that no piece can span. Each distinct word in the corpus is
segmented once using the relational lattice. Documents are then assembled from that lexicon, using a
size-limited broadcast for frequent words and a join for the rest.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    length,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from stowage.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    to_filtered_list_array,
    hash_strings,
    iter_slices,
    iter_text_slices,
)
from stowage.llm.columns import (
    document_key,
    unpack_row,
    pack_row,
    text_or_empty,
    with_struct_fields,
)
from stowage.llm.lattice import encode_words
from stowage.llm.lookup import BROADCAST_BYTES, split_hot_keys
from stowage.llm.piece_model import Alphabet, PieceModel
from stowage.llm.storage import Workspace, stored

# The lattice fold copies its accumulator at every edge, so its cost is quadratic in word length.
MAX_LATTICE_WORD_LENGTH = 256
_WORDS_PER_TASK = 40_000

# Less frequent words are joined to the few documents that use them instead of being broadcast.
_MIN_USES_TO_BROADCAST = 8

# An index of word hashes, followed by the words and their token ids in the same order.
_FrequentWordIndex = tuple[pd.Index, pa.Array, pa.Array]


def encode(
    docs: DataFrame, model: PieceModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and a ``round_trip`` flag for lossless decoding.

    A text round-trips unless it contains U+2581, which the model treats as a space. No BOS or EOS
    ids are added, and special token names in the input are encoded as plain text. All rows are
    returned, including duplicates. Null or empty text gives no ids, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    alphabet = model.alphabet()
    row_bytes = octet_length("word") + 4 * size("ids") + 48
    lexicon = build_lexicon(docs, model)
    frequent, rare = split_hot_keys(
        lexicon, row_bytes, broadcast_bytes, _MIN_USES_TO_BROADCAST
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _index_frequent_words(frequent)
    )

    @arrow_udf("array<string>")
    def rare_words_udf(texts: pa.Array) -> pa.Array:
        parts = [
            _extract_rare_words(texts[part], alphabet, broadcast_index.value)
            for part in iter_text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    @arrow_udf("struct<token_ids: array<int>, round_trip: boolean>")
    def assemble_udf(
        compressed: pa.Array, sizes: pa.Array, entries: pa.Array
    ) -> pa.Array:
        parts = [
            _assemble_token_ids(
                _decompress_texts(compressed[part]),
                entries[part].flatten(),
                alphabet,
                broadcast_index.value,
            )
            for part in iter_slices(sizes.to_numpy())
        ]
        return pa.concat_batches(parts).to_struct_array()

    join_key = document_key().alias("document")
    rare_words = docs.select(
        join_key,
        explode(array_distinct(rare_words_udf(_valid_utf8_text()))).alias("word"),
    )
    entries = collect_set(struct("word", "ids")).alias("entries")
    entries_by_doc = stored(
        rare_words.join(rare, "word").groupBy("document").agg(entries)
    )
    rows = docs.select(
        join_key,
        pack_row(docs.drop("text")),
        arrow_udf(_compress_texts, "binary")(_valid_utf8_text()).alias("packed"),
        octet_length(_valid_utf8_text()).alias("size"),
    )
    joined = rows.join(entries_by_doc, "document", "left")
    encoded = with_struct_fields(joined, assemble_udf("packed", "size", "entries"))
    return unpack_row(encoded, token_ids=col("token_ids"), round_trip=col("round_trip"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``, without a shuffle.

    A null list gives a null text. Control ids produce no output, null and out-of-vocabulary ids
    decode to the model's unknown token, and invalid UTF-8 is replaced with U+FFFD.
    """
    alphabet = model.alphabet()

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [alphabet.spell(id_lists[part]) for part in iter_slices(sizes)]
        )

    text = make_valid_utf8(decode_udf("token_ids").cast("string"))
    return encoded.withColumn("text", when(col("token_ids").isNotNull(), text))


def build_lexicon(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Materialize a table of each distinct ``word``, its count (``uses``) and its token ``ids``.

    The few words too long for the lattice, such as a line of one repeated letter, fall back to the
    SentencePiece library.
    """
    spark = docs.sparkSession
    alphabet = model.alphabet()
    model_proto = model.without_prefix()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                words = alphabet.words(batch["text"][part])
                yield pa.record_batch(
                    {"word": words.vocabulary, "uses": np.bincount(words.codes)}
                )

    @arrow_udf("array<int>")
    def sentencepiece_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for words in batches:
            ids = (np.array(processor.encode(word.as_py()), np.int32) for word in words)
            yield pa.array(list(ids), pa.list_(pa.int32()))

    counts = docs.select(_valid_utf8_text().alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    with Workspace(spark) as work:
        words = counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        words, n_words = work.store_and_count(words)
        n_partitions = max(
            spark.sparkContext.defaultParallelism, n_words // _WORDS_PER_TASK
        )
        fits_lattice = length("word") <= MAX_LATTICE_WORD_LENGTH
        segmented = encode_words(
            words.where(fits_lattice).repartition(n_partitions, "word"), model
        )
        long_words = words.where(~fits_lattice).withColumn(
            "ids", sentencepiece_udf("word")
        )
        return stored(segmented.unionByName(long_words))


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd, cutting shuffle size by a third versus Spark's default codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        map(compress, texts.cast(pa.large_binary()).to_pylist()), pa.binary()
    )


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(map(decompress, compressed.to_pylist()), pa.binary()).view(
        pa.string()
    )


def _index_frequent_words(frequent: pa.Table) -> _FrequentWordIndex:
    words = frequent["word"].combine_chunks().cast(pa.string())
    ids = frequent["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    return pd.Index(hash_strings(words)), words, ids


def _lookup_word_indices(
    words: pa.Array, frequent_index: _FrequentWordIndex
) -> np.ndarray:
    """Return each word's position in the frequent-word index, or -1 if it is absent.

    Hash matches are confirmed by string comparison to guard against collisions.
    """
    hash_index, frequent_words, _ = frequent_index
    if not hash_index.is_unique:
        return pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
    indices = hash_index.get_indexer(hash_strings(words))
    is_equal = pc.equal(
        words, frequent_words.take(pa.array(indices, mask=indices < 0))
    ).fill_null(False)
    return np.where(is_equal.to_numpy(zero_copy_only=False), indices, -1)


def _extract_rare_words(
    texts: pa.Array, alphabet: Alphabet, frequent_index: _FrequentWordIndex
) -> pa.Array:
    words = alphabet.words(texts)
    is_rare = _lookup_word_indices(words.vocabulary, frequent_index) < 0
    codes = to_filtered_list_array(words.codes, words.offsets, is_rare[words.codes])
    return to_list_array(words.vocabulary.take(codes.values), codes.offsets)


def _assemble_token_ids(
    texts: pa.Array,
    entries: pa.StructArray,
    alphabet: Alphabet,
    frequent_index: _FrequentWordIndex,
) -> pa.RecordBatch:
    words = alphabet.words(texts)
    frequent_ids = frequent_index[2]
    indices = _lookup_word_indices(words.vocabulary, frequent_index)
    is_rare = indices < 0
    entry_indices = pc.index_in(words.vocabulary.filter(is_rare), entries.field("word"))
    rare_ids = entries.field("ids").cast(frequent_ids.type).take(entry_indices)
    ids = pa.concat_arrays([frequent_ids.take(indices[~is_rare]), rare_ids])
    code_to_row = np.empty(len(indices), np.int32)
    code_to_row[np.argsort(is_rare, kind="stable")] = np.arange(len(indices))
    ids_by_word = ids.take(code_to_row[words.codes])
    ids_by_text = to_list_array(
        ids_by_word.values, ids_by_word.offsets.take(words.offsets)
    )
    round_trip = pc.equal(alphabet.spell(ids_by_text), texts.view(pa.binary()))
    return pa.record_batch({"token_ids": ids_by_text, "round_trip": round_trip})
