"""Executor-side helpers that convert Arrow batches of text to byte, word and hash arrays."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stowage.llm.columns import text_or_empty

# Texts are processed in slices of roughly this size to bound per-task memory usage.
SLICE_BYTES = 2**21


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        return hash_strings(self.vocabulary)[self.codes]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_filtered_list_array(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Build an Arrow list array from flat values and offsets, keeping values where ``mask`` is set."""
    selected_indices = np.flatnonzero(mask)
    return to_list_array(
        values[selected_indices], np.searchsorted(selected_indices, offsets)
    )


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of the strings within them."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`raw_bytes`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def encode_words(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    """Dictionary-encode the flattened words of a batch of texts."""
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return encode_words(
        tokens.filter(is_word),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def iter_slices(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose sizes sum to roughly ``target_size``. No row is split or skipped.

    Unused memory is released before each slice, since Arrow's memory pool would otherwise retain it.
    """
    starts = np.unique(sizes_to_offsets(sizes)[:-1] // target_size, return_index=True)[
        1
    ].tolist()
    for row_slice in map(slice, starts, [*starts[1:], len(sizes)]):
        pa.default_memory_pool().release_unused()
        yield row_slice


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of roughly ``target_bytes``, adding a fixed overhead per text for its output row."""
    return iter_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 512, target_bytes
    )


def map_texts(
    batch_fn: Callable[[pa.Array], Mapping[str, object]], fields: str
) -> Column:
    """Map ``text`` to a struct column. ``batch_fn`` takes null-free slices and returns the fields."""

    @arrow_udf(f"struct<{fields}>")
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(batch_fn(texts[row_slice]))
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return map_texts_udf(text_or_empty())
