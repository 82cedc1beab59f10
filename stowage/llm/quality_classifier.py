"""A k-nearest-neighbours classifier for document quality.

Each text is represented as a TF-IDF vector over three kinds of terms: hashed words, word lengths
and word shapes. A shape encodes the character classes in a word and whether it repeats the previous
word. Latent semantic analysis, fitted on the labelled examples, reduces the dimensionality. The
example vectors are broadcast, and every document is compared with all of them in blocks.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from stowage.llm.batches import (
    to_list_array,
    hash_strings,
    map_texts,
    offsets_to_parent_indices,
    raw_bytes,
    split_words,
)
from stowage.llm.columns import with_struct_fields
from stowage.llm.samples import sample_documents

# ASCII character classes that define a word's shape. Other characters count as lowercase letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]{}-",
    "#$%&*",
    "+/<=>@\\^_`|~",
)
_SHAPES, _LENGTHS, _WORD_BUCKETS = 512, 32, 480
N_TERMS = _SHAPES + _LENGTHS + _WORD_BUCKETS

# Unit vectors are scaled to this norm and rounded. Their dot products are then exact in float32,
# so neighbours and ties do not depend on how rows are batched.
_QUANTIZATION_SCALE = 2048
_PRODUCTS_PER_BLOCK = 2**20


class NeighbourModel(NamedTuple):
    """The term-to-latent projection matrix, and the training examples' vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, dimensions: int = 48
) -> NeighbourModel:
    """Fit the model on documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled, which bounds the data collected (4 kB each) and
    broadcast. Null labels are ignored, and multiple labels for the same id are averaged. Returns
    an empty model if there are no examples.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).where(
        "label BETWEEN 0 AND 1"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))

    def vectorize(texts: pa.Array) -> dict[str, object]:
        values = term_frequencies(texts).ravel()
        return {"terms": to_list_array(values, np.arange(len(texts) + 1) * N_TERMS)}

    sample = sample_documents(docs, max_examples, valid_labels)
    sample = (
        with_struct_fields(sample, map_texts(vectorize, "terms array<float>"))
        .drop("text")
        .toArrow()
    )
    order = np.argsort(sample["draw"].to_numpy())
    terms = pc.list_flatten(sample["terms"]).to_numpy().reshape(-1, N_TERMS)[order]
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    blocks = np.array_split(terms, len(terms) // 1024 + 1)
    tfidf_blocks = (_normalize_rows(block * idf) for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in tfidf_blocks)
    )
    projection = (
        idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, ::-1][:, :dimensions]
    )
    examples = np.vstack([_project_to_latent(block, projection) for block in blocks])
    return NeighbourModel(projection, examples, sample["label"].to_numpy()[order])


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 7
) -> DataFrame:
    """Add ``score``, the mean label of the nearest examples weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. A text with no similar example, such as a
    null or empty text, gets the mean of all labels. An empty model scores every text 0.5. Each
    score depends only on the row's text, so no shuffle is needed.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict[str, object]:
        projection, examples, labels = broadcast_model.value
        if not len(labels):
            return {"score": np.full(len(texts), 0.5)}
        vectors = _project_to_latent(term_frequencies(texts), projection)
        blocks = np.array_split(
            vectors, len(vectors) * len(labels) // _PRODUCTS_PER_BLOCK + 1
        )
        scores = [
            _knn_weighted_vote(block @ examples.T, labels, neighbours)
            for block in blocks
        ]
        return {"score": np.concatenate(scores)}

    return with_struct_fields(docs, map_texts(score_batch, "score double"))


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a text-by-term matrix of sqrt(term count / word count)."""
    words = split_words(texts)
    data, byte_offsets = raw_bytes(words.vocabulary)
    class_masks = np.ones(256, np.uint8)
    for bit, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_masks[list(characters.encode())] = 1 << bit
    shapes = np.bitwise_or.reduceat(class_masks[data], byte_offsets[:-1])
    lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _LENGTHS - 1)
    buckets = hash_strings(pc.ascii_lower(words.vocabulary)) % _WORD_BUCKETS
    row_offsets = offsets_to_parent_indices(words.offsets) * N_TERMS
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(row_offsets, prepend=-1) == 0
    )
    term_ids = (
        shapes[words.codes] + 256 * is_repeat,
        (_SHAPES + lengths)[words.codes],
        (_SHAPES + _LENGTHS + buckets)[words.codes],
    )
    counts = sum(
        np.bincount(row_offsets + ids, minlength=len(texts) * N_TERMS)
        for ids in term_ids
    )
    n_words = np.maximum(np.diff(words.offsets), 1)
    return np.sqrt(counts.reshape(-1, N_TERMS) / n_words[:, None]).astype(np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _project_to_latent(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return np.rint(_QUANTIZATION_SCALE * _normalize_rows(terms @ projection)).astype(
        np.float32
    )


def _knn_weighted_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    kth = max(0, len(labels) - neighbours)
    min_similarity = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth, None], 1
    )
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= min_similarity), len(labels)
    )
    weights = similarities[rows, neighbour_indices]
    total_weight = np.bincount(rows, weights, len(similarities))
    positive_weight = np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    )
    return np.where(
        total_weight > 0, positive_weight / np.maximum(total_weight, 1), labels.mean()
    )
