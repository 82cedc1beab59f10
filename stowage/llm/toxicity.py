"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic documents but rarely clean ones, and unlabelled text contains both.
Given the class prior (the fraction of toxic text), the negative-class risk can still be estimated:
it is the risk of labelling all unlabelled text clean, minus the prior times the risk of labelling
the positives clean. A flexible model drives this estimate below zero by overfitting the positives,
so training keeps it non-negative with a gradient ascent step when needed (Kiryo et al., 2017).

The model is a logistic regression over terms: words, and word prefixes to cover inflections. Each
term has a presence feature, independent of text length, and a density feature. Weights are
non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

import math
import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, greatest, lit, log, when

from stowage.llm.batches import (
    EncodedWords,
    to_list_array,
    to_string_array,
    hash_strings,
    map_texts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    raw_bytes,
    split_words,
)
from stowage.llm.columns import with_struct_fields
from stowage.llm.lookup import count_keys
from stowage.llm.samples import sample_documents
from stowage.llm.storage import Workspace

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_STEM_BYTES = range(4, 13)
_FNV_PRIME = np.int64(0x100000001B3)

# A term's density saturates at two occurrences, plus one more per this many words of text.
_WORDS_PER_OCCURRENCE = 200

_STEPS, _STEP_SIZE, _SPARSITY = 500, 0.1, 0.003


class ToxicityModel(NamedTuple):
    """Term hashes, their presence weights followed by their density weights, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format, with one row per text and one column per weight."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def chances(self, weights: np.ndarray, bias: float) -> np.ndarray:
        logits = bias + np.bincount(
            self.rows, self.values * weights[self.columns], self.n_rows
        )
        return np.exp(-np.logaddexp(0, -logits))

    def mean_chance(self, theta: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean probability and its gradient. ``theta`` is the weights, then the bias."""
        probs = self.chances(theta, theta[-1])
        logit_grads = probs * (1 - probs) / self.n_rows
        weight_grads = np.bincount(
            self.columns, self.values * logit_grads[self.rows], len(theta) - 1
        )
        return probs.mean(), np.append(weight_grads, logit_grads.sum())


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 512,
) -> ToxicityModel:
    """Fit a model on ``docs``, using those whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the fraction of ``docs`` that is toxic, confirmed or not. Training samples at most
    ``max_confirmed`` and ``max_unlabelled`` distinct documents. Spark selects the ``max_terms``
    terms most overrepresented in the positives, and only their features are collected to the
    driver. With no positives, or a prior of 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    positive_df = sample_documents(
        docs, max_confirmed, confirmed.select("doc_id").distinct()
    )
    with Workspace(docs.sparkSession) as workspace:
        positive_df, n_positive = workspace.store_and_count(positive_df)
        if not n_positive or prior in (0, 1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))
        unlabelled_df, n_unlabelled = workspace.store_and_count(
            sample_documents(docs, max_unlabelled)
        )
        evidence_df = _score_term_evidence(
            positive_df, n_positive, unlabelled_df, n_unlabelled, prior
        )
        significant_df = evidence_df.where(col("evidence") > math.log(n_positive))
        terms = (
            significant_df.orderBy(desc("evidence"), "key")
            .limit(max_terms)
            .toArrow()["key"]
        )
        terms = terms.to_numpy()
        features = _collect_features(positive_df, terms), _collect_features(
            unlabelled_df, terms
        )
    theta = minimize_risk(*features, prior, 2 * len(terms))
    return ToxicityModel(terms, theta[:-1], float(theta[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, higher for toxic texts. Null or empty texts score lowest.

    Words are split on ASCII whitespace and punctuation, and ASCII letters are lowercased. Each row
    is scored from its text alone, without a shuffle.
    """

    def score_batch(texts: pa.Array) -> dict[str, object]:
        return {
            "score": _extract_features(texts, model.terms).chances(
                model.weights, model.bias
            )
        }

    return with_struct_fields(docs, map_texts(score_batch, "score double"))


def minimize_risk(
    positive: SparseFeatures, unlabelled: SparseFeatures, prior: float, n_weights: int
) -> np.ndarray:
    """Minimize the non-negative PU risk under sigmoid loss. Return the weights, then the bias."""
    theta = np.append(np.zeros(n_weights), _logit(prior))
    l1_penalty = np.append(
        np.full(n_weights, _SPARSITY * prior / math.sqrt(positive.n_rows)), 0
    )
    moment1 = np.zeros_like(theta)
    moment2 = np.zeros_like(theta)
    for step in range(1, _STEPS + 1):
        positive_mean, positive_grad = positive.mean_chance(theta)
        unlabelled_mean, unlabelled_grad = unlabelled.mean_chance(theta)
        clean_risk = unlabelled_mean - prior * positive_mean
        clean_risk_grad = unlabelled_grad - prior * positive_grad
        toxic_risk_grad = -prior * positive_grad
        grad = l1_penalty + (
            toxic_risk_grad + clean_risk_grad if clean_risk >= 0 else -clean_risk_grad
        )
        # Adam's moving averages (Kingma and Ba, 2015) let rare terms learn as fast as common ones.
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        theta -= _STEP_SIZE * (1 - step / _STEPS) * direction
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta


def _extract_words_and_terms(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Return the words and, per distinct word, its hash and prefix hashes (0 if too short)."""
    data, offsets = raw_bytes(texts)
    words = split_words(
        to_string_array(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )
    data, offsets = raw_bytes(words.vocabulary)
    starts, lengths = offsets[:-1], np.diff(offsets)
    terms = [hash_strings(words.vocabulary)]
    prefix_hashes = np.ones(len(starts), np.int64)
    for length in range(1, _STEM_BYTES.stop):
        prefix_hashes = (
            prefix_hashes ^ data.take(starts + length - 1, mode="clip")
        ) * _FNV_PRIME
        if length in _STEM_BYTES:
            terms.append(prefix_hashes * (lengths >= length))
    return words, np.column_stack(terms)


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, terms = _extract_words_and_terms(texts)
    terms_per_text = [
        pd.unique(terms[words.codes[start:end]].ravel())
        for start, end in pairwise(words.offsets)
    ]
    terms_per_text = [hashes[hashes != 0] for hashes in terms_per_text]
    return np.concatenate(terms_per_text), sizes_to_offsets(
        list(map(len, terms_per_text))
    )


def _extract_features(texts: pa.Array, model_terms: np.ndarray) -> SparseFeatures:
    words, terms = _extract_words_and_terms(texts)
    term_indices = pd.Index(model_terms).get_indexer(terms.ravel()).reshape(terms.shape)
    matched_positions = np.flatnonzero((term_indices >= 0).any(axis=1)[words.codes])
    term_indices = term_indices[words.codes[matched_positions]]
    flat_indices = (
        offsets_to_parent_indices(words.offsets)[matched_positions, None]
        * len(model_terms)
        + term_indices
    )
    flat_indices, counts = np.unique(
        flat_indices[term_indices >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(model_terms))
    density = np.minimum(
        1, counts / (2 + np.diff(words.offsets)[rows] / _WORDS_PER_OCCURRENCE)
    )
    columns = np.r_[columns, columns + len(model_terms)]
    values = np.r_[np.ones(len(rows)), density]
    order = np.argsort(np.r_[rows, rows], kind="stable")
    return SparseFeatures(len(texts), np.repeat(rows, 2), columns[order], values[order])


def _score_term_evidence(
    positive_df: DataFrame,
    n_positive: int,
    unlabelled_df: DataFrame,
    n_unlabelled: int,
    prior: float,
) -> DataFrame:
    """Score how overrepresented each term ``key`` is in the positives (scaled KL divergence, nats).

    The background rate is floored at the rate that toxic documents alone imply, even if the
    unlabelled sample suggests a lower one.
    """
    labelled_df = positive_df.withColumn("confirmed", lit(True))
    combined_df = labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
    counts_df = count_keys(combined_df, _distinct_terms, col("confirmed"))
    pos_rate = col("trained") / (n_positive + 1)
    base_rate = greatest(
        (col("uses") - col("trained")) / (n_unlabelled + 1), prior * pos_rate
    )
    divergence = pos_rate * log(pos_rate / base_rate) + (1 - pos_rate) * log(
        (1 - pos_rate) / (1 - base_rate)
    )
    return counts_df.select(
        "key", when(pos_rate > base_rate, n_positive * divergence).alias("evidence")
    )


def _collect_features(sample_df: DataFrame, terms: np.ndarray) -> SparseFeatures:
    def featurize_batch(texts: pa.Array) -> dict[str, object]:
        features = _extract_features(texts, terms)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return {
            "at": to_list_array(features.columns, offsets),
            "values": to_list_array(features.values, offsets),
        }

    features_df = with_struct_fields(
        sample_df, map_texts(featurize_batch, "at array<long>, values array<double>")
    )
    table = features_df.drop("text").toArrow().sort_by("draw")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("at", "values")
    )
    sizes = pc.list_value_length(table["at"]).to_numpy()
    return SparseFeatures(
        len(table), offsets_to_parent_indices(sizes_to_offsets(sizes)), columns, values
    )


def _logit(probability: float) -> float:
    with np.errstate(divide="ignore"):
        return float(np.log(probability) - np.log1p(-probability))
