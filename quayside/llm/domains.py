"""A softmax classifier that predicts the probability of a text belonging to each domain."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    Batches,
    iter_chunks,
    document_id,
    map_batches,
    lengths_to_offsets,
    segment_sums,
    sanitize_text,
)
from quayside.llm.words import EncodedWords, split_words
from quayside.workspace import scratch_table

MAX_LABELLED_ROWS = 4000
MAX_LABELLED_BYTES = 16 * 1024 * 1024

_N_SLOTS = 1 << 18
_VARIETY_SLOTS = 10
_VARIETY_VALUE = 3
_MAX_FEATURES = 2048
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.3
_REG_PARAM = 3e-4


class DomainModel(NamedTuple):
    """A softmax model over ``domains``, with per-feature ``weights`` and per-domain ``biases``.

    Words are hashed to slots. ``feature_of`` maps a slot to its feature index, or -1 if unused.
    """

    domains: tuple[str, ...]
    feature_of: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def posteriors(self, vectors: _SparseVectors) -> np.ndarray:
        """Return each domain's probability for each text, given vectors keyed by feature index."""
        products = np.take(self.weights, vectors.key, axis=1) * vectors.value
        logits = (
            segment_sums(products, lengths_to_offsets(vectors.counts))
            + self.biases[:, None]
        )
        exp_logits = np.exp(logits - logits.max(0, initial=-np.inf))
        return exp_logits / exp_logits.sum(0)


class _SparseVectors(NamedTuple):
    """Concatenated sparse vectors: per-vector entry ``counts``, with flat key and value arrays."""

    counts: np.ndarray
    key: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords) -> _SparseVectors:
        """Build vectors that map each word's hash slot to sqrt(term frequency per 100 words).

        An extra entry encodes lexical diversity: the fraction of a text's words that occur once.
        """
        row_ids, word_ids, term_counts = words.frequencies()
        slots = (words.hashes() % np.uint64(_N_SLOTS - _VARIETY_SLOTS)).astype(np.int32)
        values = np.sqrt(100 * term_counts / words.counts()[row_ids], dtype=np.float32)
        offsets = lengths_to_offsets(
            np.bincount(row_ids, minlength=len(words.counts()))
        )
        diversity_slots = (
            _VARIETY_SLOTS
            * segment_sums(term_counts == 1, offsets)
            // (words.counts() + 1)
        )
        keys = np.insert(
            slots[word_ids] + _VARIETY_SLOTS, offsets[:-1], diversity_slots
        )
        return cls(
            np.diff(offsets) + 1, keys, np.insert(values, offsets[:-1], _VARIETY_VALUE)
        )

    def rekeyed(self, key_mapping: np.ndarray) -> _SparseVectors:
        """Remap the keys, dropping entries whose new key is negative."""
        keys = key_mapping[self.key]
        mask = keys >= 0
        return _SparseVectors(
            segment_sums(mask, lengths_to_offsets(self.counts)),
            keys[mask],
            self.value[mask],
        )


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    max_bytes: int = MAX_LABELLED_BYTES,
) -> DomainModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``domain``).

    Training runs on the driver, on a hash-based sample of at most ``max_rows`` untruncated texts
    and ``max_bytes`` in total. Null labels are ignored, and conflicting labels are all kept.
    """
    labels = labels.select(document_id(), F.col("domain").cast("string")).dropna()
    matched_labels = labels.join(docs.select(document_id()), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(
        max_rows
    )
    labeled_docs = (
        docs.select(document_id(), sanitize_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    sample_key = F.xxhash64("doc_id", "domain", "text")
    n_bytes = F.octet_length("text")
    with scratch_table(
        labeled_docs.filter(n_bytes <= max_bytes).withColumn("lot", sample_key)
    ) as sample:
        doc_sizes = (
            sample.select("lot", n_bytes).orderBy("lot").limit(max_rows).collect()
        )
        n_within_budget = np.searchsorted(
            np.cumsum([n_bytes for _, n_bytes in doc_sizes]), max_bytes, "right"
        )
        is_sampled = (
            F.col("lot") <= doc_sizes[n_within_budget - 1].lot
            if doc_sizes
            else F.lit(False)
        )
        return _fit(sample.filter(is_sampled).toArrow().sort_by("lot"))


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``posteriors`` (a domain-to-probability map).

    ``n_tokens`` is a word count; replace it with a tokenizer's count where that matters. Null or
    empty texts have no tokens, so their posteriors can be ignored. The map is empty if the model
    has no domains.
    """

    def predict(batches: Batches) -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            posteriors = model.posteriors(
                _SparseVectors.of(words).rekeyed(model.feature_of)
            )
            yield {
                "doc_id": chunk["doc_id"],
                "n_tokens": words.counts(),
                "posteriors": [
                    list(zip(model.domains, row)) for row in posteriors.T.tolist()
                ],
            }

    schema = "doc_id bigint, n_tokens bigint, posteriors map<string, double>"
    return map_batches(docs.select(document_id(), sanitize_text()), predict, schema)


def _fit(sample: pa.Table) -> DomainModel:
    domains, labels = np.unique(
        np.array(sample["domain"].to_pylist(), object), return_inverse=True
    )
    one_hot_labels = np.eye(len(domains))[:, labels]
    slot_to_feature = np.full(_N_SLOTS, -1, np.int16)
    parameters = np.zeros((len(domains), _MAX_FEATURES + 1))
    model = DomainModel(
        tuple(domains), slot_to_feature, parameters[:, :-1], parameters[:, -1]
    )
    if len(domains) < 2:
        return model

    chunk_vectors = (
        _SparseVectors.of(split_words(chunk["text"]))
        for chunk in iter_chunks(sample.to_batches())
    )
    vectors = _SparseVectors(*map(np.concatenate, zip(*chunk_vectors)))
    slot_to_feature[_select_slots_by_chi_squared(vectors, labels)] = np.arange(
        _MAX_FEATURES
    )
    vectors = vectors.rekeyed(slot_to_feature)

    # Minimize the mean cross-entropy with AdaGrad.
    squared_grad_sum = np.full(parameters.shape, 1e-3)
    for _ in range(_TRAINING_STEPS):
        errors = (model.posteriors(vectors) - one_hot_labels) / len(labels)
        entry_grads = np.repeat(errors, vectors.counts, axis=1) * vectors.value
        weight_grads = np.array(
            [np.bincount(vectors.key, row, _MAX_FEATURES) for row in entry_grads]
        )
        gradient = np.column_stack(
            [weight_grads + _REG_PARAM * model.weights, errors.sum(1)]
        )
        squared_grad_sum += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def _select_slots_by_chi_squared(
    vectors: _SparseVectors, labels: np.ndarray
) -> np.ndarray:
    """Select the slots whose presence depends most on the domain, by the chi-squared statistic."""
    entry_labels = np.repeat(labels, vectors.counts)
    slot_counts = np.bincount(vectors.key, minlength=_N_SLOTS)
    chi_squared = np.zeros(_N_SLOTS)
    for domain in range(labels.max() + 1):
        domain_slots = vectors.key[entry_labels == domain]
        expected = slot_counts * len(domain_slots) / max(len(vectors.key), 1)
        chi_squared += (
            np.bincount(domain_slots, minlength=_N_SLOTS) - expected
        ) ** 2 / (expected + 1)
    return np.argsort(-chi_squared, kind="stable")[:_MAX_FEATURES]
