"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

In each epoch, every shard of the examples runs FTRL from the same starting state, and Spark averages the updates.
The model has a fixed size, and a score is the sparse dot product of its weights with a text's n-gram features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    concat_ranges,
    mix64,
    segment_sums,
    iter_slices,
    split_words,
)
from tillhouse.llm.frames import (
    CELL_SCHEMA,
    SLICE_BYTES,
    to_sparse_cells,
    sliced_udf,
    sum_cells,
    sanitize_text,
)
from tillhouse.session import materialize

DITTO = 1
# Constant value of the bias feature, on the same scale as a common word's relative frequency.
BIAS = 0.1


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing of n-grams of 1 to `orders` words into `2**bits` buckets, preserving case and punctuation.

    Feature values are relative frequencies, so they are independent of text length. A word equal to the previous one
    is replaced by the `DITTO` sentinel, so all immediate repetitions look alike. One extra feature holds the bias.
    """

    orders: int = 2
    bits: int = 18

    def cells(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's feature index and the per-text offsets. N-grams are padded at the start of a text."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
        has_prev_word = concat_ranges(0, np.diff(offsets)) > 0
        hashes[has_prev_word & (hashes == np.roll(hashes, 1))] = DITTO
        ngrams = [hashes]
        while len(ngrams) < self.orders:
            ngrams.append(
                mix64(np.roll(ngrams[-1], 1) * has_prev_word * GOLDEN_RATIO_64 + hashes)
            )
        return (np.column_stack(ngrams).ravel() >> 64 - self.bits).view(
            np.int64
        ), self.orders * offsets


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-Proximal learning rate, regularisation and schedule. At most `max_examples` labelled rows are used."""

    alpha: float = 100.0
    beta: float = 0.03
    l1: float = 1e-4
    l2: float = 1e-5
    epochs: int = 3
    shards: int = 6
    max_examples: int = 30_000


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A trained logistic regression model with one weight per hashed feature."""

    features: FeatureConfig
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full, untruncated text. Null and empty texts use only the bias."""

        def score_batch(texts: pa.Array) -> pa.Array:
            indices, offsets = self.features.cells(texts)
            weight_sums = segment_sums(
                self.weights.take(indices).astype(np.float64), offsets
            )
            return pa.array(
                _sigmoid(
                    BIAS * self.weights[-1]
                    + weight_sums / np.maximum(np.diff(offsets), 1)
                )
            )

        return sliced_udf(score_batch, "double")(sanitize_text(text))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    features: FeatureConfig = FeatureConfig(),
    learning: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train a classifier on the documents labelled 0 or 1, sampling by key hash if they exceed `max_examples`.

    Null keys and other labels are ignored. Rows are deduplicated, and a key with both labels yields one example per
    class. With no examples, every text scores 0.5. Only the key, text and label columns are read.
    """
    keyed_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("label")
    )
    valid_labels = keyed_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "label").limit(
        learning.max_examples
    )
    examples = docs.select(
        F.col(key).alias("id"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    examples = materialize(examples.distinct())

    state = np.zeros((2, 2**features.bits + 1))
    for epoch in range(learning.epochs):
        shuffle_key = F.xxhash64("id", F.lit(epoch))
        state = _train_epoch(
            examples.repartition(learning.shards, shuffle_key).sortWithinPartitions(
                shuffle_key
            ),
            state,
            features,
            learning,
        )
    return QualityClassifier(
        features, _compute_ftrl_weights(*state, learning).astype(np.float32)
    )


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    features: FeatureConfig,
    learning: TrainingConfig,
) -> np.ndarray:
    """Train one epoch. `state` holds each feature's adjusted gradient sum (`z`) and sum of squared gradients (`n`)."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state, num_examples = state.copy(), 0
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            num_examples = num_examples + len(batch)
            for indices, offsets in map(
                features.cells, iter_slices(batch["text"], SLICE_BYTES)
            ):
                for start, end in pairwise(offsets.tolist()):
                    _ftrl_update(
                        *local_state, indices[start:end], next(labels), learning
                    )
        yield to_sparse_cells(num_examples * np.append(local_state - state, 1))

    weighted_sums = sum_cells(
        examples.mapInArrow(train_partition, CELL_SCHEMA), state.size + 1
    )
    return state + weighted_sums[:-1].reshape(state.shape) / max(weighted_sums[-1], 1)


def _ftrl_update(
    z: np.ndarray,
    n: np.ndarray,
    ngram_indices: np.ndarray,
    label: float,
    learning: TrainingConfig,
) -> None:
    indices, counts = np.unique(ngram_indices, return_counts=True)
    indices = np.append(indices, len(z) - 1)
    values = np.append(counts / max(len(ngram_indices), 1), BIAS)
    n_old = n[indices]
    weights = _compute_ftrl_weights(z[indices], n_old, learning)
    gradient = (_sigmoid(weights @ values) - label) * values
    n[indices] = n_new = n_old + gradient**2
    z[indices] += (
        gradient - weights * (np.sqrt(n_new) - np.sqrt(n_old)) / learning.alpha
    )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, learning: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss. A weight is exactly zero if `|z| <= l1`."""
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - learning.l1, 0)
    return -thresholded_z / (
        (learning.beta + np.sqrt(n)) / learning.alpha + learning.l2
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
