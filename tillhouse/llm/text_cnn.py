"""A small convolutional network over hashed word embeddings (Kim, 2014), implemented in NumPy.

Filters of one, two and three words are convolved over the full text, followed by global max pooling
and a logistic output. A single toxic passage therefore has the same effect at any text length.
A word's embedding is the sum of the embeddings of its own hash bucket and its stem's bucket, so
that inflections of a word share parameters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from xxhash import xxh32_intdigest

from tillhouse.llm.training import count_buckets_by_class, ngram_hashes, sigmoid

NUM_BUCKETS = 1 << 22
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
STEM_LENGTH = 5

_WORD_PATTERN = re.compile(r"\w+")
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WINDOW_BATCH_SIZE = 1 << 14
_FEWEST_STEPS, _FEWEST_EPOCHS = 3000, 2
_LEARNING_RATE, _EMBEDDING_RATE = 0.1, 0.05
# Prior log-odds that a word indicates the positive class: about 1 in 3,000.
_MARKER_LOG_ODDS = -8.0


def hash_words(text: bytes) -> np.ndarray:
    """Return a (word bucket, stem bucket) row for each word of the lowercased text."""
    words = _WORD_PATTERN.findall(text.decode(errors="replace").lower())
    hashes = [
        np.fromiter(
            map(xxh32_intdigest, map(str.encode, forms), repeat(seed)), np.uint32
        )
        for seed, forms in enumerate([words, [word[:STEM_LENGTH] for word in words]])
    ]
    return np.column_stack(hashes) % NUM_BUCKETS


@dataclass(frozen=True)
class TextCnn:
    """A binary CNN text classifier.

    `rows` maps hash buckets to indices in `embeddings`. Index 0 is a zero vector shared by all
    untrained buckets. Each row of `filters` spans `_MAX_KERNEL_WIDTH` words and is zero-padded
    beyond its own kernel width.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def margin(self, features: np.ndarray) -> float:
        pooled, _ = self._pool(self._padded_rows(features))
        return float(self.output @ pooled + self.output_bias)

    def _padded_rows(self, word_buckets: np.ndarray) -> np.ndarray:
        """Return embedding indices, right-padded so every word, or an empty text, has a window."""
        return np.vstack(
            [
                self.rows.take(word_buckets),
                np.zeros((_MAX_KERNEL_WIDTH, word_buckets.shape[1]), np.int32),
            ]
        )

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return self.embeddings.take(indices.T, axis=0).sum(axis=0)

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and the position where it occurs."""
        pooled = np.zeros(len(self.filters), np.float32)
        positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(indices) - _MAX_KERNEL_WIDTH + 1, _WINDOW_BATCH_SIZE):
            vectors = self._embed(
                indices[start : start + _WINDOW_BATCH_SIZE + _MAX_KERNEL_WIDTH - 1]
            )
            num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
            windows = np.hstack(
                [
                    vectors[shift : shift + num_windows]
                    for shift in range(_MAX_KERNEL_WIDTH)
                ]
            )
            feature_maps = self.filters @ windows.T
            batch_max = feature_maps.max(axis=1) + self.filter_biases
            positions = np.where(
                batch_max > pooled, start + feature_maps.argmax(axis=1), positions
            )
            pooled = np.maximum(pooled, batch_max)
        return pooled, positions

    def gradients(
        self, word_buckets: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Backpropagate the log loss of one text.

        Returns the gradients of the filters, filter biases, output weights, output bias and the
        embeddings in each filter's max-pooled window, followed by the indices of those embeddings.
        """
        indices = self._padded_rows(word_buckets)
        pooled, positions = self._pool(indices)
        error = sigmoid(self.output @ pooled + self.output_bias) - label
        conv_grad = error * self.output * (pooled > 0)
        active_indices = indices[
            (positions[:, None] + np.arange(_MAX_KERNEL_WIDTH)).ravel()
        ]
        windows = self._embed(active_indices).reshape(self.filters.shape)
        embedding_grad = (conv_grad[:, None] * self.filters).reshape(
            -1, 1, EMBEDDING_DIM
        )
        filter_grad = conv_grad[:, None] * windows * (self.filters != 0)
        return [
            filter_grad,
            conv_grad,
            error * pooled,
            error,
            embedding_grad,
        ], active_indices


def fit_cnn(features: Sequence[np.ndarray], labels: np.ndarray) -> TextCnn:
    """Train on the `hash_words` features of labelled texts, one text per step.

    The embeddings use plain SGD, so that a word seen once gets only a small update. All other
    weights use Adagrad.
    """
    rng = np.random.default_rng(0)
    model = _initialize_model(features, labels, rng)
    weights = [model.filters, model.filter_biases, model.output, model.output_bias]
    accumulators = [np.full_like(weight, 0.1) for weight in weights]
    for _ in range(max(_FEWEST_EPOCHS, _FEWEST_STEPS // max(len(labels), 1))):
        for i in rng.permutation(len(labels)):
            word_buckets, label = features[i], labels[i]
            (*gradients, embedding_grad), active_indices = model.gradients(
                word_buckets, label
            )
            for weight, accumulator, gradient in zip(weights, accumulators, gradients):
                accumulator += gradient**2
                weight -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
            np.subtract.at(
                model.embeddings, active_indices, _EMBEDDING_RATE * embedding_grad
            )
            model.embeddings[0] = 0
    return model


def _initialize_model(
    features: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize random weights, with each word's evidence for label 1 in embedding dimension 0.

    Max pooling only propagates gradients to the words with the highest activations, so a fully
    random initialization would rarely find the few predictive words in long texts.
    """
    # Deduplicate by MinHash, which near-duplicates tend to share, or their rare words would
    # look predictive.
    unique_indices = list(
        {_min_hash(word_buckets): i for i, word_buckets in enumerate(features)}.values()
    )
    labels = labels[unique_indices]
    counts = count_buckets_by_class(
        [features[i] for i in unique_indices], labels, NUM_BUCKETS
    )
    buckets = np.flatnonzero(counts.sum(axis=0) > 1)
    negative, positive = counts[:, buckets]
    base_rate = (labels.sum() + 0.5) / (len(labels) + 2)
    rate = (positive + 0.01) / (positive + negative + 0.02)
    log_likelihood_ratio = positive * np.log(rate / base_rate) + negative * np.log(
        (1 - rate) / (1 - base_rate)
    )

    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, EMBEDDING_DIM))
    embeddings[1:, 0] = sigmoid(log_likelihood_ratio + _MARKER_LOG_ODDS) * (
        rate - base_rate
    )
    embeddings[0] = 0
    bucket_to_index = np.zeros(NUM_BUCKETS, np.int32)
    bucket_to_index[buckets] = 1 + np.arange(len(buckets))
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    filters = rng.normal(0, 0.1, (len(widths), _MAX_KERNEL_WIDTH, EMBEDDING_DIM))
    filters[:, :, 0] += 1 / widths
    filters[np.arange(_MAX_KERNEL_WIDTH) >= widths] = 0
    return TextCnn(
        bucket_to_index,
        embeddings.astype(np.float32),
        filters.reshape(len(widths), -1).astype(np.float32),
        np.zeros(len(widths), np.float32),
        rng.normal(0.2, 0.2, len(widths)).astype(np.float32),
        np.array(np.log(base_rate / (1 - base_rate)), np.float32),
    )


def _min_hash(word_buckets: np.ndarray) -> int:
    shingles = ngram_hashes(
        word_buckets[:, 0].astype(np.uint64), min(len(word_buckets), 3)
    )[-1]
    return int(shingles.min(initial=2**63))
