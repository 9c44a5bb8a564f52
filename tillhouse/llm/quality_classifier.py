"""NBSVM quality classifier: a linear SVM on Naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by the log-count ratio of the two
classes. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
Word-shape n-grams complement the word n-grams, so that low-quality patterns such as all caps or
repeated words are detected even for out-of-vocabulary words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from tillhouse.llm.documents import apply_text_udf
from tillhouse.llm.training import (
    Sample,
    SampleLimits,
    count_buckets_by_class,
    fit_on_executor,
    ngram_hashes,
    out_of_fold_margins,
    sigmoid,
)

MIN_SCORE = 0.3

_BUCKET_BITS = 20
_WORD_NGRAM, _SHAPE_NGRAM = 2, 4
_TOKEN = re.compile(r"\w+|[^\w\s]+|\n")
(
    _LOWER,
    _TITLE,
    _UPPER,
    _MIXED,
    _STOP,
    _SYMBOLS,
    _SAME_AS_LAST_BUT_ONE,
    _SAME_AS_LAST,
) = range(8)
_SHAPE_MASK = 7
_COST, _MOST_EPOCHS, _TOLERANCE = 1.0, 30, 0.05
_CALIBRATION_FOLDS = 3


def make_ngram_extractor() -> Callable[[bytes], np.ndarray]:
    """Return a function that maps a text to the sorted, distinct hash buckets of its n-grams."""
    cached_hash = lru_cache(1 << 17)(_hash_token)

    def extract_ngrams(text: bytes) -> np.ndarray:
        token_hashes = np.fromiter(
            map(cached_hash, _TOKEN.findall(text.decode(errors="replace"))), np.uint64
        )
        words = token_hashes | _SHAPE_MASK
        shapes = token_hashes & _SHAPE_MASK
        shapes[2:][words[2:] == words[:-2]] = _SAME_AS_LAST_BUT_ONE
        shapes[1:][words[1:] == words[:-1]] = _SAME_AS_LAST
        hashes = ngram_hashes(words, _WORD_NGRAM) + ngram_hashes(
            shapes + 1, _SHAPE_NGRAM
        )
        buckets = np.sort(
            (np.concatenate(hashes) >> 64 - _BUCKET_BITS).astype(np.int32)
        )
        return buckets[np.diff(buckets, prepend=-1) > 0]

    return extract_ngrams


def _hash_token(token: str) -> int:
    """Hash the lowercased token and encode its word shape in the lowest bits."""
    return xxh64_intdigest(token.lower().encode()) & ~_SHAPE_MASK | _token_shape(token)


def _token_shape(token: str) -> int:
    if token.islower():
        return _LOWER
    if token.istitle():
        return _TITLE
    if token.isupper():
        return _UPPER
    if token.isalnum():
        return _MIXED
    return _STOP if token in (".", ",", "\n") else _SYMBOLS


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: log-count `ratios`, SVM weights and bias, and Platt coefficients."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return (
            float(_scale_features(self.ratios, features) @ self.weights[features])
            + self.bias
        )

    def score(self) -> Column:
        """Return the probability that the full `text` is high quality. Null is treated as empty."""

        def make_scorer() -> Callable[[bytes], float]:
            extract_ngrams = make_ngram_extractor()
            return lambda text: sigmoid(
                self.slope * self.margin(extract_ngrams(text)) + self.intercept
            )

        return apply_text_udf(make_scorer, "double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train on a sample of `docs` within `limits`, using `labels` (doc_id, label): 1 good, 0 bad.

    Null and conflicting labels are ignored, duplicate rows count once, and only the `doc_id` and
    `text` columns of `docs` are used. With a single class, every text scores close to that class.
    With no labels, every text scores 0.5.
    """
    return QualityModel(
        **fit_on_executor(docs, labels, limits, _fit_calibrated_parameters)
    )


def _fit_calibrated_parameters(sample: Sample) -> dict[str, np.ndarray | float]:
    features = list(map(make_ngram_extractor(), sample.texts))
    margins = out_of_fold_margins(
        fit_nbsvm, features, sample.labels, _CALIBRATION_FOLDS
    )
    slope, intercept = _fit_platt_scaling(margins, sample.labels)
    return vars(fit_nbsvm(features, sample.labels)) | {
        "slope": slope,
        "intercept": intercept,
    }


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows of `docs` that score at least `min_score`. Does not deduplicate or shuffle."""
    return docs.filter(model.score() >= min_score)


def fit_nbsvm(features: Sequence[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit an uncalibrated NBSVM. Each step solves exactly for one example's dual variable."""
    ratios = _log_count_ratios(features, labels)
    scaled_features = [_scale_features(ratios, buckets) for buckets in features]
    signs = (2.0 * labels - 1).tolist()
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(scaled_features)
    rng = np.random.default_rng(0)
    for _ in range(_MOST_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(scaled_features)).tolist():
            buckets, values, sign = features[i], scaled_features[i], signs[i]
            gradient = sign * (float(values @ weights[buckets]) + bias) - 1
            dual = min(
                max(duals[i] - gradient / (float(values @ values) + 1), 0.0), _COST
            )
            if step := dual - duals[i]:
                duals[i] = dual
                weights[buckets] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _log_count_ratios(features: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothed in proportion to class size so unseen n-grams get 0."""
    class_sizes = np.bincount(labels, minlength=2).astype(np.float32)[:, None] + 1
    rates = (
        count_buckets_by_class(features, labels, 1 << _BUCKET_BITS) / class_sizes
        + 1 / class_sizes.min()
    )
    return np.log(rates[1] / rates[0])


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scale features by `ratios`, with an L2 norm of at most 1 so long texts do not dominate."""
    values = ratios[features]
    return values / np.sqrt(values @ values + 1)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to the margins, using Platt's smoothed targets."""
    num_positive = int(labels.sum())
    num_negative = len(labels) - num_positive
    if not num_positive or not num_negative:
        return 0.0, float(np.log((num_positive + 1) / (num_negative + 1)))
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Weak L2 regularization towards a default sigmoid keeps a tiny sample from inverting the model.
    prior, l2_penalty = np.array([2.0, 0.0]), 0.1
    coefficients = np.zeros(2)
    for _ in range(25):
        scores = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (scores - targets) + l2_penalty * (coefficients - prior)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])
