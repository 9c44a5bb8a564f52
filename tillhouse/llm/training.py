"""Shared text classifier utilities: size-limited training samples and out-of-fold predictions."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import with_memory_release, text_or_empty
from tillhouse.sources.scratch import written

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    rows: int = 10_000
    text_bytes: int = 64 << 20


class Sample(NamedTuple):
    doc_ids: np.ndarray
    texts: list[bytes]
    labels: np.ndarray


class Classifier(Protocol):
    def margin(self, features: np.ndarray) -> float:
        """Return the decision score for one document's features; higher values favour label 1."""


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary `label` per `doc_id`, dropping invalid labels and ids with conflicts."""
    return (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("IF(min(label) = max(label), min(label), NULL) AS label"))
        .filter("label IS NOT NULL")
    )


def collect_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Sample:
    """Collect the full texts of the labelled documents with the lowest `doc_id` hashes.

    Documents are deduplicated by text and label. If the sample exceeds the byte limit, the longest
    texts are dropped.
    """
    return _to_sample(_sample_rows(docs, labels, limits).toArrow())


def fit_on_executor(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    fit: Callable[[Sample], dict[str, Any]],
) -> dict[str, Any]:
    """Sample as in `collect_sample`, run `fit` on an executor and collect only the parameters."""

    @with_memory_release
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            parameters = fit(_to_sample(pa.Table.from_batches(batch_list)))
            yield pa.record_batch({"parameters": [pickle.dumps(parameters)]})

    sample_df = _sample_rows(docs, labels, limits).coalesce(1)
    if results := sample_df.mapInArrow(fit_partition, "parameters binary").collect():
        return pickle.loads(results[0].parameters)
    return fit(Sample(np.empty(0, np.int64), [], np.empty(0, np.int32)))


def _to_sample(table: pa.Table) -> Sample:
    order = np.argsort(table["doc_id"].to_numpy())
    texts = [table["text"][i].as_py() for i in order]
    return Sample(
        table["doc_id"].to_numpy()[order], texts, table["label"].to_numpy()[order]
    )


def _sample_rows(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> DataFrame:
    sampled_labels = (
        clean_labels(labels)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limits.rows)
    )
    # Both broadcasts and the unpartitioned window hold at most `limits.rows` narrow rows.
    texts = written(
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .selectExpr("*", "octet_length(text) AS size", "xxhash64(text) AS content")
    )
    ids_within_limit = (
        texts.groupBy("size", "content", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .selectExpr("doc_id", "sum(size) OVER (ORDER BY size, doc_id) AS total")
        .filter(F.col("total") <= limits.text_bytes)
    )
    return texts.join(F.broadcast(ids_within_limit), "doc_id", "left_semi")


def out_of_fold_margins(
    fit: Callable[[Sequence[np.ndarray], np.ndarray], Classifier],
    features: Sequence[np.ndarray],
    labels: np.ndarray,
    num_folds: int,
) -> np.ndarray:
    """Compute stratified out-of-fold margins, for calibration without data leakage."""
    fold_ids = np.empty(len(labels), np.int64)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % num_folds
    margins = np.zeros(len(labels))
    for fold in range(num_folds):
        train_idx, test_idx = np.flatnonzero(fold_ids != fold), np.flatnonzero(
            fold_ids == fold
        )
        model = fit([features[i] for i in train_idx], labels[train_idx])
        margins[test_idx] = [model.margin(features[i]) for i in test_idx]
    return margins


def ngram_hashes(codes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Hash all n-grams of the unsigned `codes`, returning one array per n from 1 to `max_n`."""
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, max_n):
        hashes.append((hashes[-1][:-1] + codes[length:]) * _HASH_MULTIPLIER)
    return hashes


def count_buckets_by_class(
    features: Sequence[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the document frequency of each hash bucket for labels 0 and 1."""
    counts = np.zeros((2, num_buckets), np.float32)
    for bucket_ids, label in zip(features, labels):
        counts[label, bucket_ids] += 1
    return counts


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -margin))
