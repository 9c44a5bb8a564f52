"""Toxicity scores from a convolutional classifier, with a threshold calibrated per language."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import apply_text_udf
from tillhouse.llm.text_cnn import TextCnn, fit_cnn, hash_words
from tillhouse.llm.training import (
    SampleLimits,
    collect_sample,
    out_of_fold_margins,
    sigmoid,
    clean_labels,
)
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written

DEFAULT_THRESHOLD = 0.5

_CALIBRATION_FOLDS = 2
_THRESHOLD_STEPS = 100
# With this many toxic examples, a language's best threshold and the default get equal weight.
_SHRINKAGE_PRIOR_COUNT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the `labels` used for threshold calibration.

    For labels in the training sample, `unseen_score` holds the out-of-fold score.
    """

    network: TextCnn
    labels: DataFrame

    def score(self) -> Column:
        """Return the probability that the full `text` is toxic. Null is treated as empty."""
        margin = self.network.margin
        return apply_text_udf(
            lambda: lambda text: sigmoid(margin(hash_words(text))), "double"
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on a sample of `docs` within `limits`, using `labels` (doc_id, label): 1 toxic, else 0.

    Null and conflicting labels are ignored, duplicate rows count once, and only the `doc_id` and
    `text` columns of `docs` are used. With no toxic examples, every text scores below 0.5.
    """
    sample = collect_sample(docs, labels, limits)
    features = list(map(hash_words, sample.texts))
    oof_scores = sigmoid(
        out_of_fold_margins(fit_cnn, features, sample.labels, _CALIBRATION_FOLDS)
    )
    oof_scores_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": sample.doc_ids, "unseen_score": oof_scores})
    )
    calibration_labels = clean_labels(labels).join(oof_scores_df, "doc_id", "left")
    return ToxicityModel(fit_cnn(features, sample.labels), calibration_labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, the language's `threshold` and `flagged` for each row.

    The score depends only on the text. Thresholds are calibrated on all labelled rows of `docs`.
    A null language, or one with no toxic examples, uses `DEFAULT_THRESHOLD`. Duplicate rows and
    rows with a null id are preserved, other columns are ignored, and empty input returns no rows.
    """
    scored = written(docs.select("doc_id", "lang", model.score().alias("score")))
    examples = skew_join(scored, model.labels, ["doc_id"]).selectExpr(
        "lang", "label", "coalesce(unseen_score, score) AS score"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return skew_join(
        scored, calibrate_language_thresholds(examples), ["lang"], "left"
    ).select(
        *scored.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def calibrate_language_thresholds(examples: DataFrame) -> DataFrame:
    """Find the `threshold` that maximizes F1 per language, given `lang`, `label` and `score`.

    Ties go to the threshold closest to the default. The result is shrunk towards the default, more
    strongly for languages with fewer toxic examples. Only a histogram per language is shuffled.
    """
    num_steps = _THRESHOLD_STEPS

    def sum_bins_from(min_step: str, field: str) -> str:
        return f"aggregate(bins, 0L, (n, bin) -> n + IF(bin.step >= {min_step}, bin.{field}, 0))"

    candidate = f"""struct(
        2 * {sum_bins_from('cut', 'toxic')} / ({sum_bins_from('cut', 'examples')} + all_toxic) AS f1,
        -abs(cut / {num_steps} - {DEFAULT_THRESHOLD}D) AS nearness,
        cut / {num_steps} AS threshold)"""
    best_threshold = f"array_max(transform(sequence(1, {num_steps - 1}), cut -> {candidate})).threshold"
    language_weight = f"all_toxic / (all_toxic + {_SHRINKAGE_PRIOR_COUNT})"
    return (
        examples.groupBy("lang", F.floor(F.col("score") * num_steps).alias("step"))
        .agg(F.count("*").alias("examples"), F.sum("label").alias("toxic"))
        .groupBy("lang")
        .agg(
            F.expr("collect_list(struct(step, examples, toxic)) AS bins"),
            F.expr("sum(toxic) AS all_toxic"),
        )
        .filter("all_toxic > 0")
        .selectExpr(
            "lang",
            f"{DEFAULT_THRESHOLD}D + ({best_threshold} - {DEFAULT_THRESHOLD}D) * {language_weight} AS threshold",
        )
    )
