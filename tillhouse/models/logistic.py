"""Logistic regression for binary classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a model and return the probability of `label` as an expression over the `features`.

    Features are SQL expressions that must never be null. If the training data does not contain
    both classes, skip fitting and return the Laplace-smoothed positive rate as a constant.
    """
    total, positives = train_df.selectExpr("count(*)", f"count_if({label})").first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    feature_exprs = [f"CAST({feature} AS double)" for feature in features]
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        train_df.select(
            array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
                "features"
            ),
            F.expr(f"CAST({label} AS double) AS label"),
        )
    )
    weights = model.coefficients.toArray().tolist()
    terms = [f"{weight!r}D * {expr}" for weight, expr in zip(weights, feature_exprs)]
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
