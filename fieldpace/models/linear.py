"""Fit linear models with MLlib and return them as native column expressions.

Training takes one aggregation pass over the data (a few for logistic regression), and scoring stays
inside whole-stage code generation.
"""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

# Minimal L2 regularization to keep the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-6


class FitResult(NamedTuple):
    """A model's prediction expression and its number of training examples."""

    prediction: Column
    examples: int


def logit(fraction: Column) -> Column:
    """Return the log odds, smoothed to stay finite at 0 and 1. This linearizes a logistic curve."""
    return log((fraction + 0.01) / (1.01 - fraction))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def fit_linear_regression(
    df: DataFrame, features: list[Column], label: Column, fallback: Column
) -> FitResult:
    """Fit a least-squares model of `label`. The prediction is `fallback` only if there are no labelled examples."""
    return _fit_glm(df, features, label, fallback, "gaussian")


def fit_logistic_regression(
    df: DataFrame, features: list[Column], label: Column, fallback: Column
) -> FitResult:
    """Fit a logistic model of the probability that `label` is true, with `fallback` as in `fit_linear_regression`."""
    return _fit_glm(df, features, label, fallback, "binomial")


def _fit_glm(
    df: DataFrame, features: list[Column], label: Column, fallback: Column, family: str
) -> FitResult:
    """Fit a GLM on a materialized `df`. Features are recomputed on each pass, as they are many times its size."""
    labelled_df = df.withColumn("label", label.cast("double")).filter(
        col("label").isNotNull()
    )
    train_df = labelled_df.select(array(*features).alias("values"), "label")
    has_variance = (F.min("label") < F.max("label")) & (
        F.min(xxhash64("values")) < F.max(xxhash64("values"))
    )
    num_examples, label_mean, has_variance = train_df.agg(
        count("*"), avg("label"), has_variance
    ).first()
    if not has_variance:
        return FitResult(lit(label_mean) if num_examples else fallback, num_examples)
    estimator = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY)
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(col("values")))
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    linear_predictor = sum(terms, lit(model.intercept))
    return FitResult(
        sigmoid(linear_predictor) if family == "binomial" else linear_predictor,
        num_examples,
    )
