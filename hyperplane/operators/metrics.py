"""Scores, predictions and metrics on labelled tables ``id, features array<double>, label``.

These are the table-level forms of the library's rules, for any feature
width.  A model is ``(intercept, weights)``; ``z = intercept + sum(w_i * x_i)``
summed left to right.  Scores and predictions are JVM expressions with the
model's numbers as literals; the metrics are single aggregates, except the
gradients, which use one distributed pass (:mod:`hyperplane.plans.descent`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyperplane.functions.numeric import (is_finite, logistic_loss, logistic_prediction, sigmoid,
                                          sign_prediction)
from hyperplane.sources.models import LinearModel


def validate_labelled(df: DataFrame, features: str = "features", label: str = "label") -> int:
    """Reject an empty table, null or non-finite features, ragged arrays and labels outside {0, 1}.

    Returns the row count; one aggregate pass.
    """
    f = F.col(features)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size(f)).alias("lo"), F.max(F.size(f)).alias("hi"),
        F.count_if(f.isNull() | ~F.forall(f, lambda v: is_finite(v))).alias("bad_features"),
        F.count_if(~F.coalesce(F.col(label).isin(0, 1), F.lit(False))).alias("bad_labels"),
    ).collect()[0]
    if row["n"] == 0:
        raise ValueError("the table is empty")
    if row["bad_features"]:
        raise ValueError(f"{row['bad_features']} rows have null or non-finite features")
    if row["lo"] != row["hi"]:
        raise ValueError(f"feature arrays are ragged: lengths {row['lo']} to {row['hi']}")
    if row["bad_labels"]:
        raise ValueError(f"{row['bad_labels']} rows have a label outside 0 and 1")
    return int(row["n"])


def score_expr(model: LinearModel, features: str = "features") -> Column:
    weights = F.array(*[F.lit(float(w)) for w in model.weights])
    return F.aggregate(F.zip_with(F.col(features), weights, lambda x, w: x * w),
                       F.lit(float(model.intercept)), lambda acc, v: acc + v)


def score(df: DataFrame, model: LinearModel, features: str = "features") -> DataFrame:
    """Add ``z``."""
    return df.withColumn("z", score_expr(model, features))


def predict_sign(df: DataFrame, model: LinearModel, features: str = "features") -> DataFrame:
    """Add ``prediction`` = 1 when z > 0 (a zero score is negative)."""
    return df.withColumn("prediction", sign_prediction(score_expr(model, features)))


def predict_proba(df: DataFrame, model: LinearModel, features: str = "features") -> DataFrame:
    """Add ``probability`` = 1 / (1 + e^-z)."""
    return df.withColumn("probability", sigmoid(score_expr(model, features)))


def predict_logistic(df: DataFrame, model: LinearModel, features: str = "features") -> DataFrame:
    """Add ``prediction`` = 1 when the probability is at least one half."""
    return df.withColumn("prediction", logistic_prediction(score_expr(model, features)))


def accuracy(predictions: DataFrame, prediction: str = "prediction", label: str = "label") -> float:
    """100 * share of rows whose prediction equals the label."""
    return float(predictions.agg(
        F.avg((F.col(prediction) == F.col(label)).cast("double")) * 100.0).collect()[0][0])


def log_loss(df: DataFrame, model: LinearModel, features: str = "features", label: str = "label") -> float:
    """Mean of ln(1 + e^z) - y*z, finite for every finite score."""
    return float(df.agg(F.avg(logistic_loss(score_expr(model, features), F.col(label)))).collect()[0][0])


def l2_cost(df: DataFrame, model: LinearModel, lam: float = 0.0, features: str = "features",
            label: str = "label") -> float:
    """Log loss plus lam * (sum of squared weights) / n; the intercept is not penalised."""
    row = df.agg(F.avg(logistic_loss(score_expr(model, features), F.col(label))).alias("loss"),
                 F.count(F.lit(1)).alias("n")).collect()[0]
    return float(row["loss"] + lam * sum(w * w for w in model.weights) / row["n"])


def l2_gradient(df: DataFrame, model: LinearModel, lam: float = 0.0, features: str = "features") -> np.ndarray:
    """(X^T (h - y) + 2 lam w) / n with the intercept first and not penalised; lam = 0 gives
    the log-loss gradient."""
    from hyperplane.plans.descent import gradient_pass, prepare

    data = prepare(df, features=features)
    try:
        theta = model.theta[None, :]
        grad, _, n, _ = gradient_pass(data, theta)
    finally:
        data.unpersist()
    mask = np.ones(theta.shape[1])
    mask[0] = 0.0
    return (grad[0] + 2.0 * lam * mask * theta[0]) / n[0]


def log_loss_gradient(df: DataFrame, model: LinearModel, features: str = "features") -> np.ndarray:
    return l2_gradient(df, model, 0.0, features)


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label plus a total row with label null."""
    return df.rollup(label).agg(F.count(F.lit(1)).alias("rows"))
