"""Scores and predictions of one model held on the Spark driver.

The model's numbers become literals in a JVM expression, so scoring stays
inside whole-stage code generation.  Scores are summed left to right,
``z = ((intercept + w1*x1) + w2*x2)``, the same order used everywhere else.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hyperplane.functions.batches import ROWS_PER_CHUNK
from hyperplane.functions.polynomial import exponents, n_terms, terms_matrix
from hyperplane.sources.models import LinearModel


def linear_score(model: LinearModel, cols: tuple[str, ...] = ("x1", "x2")) -> Column:
    if len(model.weights) != len(cols):
        raise ValueError(f"model has {len(model.weights)} weights for {len(cols)} features")
    z = F.lit(float(model.intercept))
    for w, c in zip(model.weights, cols):
        z = z + F.lit(float(w)) * F.col(c)
    return z


def theta_score(theta, cols: tuple[str, ...] = ("x1", "x2")) -> Column:
    """Score for a coefficient vector with the intercept first."""
    return linear_score(LinearModel(None, float(theta[0]), tuple(float(v) for v in theta[1:])), cols)


def polynomial_score(model: LinearModel, x1: str = "x1", x2: str = "x2") -> Column:
    """intercept + sum of weight * x1^a * x2^b over the non-constant terms."""
    power = model.power
    exps = exponents(power)[1:]
    if len(exps) != len(model.weights):
        raise ValueError(f"power {power} needs {len(exps)} weights, got {len(model.weights)}")
    terms = F.array(*[F.pow(F.col(x1), F.lit(a)) * F.pow(F.col(x2), F.lit(b)) for a, b in exps])
    weights = F.array(*[F.lit(float(w)) for w in model.weights])
    return F.aggregate(
        F.zip_with(terms, weights, lambda t, w: t * w),
        F.lit(float(model.intercept)),
        lambda acc, v: acc + v,
    )


def polynomial_scores(model: LinearModel, x1: Column, x2: Column) -> Column:
    """:func:`polynomial_score` for tables of many rows: the powers of a batch are computed once, with NumPy."""
    power, theta = model.power, model.theta
    if n_terms(power) != len(theta):
        raise ValueError(f"power {power} needs {n_terms(power) - 1} weights, got {len(theta) - 1}")

    @F.pandas_udf("double")
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        found = [terms_matrix(a.to_numpy(float)[i:i + ROWS_PER_CHUNK], b.to_numpy(float)[i:i + ROWS_PER_CHUNK], power) @ theta
                 for i in range(0, len(a), ROWS_PER_CHUNK)]
        return pd.Series(np.concatenate([np.empty(0), *found]))

    return score(x1, x2)
