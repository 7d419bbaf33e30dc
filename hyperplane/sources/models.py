"""Stored linear models: ``z = intercept + sum(weights[i] * x[i])``.

Linear models have ``power`` null and two weights (x1, x2).  Polynomial models
of power p have (p+1)(p+2)/2 - 1 weights for the non-constant terms in the
order of :mod:`hyperplane.functions.polynomial`; the constant's weight is the
intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.numeric import is_finite


@dataclass(frozen=True)
class LinearModel:
    """A model held on the Spark driver: a handful of numbers."""

    model_id: int | None
    intercept: float
    weights: tuple[float, ...]
    power: int | None = None

    @property
    def theta(self) -> np.ndarray:
        return np.array([self.intercept, *self.weights], dtype=float)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def expected_width(power: Column) -> Column:
    return F.when(power.isNull(), F.lit(2)).otherwise(
        ((power + 1) * (power + 2) / 2 - 1).cast("int")
    )


def _all_finite(weights: Column) -> Column:
    return F.forall(weights, lambda w: is_finite(w))


def validation_reason(models: DataFrame) -> Column:
    """First failing check: no_weights, bad_width, bad_value, zero_weights, else ok."""
    w = F.col("weights")
    return (
        F.when(w.isNull(), F.lit("no_weights"))
        .when(F.size(w) != expected_width(F.col("power")), F.lit("bad_width"))
        .when(~(is_finite(F.col("intercept")) & _all_finite(w)), F.lit("bad_value"))
        .when(F.forall(w, lambda x: x == 0.0), F.lit("zero_weights"))
        .otherwise(F.lit("ok"))
    )


def validate_models(models: DataFrame) -> DataFrame:
    """One verdict per model: model_id, family, power, reason."""
    return models.select("model_id", "family", "power", validation_reason(models).alias("reason"))


def _usable(models: DataFrame) -> Column:
    w = F.col("weights")
    return (
        w.isNotNull()
        & (F.size(w) == expected_width(F.col("power")))
        & is_finite(F.col("intercept"))
        & _all_finite(w)
    )


def valid_linear_models(models: DataFrame) -> DataFrame:
    """Linear models that can be scored: null power, finite intercept, two finite weights."""
    return models.filter(F.col("power").isNull() & _usable(models))


def valid_polynomial_models(models: DataFrame) -> DataFrame:
    """Polynomial models with a power, a finite intercept and the right number of finite weights."""
    return models.filter(F.col("power").isNotNull() & _usable(models))


def fetch_model(models: DataFrame, model_id: int, polynomial: bool = False) -> LinearModel:
    """Bring one valid model to the Spark driver; any other model_id is an error."""
    valid = valid_polynomial_models(models) if polynomial else valid_linear_models(models)
    rows = valid.filter(F.col("model_id") == F.lit(model_id)).select(
        "model_id", "intercept", "weights", "power"
    ).limit(2).collect()
    if len(rows) != 1:
        kind = "polynomial" if polynomial else "linear"
        raise ValueError(f"model_id {model_id} is not a valid {kind} model")
    r = rows[0]
    return LinearModel(int(r["model_id"]), float(r["intercept"]),
                       tuple(float(v) for v in r["weights"]), r["power"])


def first_valid_model_id(models: DataFrame, polynomial: bool = False, power: int | None = None) -> int:
    """Smallest model_id among valid models (used to pick a default model)."""
    valid = valid_polynomial_models(models) if polynomial else valid_linear_models(models)
    if power is not None:
        valid = valid.filter(F.col("power") == power)
    row = valid.agg(F.min("model_id").alias("m")).collect()[0]
    if row["m"] is None:
        raise ValueError("no valid model in the table")
    return int(row["m"])


# ---------------------------------------------------------------- reference SQL
# DuckDB common table expressions selecting valid stored models (checked against the jobs).
VALID_MODELS_CTES = """
model_checked AS (
  SELECT *,
    CASE WHEN power IS NULL THEN 2 ELSE (power + 1) * (power + 2) // 2 - 1 END AS width,
    weights IS NOT NULL
      AND len(weights) = CASE WHEN power IS NULL THEN 2 ELSE (power + 1) * (power + 2) // 2 - 1 END
      AND coalesce(isfinite(intercept), false)
      AND list_bool_and(list_transform(weights, lambda w: coalesce(isfinite(w), false))) AS usable
  FROM models
), linear_models AS (
  SELECT model_id, family, intercept, weights[1] AS w1, weights[2] AS w2
  FROM model_checked WHERE power IS NULL AND usable
), polynomial_models AS (
  SELECT model_id, family, power, intercept, weights
  FROM model_checked WHERE power IS NOT NULL AND usable
), chosen_linear AS (
  SELECT * FROM linear_models WHERE model_id = (SELECT min(model_id) FROM linear_models)
)"""
