"""Numeric predicates and the numerically stable logistic functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite.

    Spark orders NaN above +infinity, so ``col < inf`` already rejects NaN.
    """
    return col.isNotNull() & (col > F.lit(-INF)) & (col < F.lit(INF))


def sigmoid(z: Column) -> Column:
    """Logistic function 1 / (1 + e^-z) in double precision."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def softplus(z: Column) -> Column:
    """ln(1 + e^z), finite for every finite z."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def logistic_loss(z: Column, y: Column) -> Column:
    """Per-row logistic loss ln(1 + e^z) - y*z; equals -(y ln h + (1-y) ln(1-h))."""
    return softplus(z) - y.cast("double") * z


def sign_prediction(z: Column) -> Column:
    """1 when the score is strictly positive, else 0 (a zero score is negative)."""
    return (z > F.lit(0.0)).cast("int")


def logistic_prediction(z: Column) -> Column:
    """1 when the probability is at least one half, evaluated literally in doubles."""
    return (sigmoid(z) >= F.lit(0.5)).cast("int")


def sign_error(z: Column, label: Column) -> Column:
    """1 when the sign rule misclassifies the row: label 1 with z <= 0 or label 0 with z > 0."""
    wrong = ((label == 1) & (z <= 0.0)) | ((label == 0) & (z > 0.0))
    return wrong.cast("int")


def utc_date(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    seconds = F.unix_seconds(moment)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))


def month_number(day: Column) -> Column:
    """Months from January of year 0 to the month of a date."""
    return F.year(day) * 12 + F.month(day) - 1
