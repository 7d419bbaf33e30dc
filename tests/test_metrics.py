"""Table-level scores and metrics on ``id, features array<double>, label``."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hyperplane.operators import metrics as M
from hyperplane.plans import logistic as L
from hyperplane.sources.models import LinearModel

POINTS = [((2, 1), 1), ((3, 2), 1), ((4, 4), 1), ((1, 5), 0), ((2, 6), 0), ((3, 7), 0)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(i, [float(a), float(b)], y) for i, ((a, b), y) in enumerate(POINTS)],
                                 "id bigint, features array<double>, label int")


def test_zero_model_metrics(table):
    zero = LinearModel(None, 0.0, (0.0, 0.0))
    assert M.log_loss(table, zero) == pytest.approx(math.log(2))
    np.testing.assert_allclose(M.log_loss_gradient(table, zero), [0.0, -0.25, 11 / 12], atol=1e-15)
    assert M.accuracy(M.predict_logistic(table, zero)) == pytest.approx(50.0)
    assert M.accuracy(M.predict_sign(table, zero)) == pytest.approx(50.0)
    assert {r["probability"] for r in M.predict_proba(table, zero).collect()} == {0.5}


def test_l2_cost_and_gradient(table):
    model = LinearModel(None, 0.5, (0.3, -0.2))
    x = np.array([p for p, _ in POINTS], float)
    y = np.array([lab for _, lab in POINTS], float)
    t = np.column_stack([np.ones(6), x])
    z = t @ model.theta
    want_cost = np.mean(np.logaddexp(0, z) - y * z) + 2.0 * (0.09 + 0.04) / 6
    assert M.l2_cost(table, model, lam=2.0) == pytest.approx(want_cost)
    h = 1 / (1 + np.exp(-z))
    want_grad = (t.T @ (h - y) + 4.0 * np.r_[0, model.weights]) / 6
    np.testing.assert_allclose(M.l2_gradient(table, model, lam=2.0), want_grad, atol=1e-14)


def test_feature_array_training_equals_column_training(spark, table):
    by_array = L.fit_logistic(table, 0.01, 5, features="features").theta[0]
    cols = table.selectExpr("id", "features[0] AS x1", "features[1] AS x2", "label")
    by_cols = L.fit_logistic(cols, 0.01, 5).theta[0]
    np.testing.assert_allclose(by_array, by_cols, atol=1e-15)


# Made-up tables, each broken in one way the validation must reject.
@pytest.mark.parametrize("rows,message", [
    ([], "empty"),
    ([(0, [1.0, float("nan")], 1)], "non-finite"),
    ([(0, [1.0, None], 1)], "non-finite"),
    ([(0, [1.0, 2.0], 1), (1, [1.0], 0)], "ragged"),
    ([(0, [1.0, 2.0], 2)], "label"),
])
def test_validation_rejects_bad_tables(spark, rows, message):
    df = spark.createDataFrame(rows, "id bigint, features array<double>, label int")
    with pytest.raises(ValueError, match=message):
        M.validate_labelled(df)


def test_class_counts(table):
    got = {r["label"]: r["rows"] for r in M.class_counts(table).collect()}
    assert got == {0: 3, 1: 3, None: 6}
