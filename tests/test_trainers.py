"""Trainers checked against hand-worked traces and plain NumPy loops."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hyperplane.functions.polynomial import terms_matrix
from hyperplane.plans import logistic as L
from hyperplane.plans.descent import gradient_pass, prepare
from hyperplane.plans.perceptron import fit_perceptron
from hyperplane.plans.random_search import candidate_models, cross_validate, cv_candidates, fit_random_linear
from hyperplane.plans.training_jobs import per_clinic_logistic_models


def _rows(spark, pts, labels, extra=None):
    data = [(i, float(a), float(b), int(y), *(extra[i] if extra else ())) for i, ((a, b), y) in
            enumerate(zip(pts, labels))]
    schema = "id bigint, x1 double, x2 double, label int" + (", g int" if extra else "")
    return spark.createDataFrame(data, schema)


def test_perceptron_trace(spark):
    rows = _rows(spark, [(-2, 3), (0, 1), (2, -1), (-2, 1), (0, -1), (2, -3)], [1, 1, 1, 0, 0, 0])
    hist = fit_perceptron(rows, 10)
    expected = [(0, None, 0, 0, 0), (1, 0, 1, -2, 3), (2, 2, 2, 0, 2), (3, 2, 3, 2, 1), (4, 3, 2, 4, 0),
                (5, 0, 3, 2, 3), (6, 3, 2, 4, 2), (7, 0, 3, 2, 5), (8, 3, 2, 4, 4), (9, None, 2, 4, 4),
                (10, None, 2, 4, 4)]
    assert [(s, m, b, w1, w2) for s, m, b, w1, w2 in hist] == expected


def test_logistic_first_step(spark):
    rows = _rows(spark, [(2, 1), (3, 2), (4, 4), (1, 5), (2, 6), (3, 7)], [1, 1, 1, 0, 0, 0])
    result = L.fit_logistic(rows, alpha=0.01, iterations=1)
    h0, h1 = result.history
    assert h0.loss[0] == pytest.approx(math.log(2))
    np.testing.assert_allclose(h1.theta[0], [0.0, 0.0025, -0.0091666666666667], atol=1e-12)
    assert h0.accuracy[0] == pytest.approx(50.0)


def _numpy_descent(t, y, alpha, steps, lam=0.0, penalize_intercept=True, theta=None):
    theta = np.zeros(t.shape[1]) if theta is None else theta.copy()
    mask = np.ones(t.shape[1])
    if not penalize_intercept:
        mask[0] = 0
    out = [theta.copy()]
    for _ in range(steps):
        h = 1 / (1 + np.exp(-(t @ theta)))
        theta = theta - alpha * (t.T @ (h - y) + 2 * lam * mask * theta) / len(y)
        out.append(theta.copy())
    return out


def test_descent_memberships_match_numpy(spark):
    rng = np.random.default_rng(0)
    pts = rng.uniform(-1, 1, size=(200, 2))
    y = (pts[:, 0] ** 2 + pts[:, 1] ** 2 < 0.5).astype(int)
    g = np.arange(200) % 3
    rows = _rows(spark, pts, y, [(int(v),) for v in g])
    t = terms_matrix(pts[:, 0], pts[:, 1], 2)
    keyed = L.fit_many(rows, 3, "key", "g", 0.5, 5, power=2)
    excluded = L.fit_many(rows, 3, "exclude", "g", 0.5, 5, power=2)
    swept = L.fit_many(rows, 2, "all", None, 0.5, 5, power=2, lam=np.array([0.0, 3.0]))
    for k in range(3):
        np.testing.assert_allclose(keyed.theta[k], _numpy_descent(t[g == k], y[g == k], 0.5, 5)[-1], atol=1e-12)
        np.testing.assert_allclose(excluded.theta[k], _numpy_descent(t[g != k], y[g != k], 0.5, 5)[-1], atol=1e-12)
    np.testing.assert_allclose(swept.theta[1], _numpy_descent(t, y, 0.5, 5, lam=3.0)[-1], atol=1e-12)
    free = L.fit_many(rows, 1, "all", None, 0.5, 5, power=2, lam=3.0, penalize_intercept=False)
    np.testing.assert_allclose(free.theta[0], _numpy_descent(t, y, 0.5, 5, 3.0, False)[-1], atol=1e-12)
    # The two intercept modes agree after one step and differ after two.
    a = L.fit_many(rows, 1, "all", None, 0.5, 2, power=2, lam=3.0)
    b = L.fit_many(rows, 1, "all", None, 0.5, 2, power=2, lam=3.0, penalize_intercept=False)
    assert a.history[1].theta[0, 0] == b.history[1].theta[0, 0]
    assert a.history[2].theta[0, 0] != b.history[2].theta[0, 0]
    # lam = 0 is plain descent.
    np.testing.assert_allclose(swept.theta[0], L.fit_logistic(rows, 0.5, 5, power=2).theta[0], atol=1e-14)


def test_gradient_matches_finite_differences(spark):
    rng = np.random.default_rng(1)
    pts = rng.uniform(-1, 1, size=(150, 2))
    y = rng.integers(0, 2, 150)
    rows = _rows(spark, pts, y)
    data = prepare(rows)
    theta = rng.normal(size=(1, 6)) * 0.3
    lam = 2.0
    grad, loss_sum, n, _ = gradient_pass(data, theta, power=2)
    mask = np.array([0, 1, 1, 1, 1, 1.0])
    analytic = (grad[0] + 2 * lam * mask * theta[0]) / n[0]
    t = terms_matrix(pts[:, 0], pts[:, 1], 2)

    def cost(c):
        z = t @ c
        return np.mean(np.logaddexp(0, z) - y * z) + lam * np.sum(mask * c ** 2) / len(y)

    eps = 1e-6
    numeric = [(cost(theta[0] + eps * e) - cost(theta[0] - eps * e)) / (2 * eps) for e in np.eye(6)]
    np.testing.assert_allclose(analytic, numeric, atol=1e-7)
    assert loss_sum[0] / n[0] == pytest.approx(cost(theta[0]) - lam * np.sum(mask * theta[0] ** 2) / 150)
    data.unpersist()


def test_resume_gives_the_unbroken_history(spark, tmp_path):
    rng = np.random.default_rng(2)
    pts = rng.normal(size=(60, 2))
    rows = _rows(spark, pts, (pts[:, 0] > 0).astype(int))
    stopped = L.fit_resumable(rows, str(tmp_path / "a"), 0.1, 6, stop_after=3)
    assert stopped is None
    resumed = L.fit_resumable(rows, str(tmp_path / "a"), 0.1, 6).orderBy("step").collect()
    unbroken = L.fit_resumable(rows, str(tmp_path / "b"), 0.1, 6).orderBy("step").collect()
    assert [r["step"] for r in resumed] == list(range(7))
    for a, b in zip(resumed, unbroken):
        np.testing.assert_allclose(a["theta"], b["theta"], atol=1e-15)


def test_newton_reaches_the_minimum(spark):
    rng = np.random.default_rng(4)
    pts = rng.uniform(-0.9, 0.9, size=(300, 2))
    y = (pts[:, 0] ** 2 + pts[:, 1] ** 2 < 0.4).astype(int)
    theta, cost, grad = L.fit_newton_l2(_rows(spark, pts, y), power=4, lam=1.0)
    assert np.max(np.abs(grad)) <= 1e-6
    steps = _numpy_descent(terms_matrix(pts[:, 0], pts[:, 1], 4), y, 0.5, 200, lam=1.0, penalize_intercept=False)
    t = terms_matrix(pts[:, 0], pts[:, 1], 4)
    mask = np.ones(t.shape[1])
    mask[0] = 0

    def c(v):
        z = t @ v
        return np.mean(np.logaddexp(0, z) - y * z) + np.sum(mask * v ** 2) / len(y)

    assert cost <= c(steps[-1]) + 1e-12


def test_random_search_is_brute_force_best(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(80, 2))
    y = (pts[:, 0] + pts[:, 1] > 0).astype(int)
    rows = _rows(spark, pts, y)
    model, errors, n = fit_random_linear(rows, 40, seed=3, search="t")
    cands = candidate_models(spark, 40, 3, "t").orderBy("model_id").collect()
    counts = []
    for c in cands:
        z = (c["intercept"] + c["weights"][0] * pts[:, 0]) + c["weights"][1] * pts[:, 1]
        counts.append(int((((y == 1) & (z <= 0)) | ((y == 0) & (z > 0))).sum()))
    assert errors == min(counts) and model.model_id == counts.index(min(counts)) and n == 80


def test_cross_validation_picks_lowest_mean(spark):
    rng = np.random.default_rng(6)
    pts = rng.normal(size=(50, 2))
    y = (pts[:, 0] > 0).astype(int)
    rows = _rows(spark, pts, y, [(int(i % 5),) for i in range(50)]).withColumnRenamed("g", "fold")
    out = cross_validate(rows, [1, 3, 8], 5, seed=1).orderBy("k").collect()
    assert [r["k"] for r in out] == [1, 3, 8]
    best = [r for r in out if r["is_best"]]
    assert len(best) == 1 and best[0]["mean_errors"] == min(r["mean_errors"] for r in out)
    fold = np.arange(50) % 5
    cands = cv_candidates(spark, [1, 3, 8], 5, 1).orderBy("k", "fold", "trial").collect()
    for r in out:
        held_out = []
        for f in range(5):
            wrong = [(c["intercept"] + pts @ np.array(c["weights"]) > 0) != (y == 1)
                     for c in cands if (c["k"], c["fold"]) == (r["k"], f)]
            assert len(wrong) == r["k"]
            best = min(wrong, key=lambda w: w[fold != f].sum())  # the first trial of equals
            held_out.append(best[fold == f].sum())
        assert r["mean_errors"] == pytest.approx(np.mean(held_out))


def test_partitioning_does_not_change_results(spark):
    from hyperplane.operators.multimodel import error_counts

    rng = np.random.default_rng(9)
    pts = rng.normal(size=(400, 2))
    rows = _rows(spark, pts, (pts[:, 0] - pts[:, 1] > 0.2).astype(int))
    one = L.fit_logistic(rows.repartition(1), 0.1, 20, partitions=1).theta[0]
    seven = L.fit_logistic(rows.repartition(7).orderBy(F.rand(3)), 0.1, 20, partitions=7).theta[0]
    np.testing.assert_allclose(one, seven, rtol=1e-12, atol=1e-15)
    models = candidate_models(spark, 30, 2, "p")
    a = sorted(tuple(r) for r in error_counts(rows.repartition(1), models).collect())
    b = sorted(tuple(r) for r in error_counts(rows.repartition(5), models).collect())
    assert a == b


def test_passes_take_few_tasks_whatever_partitions_the_rows_come_in(spark):
    rows = spark.range(0, 24_000, 1, 60).selectExpr("sin(id) AS x1", "cos(id) AS x2", "id % 2 AS label", "id % 3 AS fold")
    data = L.prepared_input(rows, group="fold")
    assert data.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    theta = np.array([[0.1, 0.5, -0.3], [0.0, 40.0, 900.0]])
    gradient, loss, n, correct = gradient_pass(data, theta, membership="exclude")
    data.unpersist()
    x = np.arange(24_000)
    t, y = np.column_stack([np.ones(24_000), np.sin(x), np.cos(x)]), x % 2
    for fold in (0, 1):
        own = x % 3 != fold
        z = t[own] @ theta[fold]
        np.testing.assert_allclose(gradient[fold], t[own].T @ (np.exp(-np.logaddexp(0, -z)) - y[own]), atol=1e-8)
        np.testing.assert_allclose(loss[fold], (np.logaddexp(0, z) - y[own] * z).sum(), rtol=1e-12)
        assert (n[fold], correct[fold]) == (16_000, ((z >= 0) == (y[own] == 1)).sum())


def test_clinics_train_without_shared_passes(spark, small_dir, monkeypatch):
    def shared_pass(*_, **__):
        raise AssertionError("a clinic's model needs the rows of that clinic only")

    monkeypatch.setattr("hyperplane.plans.logistic.descend", shared_pass)
    assert per_clinic_logistic_models(spark, small_dir, iterations=2).count() > 1
