"""Jobs without reference SQL, checked against plain NumPy on rows fetched by DuckDB."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hyperplane.functions.polynomial import terms_matrix
from hyperplane.plans import model_jobs as MJ
from hyperplane.plans import pet_jobs as P
from hyperplane.plans import point_jobs as PT
from hyperplane.plans import training_jobs as T
from hyperplane.plans.perceptron import fit_perceptron
from hyperplane.plans.random_search import candidate_models
from hyperplane.sources.models import VALID_MODELS_CTES
from hyperplane.sources.pets import PET_ROWS_CTES
from hyperplane.sources.points import POINT_ROWS_CTES
from tests.conftest import duck


@pytest.fixture(scope="module")
def pet_arrays(small_dir):
    rows = duck(small_dir).execute(f"WITH {PET_ROWS_CTES} SELECT id, x1, x2, label, clinic_id FROM pet_usable "
                                   "ORDER BY id").fetchall()
    a = np.array([(r[0], r[1], r[2], r[3]) for r in rows], dtype=float)
    return a[:, 0].astype(np.int64), a[:, 1:3], a[:, 3], [r[4] for r in rows]


@pytest.fixture(scope="module")
def point_arrays(small_dir):
    rows = duck(small_dir).execute(f"WITH {POINT_ROWS_CTES} SELECT file_name, x1, x2, label FROM point_rows "
                                   "ORDER BY file_name, line_no").fetchall()
    return [r[0] for r in rows], np.array([(r[1], r[2]) for r in rows]), np.array([r[3] for r in rows], float)


def descent(t, y, alpha, steps, lam=0.0, theta=None):
    theta = np.zeros(t.shape[1]) if theta is None else np.array(theta, float)
    out = [theta.copy()]
    for _ in range(steps):
        h = 1 / (1 + np.exp(-(t @ theta)))
        theta = theta - alpha * (t.T @ (h - y) + 2 * lam * theta) / len(y)
        out.append(theta.copy())
    return out


def loss(t, y, theta):
    z = t @ theta
    return np.mean(np.logaddexp(0, z) - y * z)


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def test_linear_logistic_history(spark, small_dir, pet_arrays):
    _, x, y, _ = pet_arrays
    got = T.linear_logistic_job(spark, small_dir).orderBy("step").collect()
    want = descent(with_intercept(x), y, 0.01, 100)
    assert [r["step"] for r in got] == list(range(101))
    # Sums are taken in a different order than NumPy's; with features near 1e4 each
    # step's rounding is about eps * max|x|, so allow that per step.
    atol = 100 * np.finfo(float).eps * np.abs(x).max()
    for r, th in zip(got, want):
        np.testing.assert_allclose([r["intercept"], r["w1"], r["w2"]], th, rtol=1e-9, atol=atol)
        assert r["loss"] == pytest.approx(loss(with_intercept(x), y, th), rel=1e-9)


def test_warm_start_history(spark, small_dir, pet_arrays):
    _, x, y, _ = pet_arrays
    con = duck(small_dir)
    start = con.execute(f"WITH {VALID_MODELS_CTES} SELECT intercept, w1, w2 FROM chosen_linear").fetchall()[0]
    got = T.warm_start_logistic_training(spark, small_dir).orderBy("step").collect()
    want = descent(with_intercept(x), y, 0.01, 100, theta=start)
    np.testing.assert_allclose([got[-1]["intercept"], got[-1]["w1"], got[-1]["w2"]], want[-1], rtol=1e-9)
    np.testing.assert_allclose([got[0]["intercept"], got[0]["w1"], got[0]["w2"]], start)


def test_perceptron_trace(spark, small_dir, pet_arrays):
    ids, x, y, _ = pet_arrays
    got = T.perceptron_trace_job(spark, small_dir).orderBy("step").collect()
    b, w = 0.0, np.zeros(2)
    ys = np.where(y == 1, 1.0, -1.0)
    for r in got[1:]:
        z = ys * ((b + w[0] * x[:, 0]) + w[1] * x[:, 1])
        bad = np.nonzero(z <= 0)[0]
        if len(bad):
            i = bad[0]
            w, b = w + ys[i] * x[i], b + ys[i]
            assert r["mistake_id"] == ids[i]
        else:
            assert r["mistake_id"] is None
        np.testing.assert_allclose([r["intercept"], r["w1"], r["w2"]], [b, *w])


def test_l2_job_history_and_sweep(spark, small_dir, point_arrays):
    _, x, y = point_arrays
    t = terms_matrix(x[:, 0], x[:, 1], 15)
    want = descent(t, y, 0.6, 48, lam=7.0)
    got = T.l2_logistic_job(spark, small_dir).filter("step = 48").orderBy("term").collect()
    np.testing.assert_allclose([r["coefficient"] for r in got], want[-1], rtol=1e-8, atol=1e-12)
    mask = np.r_[0.0, np.ones(t.shape[1] - 1)]
    cost = loss(t, y, want[-1]) + 7.0 * np.sum(mask * want[-1] ** 2) / len(y)
    assert got[0]["cost"] == pytest.approx(cost, rel=1e-9)
    acc = T.accuracy_by_iteration(spark, small_dir).orderBy("step").collect()
    assert acc[0]["accuracy"] == pytest.approx(100.0 * np.mean(y == 1))
    h = 1 / (1 + np.exp(-(t @ want[-1])))
    assert acc[-1]["accuracy"] == pytest.approx(100.0 * np.mean((h >= 0.5) == (y == 1)))
    sweep = {r["lam"]: r for r in T.l2_lambda_sweep(spark, small_dir).collect()}
    assert sweep[7.0]["cost"] == pytest.approx(cost, rel=1e-9)


def test_per_file_models(spark, small_dir, point_arrays):
    files, x, y = point_arrays
    got = T.per_file_polynomial_models(spark, small_dir).collect()
    files = np.array(files)
    for f in sorted(set(files)):
        sel = files == f
        t = terms_matrix(x[sel, 0], x[sel, 1], 2)
        theta = descent(t, y[sel], 0.01, 100)[-1]
        mine = sorted((r["term"], r["coefficient"], r["accuracy"]) for r in got if r["file_name"] == f)
        np.testing.assert_allclose([c for _, c, _ in mine], theta, rtol=1e-9, atol=1e-13)
        h = 1 / (1 + np.exp(-(t @ theta)))
        assert mine[0][2] == pytest.approx(100.0 * np.mean((h >= 0.5) == (y[sel] == 1)))


def test_per_clinic_models(spark, small_dir, pet_arrays):
    _, x, y, clinics = pet_arrays
    got = {r["clinic_id"]: r for r in T.per_clinic_logistic_models(spark, small_dir).collect()}
    clinics = np.array([-1 if c is None else c for c in clinics])
    for c in list(got)[:5]:
        sel = clinics == c
        theta = descent(with_intercept(x[sel]), y[sel], 0.01, 100)[-1]
        np.testing.assert_allclose([got[c]["intercept"], got[c]["w1"], got[c]["w2"]], theta, rtol=1e-9)
        assert got[c]["n_rows"] == sel.sum()
    assert -1 not in got and None not in got


def test_converged_l2_gradient_is_small(spark, small_dir, point_arrays):
    _, x, y = point_arrays
    coef = np.array([r["coefficient"] for r in T.converged_l2_logistic(spark, small_dir).orderBy("term").collect()])
    t = terms_matrix(x[:, 0], x[:, 1], 15)
    mask = np.r_[0.0, np.ones(t.shape[1] - 1)]
    h = 1 / (1 + np.exp(-(t @ coef)))
    grad = (t.T @ (h - y) + 14.0 * mask * coef) / len(y)
    assert np.max(np.abs(grad)) <= 1e-6


def test_l2_cost_gradient_and_scores(spark, small_dir, point_arrays):
    _, x, y = point_arrays
    con = duck(small_dir)
    row = con.execute(f"WITH {VALID_MODELS_CTES} SELECT power, intercept, weights FROM polynomial_models "
                      "ORDER BY model_id LIMIT 1").fetchall()[0]
    power, theta = row[0], np.r_[row[1], row[2]]
    t = terms_matrix(x[:, 0], x[:, 1], power)
    h = 1 / (1 + np.exp(-(t @ theta)))
    mask = np.r_[0.0, np.ones(len(theta) - 1)]
    want = (t.T @ (h - y) + 14.0 * mask * theta) / len(y)
    got = [r["gradient"] for r in MJ.l2_cost_gradient(spark, small_dir).orderBy("term").collect()]
    np.testing.assert_allclose(got, want, rtol=1e-8, atol=1e-12)
    scores = MJ.polynomial_model_scores(spark, small_dir).agg(F.sum("z"), F.sum("prediction")).collect()[0]
    assert scores[0] == pytest.approx(float(np.sum(t @ theta)), rel=1e-9)
    assert scores[1] == int(np.sum(h >= 0.5))


def test_model_l2_cost(spark, small_dir, point_arrays):
    _, x, y = point_arrays
    con = duck(small_dir)
    models = con.execute(f"WITH {VALID_MODELS_CTES} SELECT model_id, power, intercept, weights "
                         "FROM polynomial_models").fetchall()
    got = {r["model_id"]: r for r in MJ.model_l2_cost(spark, small_dir).collect()}
    assert set(got) == {m[0] for m in models}
    for mid, power, b, w in models:
        theta = np.r_[b, w]
        t = terms_matrix(x[:, 0], x[:, 1], power)
        assert got[mid]["loss"] == pytest.approx(loss(t, y, theta), rel=1e-9)
        assert got[mid]["penalty"] == pytest.approx(7.0 * np.sum(np.square(w)) / len(y), rel=1e-12)


def test_decision_surface(spark, small_dir, point_arrays):
    _, x, _ = point_arrays
    grid = MJ.decision_surface_grid(spark, small_dir).orderBy("i", "j").collect()
    assert len(grid) == 2500
    assert grid[0]["x1"] == x[:, 0].min() and grid[-1]["x1"] == x[:, 0].max()
    z = np.array([r["z"] for r in grid]).reshape(50, 50)
    for level, name in ((0.0, "cross_0"), (0.01, "cross_001")):
        neg = z - level < 0
        want = np.zeros((50, 50), bool)
        want[:-1, :] |= neg[:-1, :] != neg[1:, :]
        want[:, :-1] |= neg[:, :-1] != neg[:, 1:]
        assert (np.array([r[name] for r in grid]).reshape(50, 50) == want).all()


def test_selection_jobs_are_consistent(spark, small_dir, pet_arrays):
    _, x, y, _ = pet_arrays
    n = len(y)
    out = T.holdout_model_selection_job(spark, small_dir).collect()
    assert sum(r["rows"] for r in out) == n
    assert sum(r["rows"] for r in out if r["split"] == "test") == math.ceil(0.2 * n)
    assert len({r["best_k"] for r in out}) == 1 and out[0]["best_k"] in T.BUDGETS
    cmp = {r["method"]: r for r in T.compare_classifiers(spark, small_dir).collect()}
    assert set(cmp) == {"random_search", "perceptron", "logistic"}
    assert all(r["test_rows"] == math.ceil(0.2 * n) and 0 <= r["errors"] <= r["test_rows"] for r in cmp.values())
    tt = {r["split"]: r for r in T.train_test_logistic_accuracy(spark, small_dir).collect()}
    assert tt["test"]["rows"] == math.ceil(0.2 * n) and tt["train"]["rows"] == n - math.ceil(0.2 * n)
    kf = T.kfold_logistic_accuracy(spark, small_dir).collect()
    assert sum(r["val_rows"] for r in kf) == n and all(r["train_rows"] + r["val_rows"] == n for r in kf)


def test_gaussian_stand_in(spark, small_dir, pet_arrays):
    _, x, y, _ = pet_arrays
    for r in P.gaussian_stand_in_job(spark, small_dir).collect():
        v = x[y == r["label"], 0 if r["feature"] == "whisker_length" else 1]
        s = v.std(ddof=1)
        assert r["rows"] == len(v)
        assert abs(r["mean"] - v.mean()) <= 5 * s / math.sqrt(len(v))
        assert abs(r["sd"] / s - 1) <= 5 / math.sqrt(len(v))


def test_boundary_noise(spark, small_dir):
    out = PT.append_boundary_noise(spark, small_dir, m=3).filter("is_noise").orderBy("line_no").collect()
    assert [r["line_no"] for r in out] == list(range(1, 13))
    assert [r["label"] for r in out] == [0] * 6 + [1] * 6
    for r in out:
        radius = math.hypot(r["x1"], r["x2"])
        assert (0.05 < radius < 0.55) and -0.9 <= r["x1"] <= 0.999 and r["file_name"] is None


def test_polynomial_model_file_accuracy(spark, small_dir, point_arrays):
    files, x, y = point_arrays
    files = np.array(files)
    models = duck(small_dir).execute(f"WITH {VALID_MODELS_CTES} SELECT model_id, power, intercept, weights "
                                     "FROM polynomial_models ORDER BY model_id LIMIT 3").fetchall()
    for mid, power, b, w in models:
        got = {r["file_name"]: r for r in MJ.polynomial_model_file_accuracy(spark, small_dir, mid).collect()}
        assert set(got) == set(files)
        for f in got:
            sel = files == f
            t = terms_matrix(x[sel, 0], x[sel, 1], power)
            z = t @ np.r_[b, w]
            h = 1 / (1 + np.exp(-z))
            assert (got[f]["model_id"], got[f]["power"], got[f]["rows"]) == (mid, power, sel.sum())
            assert got[f]["accuracy"] == pytest.approx(100.0 * np.mean((h >= 0.5) == (y[sel] == 1)))
            assert got[f]["loss"] == pytest.approx(np.mean(np.logaddexp(0, z) - y[sel] * z), rel=1e-9)


def test_accuracies_of_held_out_rows(spark, small_dir, pet_arrays):
    ids, x, y, _ = pet_arrays
    t = with_intercept(x)

    def accuracy(train, rows):
        theta = descent(t[train], y[train], 0.01, 100)[-1]
        return 100.0 * np.mean((t[rows] @ theta >= 0) == (y[rows] == 1))

    test = {r["id"]: r["is_test"] for r in T.holdout_split(spark, small_dir).collect()}
    test = np.array([test[i] for i in ids])
    got = {r["split"]: r["accuracy"] for r in T.train_test_logistic_accuracy(spark, small_dir).collect()}
    assert got == pytest.approx({"test": accuracy(~test, test), "train": accuracy(~test, ~test)})
    fold = {r["id"]: r["fold"] for r in T.stratified_folds(spark, small_dir).collect()}
    fold = np.array([fold[i] for i in ids])
    got = {r["fold"]: r["accuracy"] for r in T.kfold_logistic_accuracy(spark, small_dir).collect()}
    assert got == pytest.approx({f: accuracy(fold != f, fold == f) for f in range(5)})


def test_classifier_errors_on_held_out_rows(spark, small_dir, pet_arrays):
    ids, x, y, _ = pet_arrays
    t = with_intercept(x)
    split = T.holdout_split(spark, small_dir)
    test = {r["id"]: r["is_test"] for r in split.collect()}
    test = np.array([test[i] for i in ids])

    def errors(theta, rows):
        return int(((t[rows] @ theta > 0) != (y[rows] == 1)).sum())

    drawn = candidate_models(spark, 100, 42, "compare").orderBy("model_id").collect()
    search = min((np.r_[c["intercept"], c["weights"]] for c in drawn), key=lambda theta: errors(theta, ~test))
    got = {r["method"]: r["errors"] for r in T.compare_classifiers(spark, small_dir).collect()}
    assert got["random_search"] == errors(search, test)
    assert got["logistic"] == errors(descent(t[~test], y[~test], 0.01, 100)[-1], test)
    *_, b, w1, w2 = fit_perceptron(P.assemble_pet_features(spark, small_dir).select(
        "id", F.col("features")[0].alias("x1"), F.col("features")[1].alias("x2"), "label").join(
        split.filter("not is_test").select("id"), "id"), 10)[-1]
    assert got["perceptron"] == errors(np.array([b, w1, w2]), test)


def _line_points(b, w1, w2, bounds, points=50):
    (lo1, hi1), (lo2, hi2) = bounds
    g1 = np.r_[lo1 + np.arange(points - 1) * ((hi1 - lo1) / (points - 1)), hi1]
    g2 = np.r_[lo2 + np.arange(points - 1) * ((hi2 - lo2) / (points - 1)), hi2]
    if w2 != 0:
        return g1, -(w1 * g1 + b) / w2
    if w1 != 0:
        return np.full(points, -b / w1), g2
    return None


def _padded_bounds(x):
    return [(x[:, 0].min() - 1, x[:, 0].max() + 1), (x[:, 1].min() - 1, x[:, 1].max() + 1)]


def test_history_lines(spark, small_dir, pet_arrays):
    _, x, y, _ = pet_arrays
    bounds = _padded_bounds(x)
    thetas = descent(with_intercept(x), y, 0.01, 100)
    lines = T.logistic_history_lines(spark, small_dir).collect()
    assert {r["step"] for r in lines} == set(range(10, 101, 10))
    for step in (10, 100):
        want = _line_points(*thetas[step], bounds)
        got = sorted((r["point"], r["x1"], r["x2"]) for r in lines if r["step"] == step)
        np.testing.assert_allclose([g[1] for g in got], want[0], rtol=1e-9)
        np.testing.assert_allclose([g[2] for g in got], want[1], rtol=1e-7, atol=1e-9)
    trace = {r["step"]: r for r in T.perceptron_trace_job(spark, small_dir).collect()}
    plines = T.perceptron_history_lines(spark, small_dir).collect()
    for step in range(1, 11):
        r = trace[step]
        want = _line_points(r["intercept"], r["w1"], r["w2"], bounds)
        got = sorted((p["point"], p["x1"], p["x2"]) for p in plines if p["step"] == step)
        if want is None:
            assert not got
        else:
            np.testing.assert_allclose([g[1] for g in got], want[0], rtol=1e-9)
            np.testing.assert_allclose([g[2] for g in got], want[1], rtol=1e-9)


def test_random_search_job_recounts(spark, small_dir, pet_arrays):
    _, x, y, _ = pet_arrays
    r = T.random_search_classifier_job(spark, small_dir).collect()[0]
    z = (r["intercept"] + r["w1"] * x[:, 0]) + r["w2"] * x[:, 1]
    assert r["errors"] == int((((y == 1) & (z <= 0)) | ((y == 0) & (z > 0))).sum())
    assert r["n_rows"] == len(y) and r["errors"] <= r["n_rows"]
