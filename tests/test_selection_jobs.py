"""Grid search, thresholds, monthly retraining and the load audit against brute force and SQL."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from hyperplane.functions.polynomial import n_terms, terms_matrix
from hyperplane.operators.thresholds import best_threshold
from hyperplane.plans import selection_jobs as S
from hyperplane.plans.logistic import search_grid
from hyperplane.sources import pets
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def descended(t, y, lam=0.0, alpha=0.6, steps=48):
    c = np.zeros(t.shape[1])
    for _ in range(steps):
        h = 1 / (1 + np.exp(-(t @ c)))
        c = c - alpha * (t.T @ (h - y) + 2 * lam * c) / len(y)
    return c


def test_grid_search_equals_one_model_at_a_time(spark):
    rng = np.random.default_rng(8)
    x = rng.uniform(-0.9, 0.999, (400, 2))
    y = ((x ** 2).sum(axis=1) + rng.normal(0, 0.15, 400) < 0.5).astype(int)
    rows = [(*map(float, p), int(v), i % 3) for i, (p, v) in enumerate(zip(x, y))]
    found = search_grid(spark.createDataFrame(rows, "x1 double, x2 double, label int, fold int"), [2, 4], [0.0, 5.0], "fold", 3)
    fold = np.arange(400) % 3
    right = []
    for i, (p, lam) in enumerate(found.pairs):
        t = terms_matrix(x[:, 0], x[:, 1], p)
        for k in range(3):
            c = descended(t[fold != k], y[fold != k], lam)
            right.append(int(((1 / (1 + np.exp(-t[fold == k] @ c)) >= 0.5) == y[fold == k]).sum()))
            assert found.rows[i, k] == (fold == k).sum() and found.correct[i, k] == right[-1]
        if i == found.chosen:
            assert len(found.theta) == n_terms(p)
            np.testing.assert_allclose(found.theta, descended(t, y, lam), rtol=1e-9, atol=1e-12)
    sums = np.array(right).reshape(4, 3).sum(axis=1)
    assert found.chosen == max(range(4), key=lambda i: (sums[i], -found.pairs[i][0], found.pairs[i][1]))


def test_grid_search_job_writes_its_tables(spark, odd_dir, tmp_path):
    report = S.polynomial_grid_search_job(spark, odd_dir, powers=(2, 3), iterations=5, out_dir=str(tmp_path)).collect()
    assert len(report) == 8 and sum(r["chosen"] for r in report) == 1
    folds = spark.read.parquet(f"{tmp_path}/folds").groupBy("power", "lam").sum("correct").collect()
    assert {tuple(r) for r in folds} == {(r["power"], r["lam"], r["correct"]) for r in report}
    model = spark.read.parquet(f"{tmp_path}/model").collect()[0]
    chosen = next(r for r in report if r["chosen"])
    assert model["power"] == chosen["power"] and len(model["weights"]) == n_terms(chosen["power"]) - 1


@pytest.mark.parametrize("size, levels", [(0, 1), (1, 1), (40, 3), (200, 50), (300, 10**6)])
def test_threshold_equals_all_pairs(spark, size, levels):
    rng = random.Random(size)
    rows = [(rng.randrange(levels) / 7 - 1, rng.random() < 0.4) for _ in range(size)]
    scored = spark.createDataFrame([(z, int(y)) for z, y in rows], "z double, label int")
    got = best_threshold(scored).collect()[0]
    dogs, cats = [z for z, y in rows if y], [z for z, y in rows if not y]
    errors = {t: sum(z < t for z in dogs) + sum(z >= t for z in cats) for t in [*dogs, *cats, math.inf]}
    assert got["errors"] == min(errors.values()) and got["threshold"] == min(t for t in errors if errors[t] == got["errors"])
    wins = sum((a > b) + (a == b) / 2 for a in dogs for b in cats)
    assert got["auc"] == (pytest.approx(wins / len(dogs) / len(cats)) if dogs and cats else None)


@pytest.mark.parametrize("job, sql", [(S.tune_decision_threshold, S.DECISION_THRESHOLD_SQL),
                                      (S.daily_load_audit, S.DAILY_LOAD_AUDIT_SQL)])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_reports_equal_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir), sql, df.columns))


def test_monthly_models_know_only_what_was_loaded(spark):
    # Made-up measurements, with corrections that arrive months late and copies.
    rng = random.Random(6)
    utc = dt.timezone.utc
    raw = []
    for i in range(300):
        measured = dt.datetime(2025, 11, 1, tzinfo=utc) + dt.timedelta(seconds=rng.randrange(150 * 86400))
        loaded = measured + dt.timedelta(days=rng.choice([0, 0, 0, 20]), seconds=1)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            species = rng.choice(["dog", " Cat", "CAT", "dog", None, "cow"])
            x1 = rng.choice([rng.gauss(species == "dog", 1), rng.gauss(0, 1), 9999.0 if i % 50 == 0 else 0.5])
            raw += [(i, i, None, species, x1, rng.choice([0.1, -1.0, 0.7, -0.3]), measured, loaded, None)] * rng.choice([1, 2])
            loaded += dt.timedelta(days=rng.randrange(1, 70))
    raw.append((999, 1, 1, "dog", 0.1, 0.2, dt.datetime(2026, 2, 1, tzinfo=utc), dt.datetime(2026, 3, 1, tzinfo=utc), None))
    rng.shuffle(raw)

    def usable(r):
        label = {"dog": 1, "cat": 0}.get((r[3] or "").strip().lower())
        return label is not None and r[4] not in (-1, 9999) and r[5] not in (-1, 9999) and (r[4], r[5], label)

    def latest(before):
        found = {}
        for r in sorted(raw, key=lambda r: r[7]):
            if r[7] < before:
                found[r[0]] = r
        return found.values()

    want = []
    for m in range(2025 * 12 + 10, 2026 * 12 + 9):
        start, end = (dt.datetime(k // 12, k % 12 + 1, 1, tzinfo=utc) for k in (m, m + 1))
        train = [usable(r) for r in latest(start) if usable(r) and r[6] < start]
        test = [usable(r) for r in latest(dt.datetime.max.replace(tzinfo=utc)) if usable(r) and start <= r[6] < end]
        if train and test:
            (t, y), (u, v) = (([(1, a, b) for a, b, _ in rows], [c for *_, c in rows]) for rows in (train, test))
            c = descended(np.array(t), np.array(y), alpha=0.01, steps=100)
            correct = int(((1 / (1 + np.exp(-np.array(u) @ c)) >= 0.5) == np.array(v)).sum())
            want.append((start.date(), len(y), len(v), correct, *c))
    got = S.retrain_monthly(pets.versions(spark.createDataFrame(raw, pets.RAW_SCHEMA)))
    assert len(want) >= 4
    assert_same_rows([(*r[:4], *r[4]) for r in got], want)


def test_monthly_job_stores_its_models(spark, odd_dir, tmp_path):
    report = S.monthly_retraining_job(spark, odd_dir, iterations=3, out_dir=str(tmp_path)).collect()
    stored = {r["model_id"]: (r["intercept"], *r["weights"]) for r in spark.read.parquet(str(tmp_path)).collect()}
    assert report and stored == {r["month"].year * 100 + r["month"].month: (r["intercept"], r["w1"], r["w2"]) for r in report}
