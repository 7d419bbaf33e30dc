"""Counting without scoring, quasi-Newton fits, one-hot training, contours and stateless streams."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hyperplane.operators import multimodel, regions
from hyperplane.operators.contours import cell_segments
from hyperplane.operators.regions import logistic_losses, sign_errors
from hyperplane.plans import clinic_jobs, group_effects, model_jobs
from hyperplane.plans.logistic import fit_newton_l2
from hyperplane.plans.quasi_newton import fit_quasi_newton_l2
from hyperplane.sources import models as M
from hyperplane.streaming import jobs as S
from tests.conftest import assert_same_rows, spark_rows


@pytest.mark.parametrize("n", [1, 63, 64, 500, 9000])
def test_cells_count_every_error(n):
    rng = np.random.default_rng(n)
    x1, x2 = rng.choice([-1.0, 0.0, 0.5, 9999.0], n), np.round(rng.normal(size=n), 1)
    x1[n // 2:] = rng.normal(size=n - n // 2)
    y = rng.integers(0, 2, n)
    # Some lines run through points exactly, some weights are zero, some scores overflow.
    weights = np.round(rng.normal(size=(700, 2)), 1)
    weights[:3] = [[0, 0], [1e305, -1e305], [1, 0]]
    intercepts = np.round(rng.normal(size=700), 1)
    with np.errstate(over="ignore", invalid="ignore"):
        z = np.multiply.outer(x1, weights[:, 0]) + intercepts + np.multiply.outer(x2, weights[:, 1])
        got = sign_errors(x1, x2, y, intercepts, weights)
    want = np.where(y[:, None] == 1, z <= 0, z > 0).sum(axis=0)
    np.testing.assert_array_equal(got, want)


@pytest.mark.parametrize("power, width, n", [(None, 2, 20000), (3, 9, 20000), (15, 135, 100000)])
def test_points_stand_for_rows_in_losses(power, width, n, monkeypatch):
    rng = np.random.default_rng(width)
    x1, x2 = rng.uniform(-0.9, 0.999, (2, n))
    if power is None:
        x1, x2 = x1 * 8, np.where(rng.random(n) < 0.001, 9999.0, x2 * 8)
    y = (x1 + rng.normal(size=n) > 0).astype(int)
    weights, intercepts = rng.normal(size=(20, width)), rng.normal(size=20)
    weights[:3] *= 10
    weights[3] = 0
    z = regions.terms(x1, x2, power) @ weights.T + intercepts
    want = (np.logaddexp(0, z) - y[:, None] * z).sum(axis=0)
    scored = []
    count = regions._weighted_loss

    def counted(t, weight, b, w):
        scored.append(len(t) * len(b))
        return count(t, weight, b, w)

    monkeypatch.setattr(regions, "_weighted_loss", counted)
    np.testing.assert_allclose(logistic_losses(x1, x2, y, intercepts, weights, power), want, rtol=1e-10)
    assert sum(scored) < z.size * 0.9  # all scores were computed before


def test_losses_of_few_rows_and_saturated_scores():
    x1, x2, y = np.array([1.0, 2.0, -3.0]), np.array([0.5, -1.0, 2.0]), np.array([1, 0, 1])
    weights, intercepts = np.array([[500.0, 0.0], [0.0, 0.0]]), np.zeros(2)
    np.testing.assert_allclose(logistic_losses(x1, x2, y, intercepts, weights), [1000 + 1500, 3 * np.log(2)])


def test_groups_share_few_tasks(spark):
    rows = spark.range(0, 40000, numPartitions=20).selectExpr(
        "cast(id % 997 as double) x1", "cast(id % 1009 as double) x2", "int(id % 2) label", "id % 10 grp")
    held = multimodel._placed(rows, "grp").groupBy(F.spark_partition_id(), "grp").count().count()
    assert held < 30  # in the order of the table, each of 20 tasks held all ten groups


def test_quasi_newton_reaches_newtons_minimum(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-0.9, 0.999, (800, 2))
    y = ((x ** 2).sum(axis=1) < 0.5).astype(int)
    rows = spark.createDataFrame([(*map(float, p), int(v)) for p, v in zip(x, y)], "x1 double, x2 double, label int")
    _, want, _ = fit_newton_l2(rows, power=6, lam=2.0)
    _, got, gradient = fit_quasi_newton_l2(rows, 2.0, power=6)
    assert abs(got - want) < 1e-8 and np.abs(gradient).max() < 1e-6


def test_quasi_newton_with_thousands_of_features(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 5000))
    y = (x[:, 0] > 0).astype(int)
    rows = spark.createDataFrame([(p.tolist(), int(v)) for p, v in zip(x, y)], "features array<double>, label int")
    theta, cost, gradient = fit_quasi_newton_l2(rows, 5.0, features="features")
    z = theta[0] + x @ theta[1:]
    assert len(theta) == 5001 and np.abs(gradient).max() <= 1e-9
    assert cost == pytest.approx(np.mean(np.logaddexp(0, z) - y * z) + 5 * (theta[1:] ** 2).sum() / 60)


def clinic_rows(spark, data_dir):
    rows = clinic_jobs._rows(spark, data_dir).withColumn("day", F.to_date("measured_at")).toPandas()
    return rows, np.column_stack([np.ones(len(rows)), rows.x1, rows.x2]), rows.label.to_numpy(float)


def test_one_hot_clinics_equal_dense_numpy(spark, odd_dir, tmp_path):
    got = {r["feature"]: r["coefficient"] for r in clinic_jobs.clinic_one_hot_logistic_job(
        spark, odd_dir, iterations=30, out_dir=str(tmp_path)).collect()}
    rows, t, y = clinic_rows(spark, odd_dir)
    names = rows.clinic_id.map(lambda v: "null" if v != v or v is None else str(int(v)))
    clinics = sorted(set(names))
    t = np.column_stack([t, *(names == c for c in clinics)])
    c = np.zeros(t.shape[1])
    for _ in range(30):
        c -= 0.01 * t.T @ (1 / (1 + np.exp(-t @ c)) - y) / len(y)
    want = dict(zip(["intercept", "whisker_length", "ear_flappiness_index", *(f"clinic_id_{v}" for v in clinics)], c))
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert sum(v for k, v in got.items() if k.startswith("clinic")) == pytest.approx(got["intercept"])
    assert spark.read.parquet(f"{tmp_path}/history").count() == 31


def test_clinic_day_effects_minimise_the_cost(spark, odd_dir, tmp_path):
    report = clinic_jobs.clinic_day_effects_job(spark, odd_dir, out_dir=str(tmp_path)).toPandas()
    model = spark.read.parquet(f"{tmp_path}/model").collect()[0]
    rows, t, y = clinic_rows(spark, odd_dir)
    rows, keep = rows[rows.clinic_id.notna()], rows.clinic_id.notna().to_numpy()
    t, y = t[keep], y[keep]
    effects = report.set_index(["clinic_id", "day"]).effect
    own = effects.loc[list(zip(rows.clinic_id.astype(int), rows.day))].to_numpy()
    s = t @ np.array(list(model))
    residual = 1 / (1 + np.exp(-s - own)) - y
    groups = rows.assign(residual=residual, expected=1 / (1 + np.exp(-s))).groupby(["clinic_id", "day"])
    slope = groups.residual.sum() + 14 * effects.rename_axis(["clinic_id", "day"])
    assert np.abs(slope).max() < 14 * 0.001 and abs(residual.sum()) < 1e-3
    assert np.abs(t[:, 1:].T @ residual + 14 * np.array(list(model))[1:]).max() < 0.02 * np.abs(t[:, 1:]).max()
    expected = report.set_index(["clinic_id", "day"]).expected_dogs
    np.testing.assert_allclose(groups.expected.sum(), expected.loc[groups.expected.sum().index], rtol=1e-9)
    assert report.measurements.sum() == len(y) and report.dogs.sum() == y.sum()


def test_effects_of_many_groups_stay_in_their_tasks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    group = np.append(rng.integers(0, 3000, 20000), np.full(20000, 3000))  # the last one spans several chunks
    x = rng.normal(size=(len(group), 2))
    y = (rng.random(len(group)) < 1 / (1 + np.exp(-x[:, 0] - (group == 3000)))).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({"g": group, "x1": x[:, 0], "x2": x[:, 1], "label": y}))
    passed, summed = [], group_effects.summed_stats
    monkeypatch.setattr(group_effects, "summed_stats", lambda *a: passed.append(a[2]) or summed(*a))
    grouped = group_effects.GroupedRows.of(rows, ["g"], ["x1", "x2"], 7.0)
    theta = grouped.fit()
    found = grouped.effects(theta).toPandas().set_index("g")
    assert max(passed) == 1 + 3 + 9 and len(passed) < 20  # numbers of a pass, whatever the number of groups
    assert found.index.is_unique and found.measurements.sum() == len(y) and found.positives.sum() == y.sum()
    t = np.column_stack([np.ones(len(y)), x])
    residual = 1 / (1 + np.exp(-t @ theta - found.effect.loc[group].to_numpy())) - y
    slope = np.bincount(group, residual)[found.index] + 14 * found.effect
    assert np.abs(slope).max() < 1e-7 and np.abs(t.T @ residual + 14 * theta * [0, 1, 1]).max() < 1e-3


def test_contours_lie_on_their_level():
    rng = np.random.default_rng(9)
    z, grid1, grid2 = rng.integers(-3, 4, (20, 30)).astype(float), np.linspace(-1, 1, 20), np.linspace(2, 5, 30)
    found = cell_segments(z, grid1, grid2, 0.5)
    for end in "ab":
        p, q = np.interp(found[f"x1_{end}"], grid1, np.arange(20)), np.interp(found[f"x2_{end}"], grid2, np.arange(30))
        near_p, near_q = np.abs(p - p.round()) < 1e-9, np.abs(q - q.round()) < 1e-9
        assert (near_p | near_q).all()
        for a, b, on_p in zip(p, q, near_p):
            a, b = (round(a), b) if on_p else (a, round(b))
            lo, hi = z[int(a), int(b)], z[int(np.ceil(a)), int(np.ceil(b))]
            assert lo + (hi - lo) * (a % 1 + b % 1) == pytest.approx(0.5)
    high = z >= 0.5
    corners = high[:-1, :-1].astype(int) + high[1:, :-1] + high[1:, 1:] + high[:-1, 1:]
    saddles = (corners == 2) & (high[:-1, :-1] == high[1:, 1:])
    assert len(found) == ((corners > 0) & (corners < 4)).sum() + saddles.sum()
    # One low corner pair in a saddle of high mean is cut off corner by corner.
    saddle = cell_segments(np.array([[0.0, 9.0], [9.0, 0.0]]), np.array([0.0, 1.0]), np.array([0.0, 1.0]), 3.0)
    assert sorted(zip(saddle.side_a, saddle.side_b)) == [(0, 1), (2, 3)]
    saddle = cell_segments(np.array([[0.0, 9.0], [9.0, 0.0]]), np.array([0.0, 1.0]), np.array([0.0, 1.0]), 6.0)
    assert sorted(zip(saddle.side_a, saddle.side_b)) == [(0, 3), (1, 2)]


def test_contours_of_stored_models(spark, small_dir):
    segments = model_jobs.polynomial_contour_lines(spark, small_dir)
    valid = M.valid_polynomial_models(spark.read.parquet(f"{small_dir}/models.parquet"))
    ids = {r[0] for r in segments.select("model_id").distinct().collect()}
    assert ids and ids <= {r[0] for r in valid.select("model_id").collect()}
    assert segments.where("side_a >= side_b").count() == 0


def test_point_scores_survive_stops(spark, small_dir, odd_dir, tmp_path):
    data, lines = str(tmp_path / "data"), str(tmp_path / "data" / "point_lines.parquet")
    spark.read.parquet(f"{small_dir}/models.parquet").write.parquet(f"{data}/models.parquet")
    raw = spark.read.parquet(f"{odd_dir}/point_lines.parquet")
    first, second = raw.where("line_no % 2 = 0"), raw.where("line_no % 2 = 1")
    first.repartition(3).write.parquet(lines)
    S.stream_score_point_lines(spark, data, folder=str(tmp_path / "run"))
    second.repartition(2).write.mode("append").parquet(lines)
    S.stream_score_point_lines(spark, data, folder=str(tmp_path / "run"))
    got = S.stream_score_point_lines(spark, data, folder=str(tmp_path / "run"))
    whole = S.stream_score_point_lines(spark, data, folder=str(tmp_path / "whole"))
    assert got.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(whole))
    single = model_jobs.polynomial_model_scores(spark, data).select("file_name", "line_no", "prediction")
    inside = got.where("x1 > -0.9 AND x1 < 0.999 AND x2 > -0.9 AND x2 < 0.999").select("file_name", "line_no", "prediction")
    assert inside.distinct().subtract(single).count() == 0
