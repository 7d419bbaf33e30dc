"""Operators on small tables built here, including odd rows, checked by hand or by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hyperplane.functions.numeric import logistic_loss, logistic_prediction
from hyperplane.functions.polynomial import terms_expr, terms_matrix
from hyperplane.operators.boundary import boundary_lines, decision_surface
from hyperplane.operators.features import clip_columns, union_classes
from hyperplane.operators import multimodel
from hyperplane.operators.multimodel import error_counts, loss_sums
from hyperplane.operators.ranking import assign_folds, holdout_split, number_rows
from hyperplane.sources import pets, points
from hyperplane.sources.csv import read_labeled_csv, write_labeled_csv
from hyperplane.sources.models import LinearModel, validate_models
from tests.conftest import assert_same_rows, spark_rows

PET_SCHEMA = ("measure_id bigint, pet_id bigint, clinic_id bigint, species string, whisker_length double, "
              "ear_flappiness_index double, measured_at timestamp, loaded_at timestamp, note string")


def test_polynomial_terms_order(spark):
    df = spark.createDataFrame([(2.0, 3.0), (0.0, 0.0)], "x1 double, x2 double")
    rows = df.select(terms_expr(F.col("x1"), F.col("x2"), 3).alias("t")).collect()
    assert rows[0]["t"] == [1, 2, 3, 4, 6, 9, 8, 12, 18, 27]
    assert rows[1]["t"][:6] == [1, 0, 0, 0, 0, 0]
    np.testing.assert_allclose(terms_matrix(np.array([2.0]), np.array([3.0]), 2)[0], [1, 2, 3, 4, 6, 9])


def test_stable_loss_and_half_probability(spark):
    df = spark.createDataFrame([(40.0, 0), (-800.0, 1), (-1e-17, 0)], "z double, y int")
    out = df.select(logistic_loss(F.col("z"), F.col("y")).alias("l"),
                    logistic_prediction(F.col("z")).alias("p")).collect()
    assert out[0]["l"] == pytest.approx(40.0) and out[1]["l"] == pytest.approx(800.0)
    assert out[2]["p"] == 1


def test_species_folding(spark):
    # Made-up deliveries: typed variants of the two species and some other values.
    rows = [("ＤＯＧ\n", 1), (" Cat\t", 0), ("ⓓⓞⓖ", 1), ("dog/cat", -1), ("", -1), (None, None), ("　cat　", 0)]
    df = spark.createDataFrame([(s,) for s, _ in rows], "species string")
    got = [r[0] for r in df.select(pets.species_code(F.col("species"))).collect()]
    assert got == [c for _, c in rows]


def test_current_measurements_latest_wins(spark):
    # Made-up deliveries: a re-delivery, a correction, a NaN feature, an unlabelled and an unknown species.
    t = "2026-01-0{} 00:00:00"
    raw = spark.createDataFrame([
        (1, 1, 10, "dog", 1.0, 2.0, t.format(1), t.format(2), None),
        (1, 1, 10, "dog", 1.0, 2.0, t.format(1), t.format(2), None),   # exact re-delivery
        (1, 1, 10, "dog", 5.0, 2.0, t.format(1), t.format(3), "fixed"),  # correction
        (2, 2, None, "Cat ", float("nan"), 1.0, t.format(1), t.format(2), None),
        (3, 3, 11, None, 1.0, 1.0, t.format(1), t.format(2), None),
        (4, 4, 11, "fox", 1.0, 1.0, t.format(1), t.format(2), None),
    ], PET_SCHEMA.replace("timestamp", "string")).select(
        *[F.col(c).cast("timestamp") if c.endswith("_at") else F.col(c) for c in
          ["measure_id", "pet_id", "clinic_id", "species", "whisker_length", "ear_flappiness_index",
           "measured_at", "loaded_at", "note"]])
    usable = {r["id"]: (r["x1"], r["label"]) for r in pets.usable_rows(pets.current_measurements(raw)).collect()}
    assert usable == {1: (5.0, 1)}
    checked = pets.checked_measurements(raw)
    clean, rejected = pets.accepted(checked), pets.rejected(checked)
    assert sorted((r[0], r[1]) for r in rejected.select("measure_id", "reason").collect()) == [
        (2, "bad_feature"), (4, "unknown_species")]
    assert sorted(r["measure_id"] for r in clean.collect()) == [1, 3]


# Made-up point-file lines, deliberately damaged in the ways the parser must recognise.
@pytest.mark.parametrize("line,reason", [
    ("0.25    , 1.5e-05  , 1\r", None), ("feature1,feature2,label", "header"), ("   \r", "empty"),
    ("0.25;0.40;1", "field_count"), ("0.31    ,     , 0", "not_a_number"), ("nan    , 0.12    , 1", "not_a_number"),
    ("1.2.3, 0.4, x", "not_a_number"), ("0.2, 0.1, 2", "bad_label"), ("# regenerated", "field_count"),
    ("-.5, 5., 0", None), ("1e999, 0, 1", "not_a_number"),
])
def test_point_line_rules(spark, line, reason):
    raw = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    row = points.parse_lines(raw).collect()[0]
    assert row["reason"] == reason
    if reason is None and line.startswith("0.25"):
        assert (row["x1"], row["x2"], row["label"]) == (0.25, 0.000015, 1)


def test_long_line_is_handled(spark):
    # A made-up, deliberately corrupted line tens of thousands of characters long.
    line = "0.1, 0.2, 1" + " " * 50_000 + "x"
    raw = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    assert points.parse_lines(raw).collect()[0]["reason"] == "bad_label"


def test_clip_keeps_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([(-2.0, None), (0.5, 3.0)], "x1 double, x2 double")
    once = clip_columns(df, ["x1", "x2"])
    twice = clip_columns(once, ["x1", "x2"])
    assert once.collect() == twice.collect() == [(-0.9, None), (0.5, 0.999)]


def test_number_rows_is_exact_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("k", (F.col("id") * 7919) % 1000)
    got = number_rows(df, ["k"]).orderBy("k").select("position", "k").collect()
    assert [r["position"] for r in got] == list(range(1000))


def test_split_sizes_and_partition_invariance(spark):
    base = spark.range(0, 23).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    a = holdout_split(base.repartition(1), 0.2, 42).orderBy("id").collect()
    b = holdout_split(base.repartition(7), 0.2, 42).orderBy("id").collect()
    assert a == b
    assert sum(r["is_test"] for r in a) == math.ceil(0.2 * 23)
    with pytest.raises(ValueError, match="empty"):
        holdout_split(base.limit(0))
    folds = assign_folds(base.repartition(5), 5, 42).collect()
    for label in (0, 1):
        m = sum(1 for r in folds if r["label"] == label)
        sizes = [sum(1 for r in folds if r["label"] == label and r["fold"] == f) for f in range(5)]
        assert sizes == [m // 5 + (1 if f < m % 5 else 0) for f in range(5)]


def test_union_classes_renumbers(spark):
    pos = spark.createDataFrame([(5, [1.0, 1.0]), (2, [2.0, 2.0])], "id bigint, features array<double>")
    neg = spark.createDataFrame([(9, [0.0, 0.0])], "id bigint, features array<double>")
    got = union_classes(pos, neg).orderBy("id").collect()
    assert [(r["id"], r["label"], r["source_id"]) for r in got] == [(0, 1, 2), (1, 1, 5), (2, 0, 9)]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(0.1, 1e-300, 1), (-0.30000000000000004, 2.5e-05, 0)],
                               "x1 double, x2 double, label int")
    path = str(tmp_path / "out")
    write_labeled_csv(df, path, ["x1", "x2"])
    write_labeled_csv(df, path, ["x1", "x2"])
    back = read_labeled_csv(spark, path, 2, header=True).collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in df.collect())


def test_error_counts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=(300, 2))
    ys = rng.integers(0, 2, 300)
    rows = spark.createDataFrame([(float(a), float(b), int(c), int(i % 3)) for i, ((a, b), c) in
                                  enumerate(zip(xs, ys))], "x1 double, x2 double, label int, g int")
    ms = rng.normal(size=(700, 3))
    ms[5] = [0.0, 0.0, 0.0]
    models = spark.createDataFrame([(i, float(m[0]), [float(m[1]), float(m[2])]) for i, m in enumerate(ms)],
                                   "model_id bigint, intercept double, weights array<double>")
    got = {(r["model_id"], r["grp"]): r["errors"] for r in error_counts(rows, models, "g").collect()}
    for i, m in enumerate(ms):
        z = (m[0] + m[1] * xs[:, 0]) + m[2] * xs[:, 1]
        wrong = ((ys == 1) & (z <= 0)) | ((ys == 0) & (z > 0))
        for g in range(3):
            assert got[(i, g)] == int(wrong[np.arange(300) % 3 == g].sum())
    loss = {r["model_id"]: r["loss_sum"] for r in loss_sums(rows, models).collect()}
    z = ms[:, :1].T + xs @ ms[:, 1:].T
    np.testing.assert_allclose([loss[i] for i in range(700)],
                               (np.logaddexp(0, z) - ys[:, None] * z).sum(0), rtol=1e-10)


def test_several_scoring_passes_equal_one(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(float(a), float(b), int(a > b), i % 2) for i, (a, b) in
                                  enumerate(rng.normal(size=(60, 2)))], "x1 double, x2 double, label int, g int")

    def results():
        out = []
        for power, width in ((None, 2), (2, 5)):
            models = spark.createDataFrame([(i * 3, float(i % 4), [float(v) for v in np.sin(np.arange(width) + i)])
                                            for i in range(25)], "model_id bigint, intercept double, weights array<double>")
            out.append(spark_rows(loss_sums(rows, models, power)))
            if power is None:
                out += [spark_rows(error_counts(rows, models)), spark_rows(error_counts(rows, models, "g"))]
        return out

    whole = results()
    assert [len(r) for r in whole] == [25, 25, 50, 25]
    monkeypatch.setattr(multimodel, "MODEL_BYTES_PER_PASS", 8 * 3 * 10)
    for got, want in zip(results(), whole):
        assert_same_rows(got, want)


def test_boundary_lines_vertical_and_zero(spark):
    models = spark.createDataFrame([(1, 1.0, 2.0, 0.0), (2, 1.0, 0.0, 0.0), (3, 1.0, 1.0, -1.0)],
                                   "model_id bigint, intercept double, w1 double, w2 double")
    out = boundary_lines(models, ["model_id"], [(-1.0, 1.0), (-2.0, 2.0)], 5).collect()
    assert {r["model_id"] for r in out} == {1, 3}
    vertical = sorted((r["point"], r["x1"], r["x2"]) for r in out if r["model_id"] == 1)
    assert vertical[0] == (0, -0.5, -2.0) and vertical[-1] == (4, -0.5, 2.0)
    line = sorted((r["point"], r["x1"], r["x2"]) for r in out if r["model_id"] == 3)
    assert line[0] == (0, -1.0, 0.0)


def test_decision_surface_crossings(spark):
    model = LinearModel(None, -0.25, (1.0, 0.0, 0.0, 0.0, 0.0), 2)   # z = x1 - 0.25
    grid = decision_surface(spark, model, [(0.0, 1.0), (0.0, 1.0)], 5).collect()
    assert len(grid) == 25
    crossing = {(r["i"], r["j"]) for r in grid if r["cross_0"]}
    assert crossing == {(0, j) for j in range(5)}


def test_model_validation_reasons(spark):
    # Made-up model rows, each broken in one way.
    models = spark.createDataFrame([
        (1, "logistic", None, 0.0, None), (2, "logistic", None, 0.0, [1.0]),
        (3, "logistic", None, float("nan"), [1.0, 1.0]), (4, "logistic", None, 0.0, [1.0, None]),
        (5, "logistic", None, 1.0, [0.0, 0.0]), (6, "logistic_l2", 2, 1.0, [1.0] * 5), (7, "x", 2, 1.0, [1.0] * 4),
    ], "model_id bigint, family string, power int, intercept double, weights array<double>")
    got = {r["model_id"]: r["reason"] for r in validate_models(models).collect()}
    assert got == {1: "no_weights", 2: "bad_width", 3: "bad_value", 4: "bad_value", 5: "zero_weights",
                   6: "ok", 7: "bad_width"}


def test_upsert_rewrites_only_the_id_ranges_of_its_batch(spark, tmp_path, small_dir, monkeypatch):
    from hyperplane.plans.pet_jobs import current_snapshot, merge_batch

    monkeypatch.setattr("hyperplane.sources.pets.ID_RANGE_BITS", 7)
    raw = spark.read.parquet(f"{small_dir}/pet_measurements.parquet")
    folder = str(tmp_path / "current")
    merge_batch(spark, folder, raw)
    before = set(current_snapshot(spark, folder).inputFiles())
    # A made-up correction of one measurement, loaded later than anything delivered.
    one = raw.orderBy("measure_id").limit(1).withColumn("loaded_at", F.lit("2030-01-01").cast("timestamp")) \
        .withColumn("whisker_length", F.lit(123.0))
    merge_batch(spark, folder, one)
    merge_batch(spark, folder, one)
    after = set(current_snapshot(spark, folder).inputFiles())
    assert len({f.split("/")[-2] for f in before}) > 2
    assert len({f.split("/")[-2] for f in before ^ after}) == 1
    snap = current_snapshot(spark, folder)
    assert snap.count() == raw.select("measure_id").distinct().count()
    first = raw.agg(F.min("measure_id")).collect()[0][0]
    assert snap.filter(F.col("measure_id") == first).collect()[0]["whisker_length"] == 123.0
