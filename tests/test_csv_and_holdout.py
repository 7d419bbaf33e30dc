"""A padded labelled file without a header, and held-out predictions recomputed row by row."""

from __future__ import annotations

from collections import Counter

from hyperplane.plans import training_jobs
from hyperplane.sources.csv import read_labeled_csv


def test_padded_file_without_header(spark, tmp_path):
    path = tmp_path / "points.csv"
    path.write_text("  0.25,   -1.5e-01,  1 \r\n-0.9 ,0.999,0\r\n")
    assert [tuple(r) for r in read_labeled_csv(spark, str(path)).collect()] == [(0.25, -0.15, 1), (-0.9, 0.999, 0)]


def test_held_out_predictions(spark, odd_dir, tmp_path):
    report = training_jobs.holdout_model_selection_job(spark, odd_dir, budgets=(1, 5), out_dir=str(tmp_path)).collect()
    model = spark.read.parquet(f"{tmp_path}/model").collect()[0]
    want = Counter()
    for r in spark.read.parquet(f"{tmp_path}/split").collect():
        z = model["intercept"] + model["weights"][0] * r["x1"] + model["weights"][1] * r["x2"]
        want["test" if r["is_test"] else "train", r["label"], int(z > 0)] += 1
    assert {(r["split"], r["label"], r["prediction"]): r["rows"] for r in report} == want
