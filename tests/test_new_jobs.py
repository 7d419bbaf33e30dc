"""Folder tables in streams, linear number parsing, growing upsert tables and newer jobs."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from hyperplane.functions.polynomial import terms_matrix
from hyperplane.plans import descent
from hyperplane.plans import logistic as L
from hyperplane.plans import pet_jobs as P
from hyperplane.plans import point_jobs as PT
from hyperplane.plans import training_jobs as T
from hyperplane.sources import points
from hyperplane.sources.pets import latest_raw_rows
from hyperplane.streaming import jobs as S
from tests.conftest import assert_same_rows, spark_rows


def test_stream_reads_a_folder_and_files_added_later(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/point_lines.parquet")
    table, folder = str(tmp_path / "data" / "point_lines.parquet"), str(tmp_path / "sink")
    lines.where("line_no % 3 > 0").repartition(2).write.parquet(table)
    S.stream_ingest_point_lines(spark, str(tmp_path / "data"), folder=folder)
    lines.where("line_no % 3 = 0").repartition(1).write.mode("append").parquet(table)
    got = S.stream_ingest_point_lines(spark, str(tmp_path / "data"), folder=folder)
    assert_same_rows(spark_rows(got), spark_rows(PT.valid_point_rows(spark, small_dir)))


def test_long_damaged_number_is_rejected_quickly(spark):
    # Made up for the test: one field of 40,000 digits with a letter behind.
    raw = spark.createDataFrame([("f", 1, "1" * 40_000 + "x,0.5,1", None), ("f", 2, "0.5,1e-1,1", None)],
                                "file_name string, line_no long, line string, received_at timestamp")
    began = time.time()
    assert [r["line_no"] for r in points.valid_points(raw).collect()] == [2]
    assert time.time() - began < 15


def test_upsert_table_stays_whole_where_id_ranges_share_a_partition(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("hyperplane.sources.pets.ID_RANGE_BITS", 5)
    monkeypatch.setattr("hyperplane.sources.pets.ID_RANGES", 4)
    raw = spark.read.parquet(f"{small_dir}/pet_measurements.parquet")
    table = str(tmp_path / "pets")
    P.merge_batch(spark, table, raw.where("measure_id % 50 = 0"))
    P.merge_batch(spark, table, raw)
    P.merge_batch(spark, table, raw.limit(0))
    assert_same_rows(spark_rows(P.current_snapshot(spark, table)), spark_rows(latest_raw_rows(raw)))


def test_disc_ring_counts_and_radii(spark, small_dir):
    rows = PT.disc_ring_stand_in_job(spark, small_dir)
    want = {r["label"]: r["rows"] for r in PT.label_counts(spark, small_dir).collect()}
    got = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    assert got == {label: n for label, n in want.items() if label is not None}
    means = {r["band"]: r["m"] for r in rows.groupBy("band").agg(F.avg(F.expr("x1 * x1 + x2 * x2")).alias("m")).collect()}
    assert abs(means["disc"] - (0.03 + 0.005)) < 0.01 and abs(means["ring"] - (0.56 / 1.5 + 0.005)) < 0.05


def test_polynomial_fit_beats_long_descent(spark, small_dir):
    got = T.polynomial_fit_to_loss_job(spark, small_dir, power=6).orderBy("term").toPandas()
    data = PT.valid_point_rows(spark, small_dir).toPandas()
    terms = terms_matrix(data.x1.to_numpy(float), data.x2.to_numpy(float), 6)
    terms, y, theta = terms if len(terms) == len(data) else terms.T, data.label.to_numpy(float), np.zeros(28)

    def loss(c):
        return float(np.mean(np.logaddexp(0, terms @ c) - y * (terms @ c)))

    for _ in range(5000):
        theta -= 0.6 * terms.T @ (1 / (1 + np.exp(-terms @ theta)) - y) / len(y)
    assert abs(got.loss[0] - loss(got.coefficient.to_numpy())) < 1e-9 and got.loss[0] <= loss(theta) * (1 + 1e-6)


def test_thousands_of_groups_with_large_ones_in_shared_passes(spark):
    rows = spark.range(12_000).selectExpr(
        "IF(id < 3000, 'large', concat('f', id % 3000)) AS file", "sin(id) AS x1", "cos(id * 3) AS x2",
        "int(sin(id) > 0.1) AS label").persist()
    apart = L.fit_each(rows, "file", 0.1, 3, task_rows=1000).toPandas()
    whole = L.fit_each(rows, "file", 0.1, 3).toPandas()
    assert len(apart) == len(whole) == 3001 * 6
    both = apart.merge(whole, on=["file", "term"])
    np.testing.assert_allclose(both.coefficient_x, both.coefficient_y, atol=1e-12)
    np.testing.assert_allclose(both.accuracy_x, both.accuracy_y)
    rows.unpersist()


def test_sums_of_many_partitions_are_added_on_executors(spark, monkeypatch):
    rows = spark.range(0, 900, 1, 30).selectExpr("sin(id) AS x1", "cos(id) AS x2", "id % 2 AS label")
    data = descent.prepare(rows)
    want = descent.gradient_pass(data, np.ones((1, 3)))
    monkeypatch.setattr(descent, "ROWS_TO_DRIVER", 3)
    monkeypatch.setattr(descent, "ROWS_PER_SUM", 4)
    for a, b in zip(descent.gradient_pass(data, np.ones((1, 3))), want):
        np.testing.assert_allclose(a, b, rtol=1e-12)
    data.unpersist()


def test_long_rows_of_sums_reach_the_driver_in_small_numbers(spark, monkeypatch):
    parts = spark.range(0, 40, 1, 40).selectExpr("id AS part", "array_repeat(double(id), 50000) AS stats")
    taken, collect = [], type(parts).collect
    monkeypatch.setattr(type(parts), "collect", lambda df: taken.append(collect(df)) or taken[-1])
    assert (descent.summed_stats(parts, 40, 50_000) == 780).all()
    assert sum(len(row["stats"]) for rows in taken for row in rows) <= descent.NUMBERS_TO_DRIVER


def test_upsert_moves_rows_once(spark, small_dir, tmp_path, monkeypatch):
    moved = []
    monkeypatch.setattr(P, "replace_partitions", lambda rows, *_: moved.append(
        rows._jdf.queryExecution().executedPlan().toString().count("Exchange ")))
    P.merge_batch(spark, str(tmp_path / "pets"), spark.read.parquet(f"{small_dir}/pet_measurements.parquet"))
    assert moved == [1]
