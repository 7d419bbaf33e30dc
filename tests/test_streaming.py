"""Streaming jobs end in the same tables as their batch counterparts, also after a restart."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hyperplane.plans import logistic as L
from hyperplane.plans import model_jobs as MJ
from hyperplane.plans import pet_jobs as P
from hyperplane.plans import point_jobs as PT
from hyperplane.streaming import jobs as S
from tests.conftest import assert_same_rows, spark_rows


def test_stream_point_ingest_restarts_cleanly(spark, small_dir, tmp_path):
    folder = str(tmp_path / "points")
    first = spark_rows(S.stream_ingest_point_lines(spark, small_dir, folder=folder))
    again = spark_rows(S.stream_ingest_point_lines(spark, small_dir, folder=folder))
    batch = spark_rows(PT.valid_point_rows(spark, small_dir))
    assert_same_rows(first, batch)
    assert_same_rows(again, batch)


def test_stream_scores_match_batch(spark, odd_dir, tmp_path):
    got = S.stream_score_measurements(spark, odd_dir, folder=str(tmp_path / "s"))
    want = MJ.probability_predictions(spark, odd_dir).join(MJ.logistic_predictions(spark, odd_dir), "measure_id")
    assert_same_rows(spark_rows(got.select("measure_id", "probability", "prediction")),
                     spark_rows(want.select("measure_id", "probability", "prediction")), key=[0])


def test_stream_label_counts_match_batch(spark, odd_dir, tmp_path):
    got = S.stream_label_counts(spark, odd_dir, folder=str(tmp_path / "c"))
    want = P.clinic_label_counts(spark, odd_dir).filter(F.col("level") == "label").select("clinic_id", "label", "rows")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_stream_error_counts_match_batch(spark, small_dir, tmp_path):
    got = S.stream_error_counts(spark, small_dir, folder=str(tmp_path / "e"))
    models = spark.read.parquet(f"{small_dir}/models.parquet").filter(F.col("family") == "random_search")
    want = MJ.model_error_counts(spark, small_dir).join(models.select("model_id"), "model_id")
    assert_same_rows(spark_rows(got), spark_rows(want.select("model_id", "errors", "n_rows")))


def test_measurement_streams_follow_corrections_and_replays(spark, small_dir, tmp_path, monkeypatch):
    data, pets = str(tmp_path / "data"), str(tmp_path / "data" / "pet_measurements.parquet")
    monkeypatch.setattr("hyperplane.sources.pets.ID_RANGE_BITS", 7)
    raw = spark.read.parquet(f"{small_dir}/pet_measurements.parquet")
    models = spark.read.parquet(f"{small_dir}/models.parquet").filter("family = 'random_search'")
    models.write.parquet(f"{data}/models.parquet")
    raw.repartition(2).write.parquet(pets)
    jobs = {"c": S.stream_label_counts, "e": S.stream_error_counts, "s": S.stream_score_measurements}
    for name, job in jobs.items():
        job(spark, data, folder=str(tmp_path / name))
    # Made-up corrections: another clinic, species and length for a third of the measurements.
    raw.filter("measure_id % 3 = 0").withColumn("loaded_at", F.expr("loaded_at + interval 90 days")).withColumn(
        "clinic_id", F.lit(3).cast("long")).withColumn("species", F.lit("dog")).withColumn(
        "whisker_length", F.col("whisker_length") + 1).coalesce(1).write.mode("append").parquet(pets)

    # The batch with the corrections fails after each of its writes, so the next start replays it.
    write = S.write_epoch

    def write_then_fail(rows, path, *args):
        write(rows, path, *args)
        if path.endswith(last_write):
            raise RuntimeError("stopped for the test")

    for name, last_write in [("c", "delivered"), ("c", "changes"), ("e", "changes"), ("s", "predictions")]:
        with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):
            broken.setattr(S, "write_epoch", write_then_fail)
            jobs[name](spark, data, folder=str(tmp_path / name))
    got = {name: spark_rows(job(spark, data, folder=str(tmp_path / name))) for name, job in jobs.items()}
    counts = P.clinic_label_counts(spark, _with_clinics(spark, small_dir, data)).filter("level = 'label'")
    assert_same_rows(got["c"], spark_rows(counts.select("clinic_id", "label", "rows")))
    assert_same_rows(got["e"], spark_rows(MJ.model_error_counts(spark, data)))
    assert_same_rows([r[:2] for r in got["s"]], spark_rows(MJ.probability_predictions(spark, data)), key=[0])


def _with_clinics(spark, source, data):
    spark.read.parquet(f"{source}/clinics.parquet").write.parquet(f"{data}/clinics.parquet")
    return data


def test_correction_without_a_number_removes_the_prediction(spark, small_dir, tmp_path):
    data, pets = str(tmp_path / "data"), str(tmp_path / "data" / "pet_measurements.parquet")
    spark.read.parquet(f"{small_dir}/models.parquet").write.parquet(f"{data}/models.parquet")
    # Made-up measurements: the first is corrected to a missing length, the second from one.
    schema = S.PET_SCHEMA

    def row(key, length, day):
        return key, key, 1, "dog", length, 0.5, None, datetime(2024, 1, day), None

    spark.createDataFrame([row(1, 2.0, 1), row(2, None, 1), row(3, 1.0, 1)], schema).write.parquet(pets)
    S.stream_score_measurements(spark, data, folder=str(tmp_path / "s"))
    spark.createDataFrame([row(1, None, 2), row(2, 2.0, 2)], schema).write.mode("append").parquet(pets)
    got = S.stream_score_measurements(spark, data, folder=str(tmp_path / "s"))
    assert sorted(r["measure_id"] for r in got.collect()) == [2, 3]


def test_records_delivered_again_are_encoded_and_ingested_once(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    runs = {"employees": S.stream_one_hot_employees, "point_lines": S.stream_ingest_point_lines}
    for table, job in runs.items():
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.write.parquet(f"{data}/{table}.parquet")
        first = spark_rows(job(spark, data, folder=str(tmp_path / table)))
        rows.limit(50).write.mode("append").parquet(f"{data}/{table}.parquet")
        assert_same_rows(spark_rows(job(spark, data, folder=str(tmp_path / table))), first)


def test_daily_counts_cover_every_labelled_measurement(spark, small_dir, tmp_path):
    got = S.stream_daily_clinic_counts(spark, small_dir, folder=str(tmp_path / "d"))
    total = got.agg(F.sum("rows")).collect()[0][0]
    labelled = P.clinic_label_counts(spark, small_dir).filter(
        (F.col("level") == "label") & F.col("label").isNotNull()).agg(F.sum("rows")).collect()[0][0]
    assert total == labelled
    assert got.select("clinic_id", "day").distinct().count() == got.count()
    newest = got.agg(F.max("day")).first()[0]
    assert all(r["closed"] == ((newest - r["day"]).days > 31) for r in got.collect())


def test_grouped_training_in_chunks_equals_one_pass(spark):
    rng = np.random.default_rng(8)
    pts = rng.normal(size=(90, 2))
    rows = spark.createDataFrame([(float(a), float(b), int(a > 0), int(i % 4)) for i, (a, b) in enumerate(pts)],
                                 "x1 double, x2 double, label int, g int")
    keys, whole = L.fit_grouped(rows, "g", 0.1, 3)
    keys2, chunked = L.fit_grouped(rows, "g", 0.1, 3, max_groups=3)
    assert keys == keys2
    np.testing.assert_allclose(whole.theta, chunked.theta, atol=1e-15)


def test_label_counts_keep_no_features(spark, small_dir, tmp_path):
    S.stream_label_counts(spark, small_dir, folder=str(tmp_path)).collect()
    stored = spark.read.parquet(f"{tmp_path}/delivered")
    assert set(stored.columns) == {"measure_id", "loaded_at", "clinic_id", "species_code", "epoch", "id_range"}
