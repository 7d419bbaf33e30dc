"""Classifiers that allow for differences between clinics: one-hot clinics, and effects of single clinic days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.numeric import utc_date
from hyperplane.operators.onehot import fit_vocabulary, small_enough
from hyperplane.plans.group_effects import GroupedRows
from hyperplane.plans.hot_features import HotRows
from hyperplane.session import table_path, work_path
from hyperplane.sources import pets

FEATURES = {"x1": "whisker_length", "x2": "ear_flappiness_index"}


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pets.pet_rows(spark, table_path(data_dir, "pet_measurements")).where(pets.without_device_codes())


def clinic_one_hot_logistic_job(spark: SparkSession, data_dir: str, alpha: float = 0.01, iterations: int = 100,
                                out_dir: str | None = None) -> DataFrame:
    """feature, coefficient of one logistic model on both measurements and an indicator per clinic.

    Rows without a clinic have an indicator of their own.  Writes the clinics'
    positions (``vocabulary``) and loss and training accuracy after every step
    (``history``).
    """
    out = out_dir or work_path(spark, "clinic_one_hot")
    rows = _rows(spark, data_dir).withColumn("clinic_id", F.col("clinic_id").cast("string"))
    fit_vocabulary(rows, ["clinic_id"], "id").write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocabulary = spark.read.parquet(f"{out}/vocabulary")
    names = [r["feature"] for r in vocabulary.orderBy("position").select("feature").collect()]
    places = small_enough(vocabulary.select(F.col("category").alias("clinic"), "position"))
    placed = rows.join(places, F.col("clinic_id").eqNullSafe(F.col("clinic")))
    hot = HotRows.of(placed, list(FEATURES), "position", len(names))
    theta, history = np.zeros(hot.width), []
    for step in range(iterations + 1):
        gradient, loss, n, correct = hot.evaluate(theta)
        if not n:
            raise ValueError("no usable measurements to train on")
        history.append((step, loss / n, 100.0 * correct / n))
        if step < iterations:
            theta = theta - alpha * gradient / n
    hot.data.unpersist()
    spark.createDataFrame(history, "step int, loss double, accuracy double").write.mode("overwrite").parquet(f"{out}/history")
    return spark.createDataFrame(list(zip(["intercept", *FEATURES.values(), *names], theta.tolist())),
                                 "feature string, coefficient double")


def clinic_day_effects_job(spark: SparkSession, data_dir: str, lam: float = 7.0, tol: float = 1e-12,
                           out_dir: str | None = None) -> DataFrame:
    """clinic_id, day, measurements, dogs, expected_dogs, effect: clinic days whose labels the measurements do not explain.

    One logistic model has both measurements and an effect for every clinic and
    day; weights and effects are held towards 0 by ``lam``.  ``expected_dogs`` is
    what the measurements alone predict.  Writes the weights (``model``) and the
    effects (``effects``).
    """
    out = out_dir or work_path(spark, "clinic_day_effects")
    rows = _rows(spark, data_dir).where("clinic_id IS NOT NULL").withColumn("day", F.unix_date(utc_date(F.col("measured_at"))))
    grouped = GroupedRows.of(rows, ["clinic_id", "day"], list(FEATURES), lam)
    theta = grouped.fit(tol)
    spark.createDataFrame([tuple(theta.tolist())], "intercept double, w1 double, w2 double").write.mode(
        "overwrite").parquet(f"{out}/model")
    grouped.effects(theta).select(
        "clinic_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "measurements",
        F.col("positives").alias("dogs"), F.col("expected").alias("expected_dogs"), "effect",
    ).write.mode("overwrite").parquet(f"{out}/effects")
    grouped.data.unpersist()
    return spark.read.parquet(f"{out}/effects")
