"""Choosing models and keeping them current: grid search, thresholds, monthly retraining, daily load checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.numeric import month_number, sign_error, utc_date
from hyperplane.operators.scoring import linear_score
from hyperplane.operators.thresholds import best_threshold
from hyperplane.plans import logistic as L
from hyperplane.plans.descent import gradient_pass, prepare
from hyperplane.plans.training_jobs import MODEL_SCHEMA
from hyperplane.session import table_path, work_path
from hyperplane.sources import models as M
from hyperplane.sources import pets, points
from hyperplane.sources.models import VALID_MODELS_CTES
from hyperplane.sources.pets import PET_ROWS_CTES, SPECIES_FOLD_SQL


def polynomial_grid_search_job(spark: SparkSession, data_dir: str, powers=(2, 15, 20), lams=(0.0, 1.0, 7.0, 20.0),
                               n_folds: int = 5, alpha: float = 0.6, iterations: int = 48,
                               out_dir: str | None = None) -> DataFrame:
    """power, lam, correct, accuracy, chosen over the valid point rows, with fold = line_no mod ``n_folds``.

    All folds of all pairs train in the same passes.  Writes the accuracy of each
    fold (``folds``) and the chosen model, trained on all rows (``model``).
    """
    rows = points.point_rows(spark, table_path(data_dir, "point_lines"))
    found = L.search_grid(rows.withColumn("fold", F.pmod("line_no", F.lit(n_folds))), list(powers), list(lams),
                          "fold", n_folds, alpha, iterations)
    out = out_dir or work_path(spark, "grid_search")
    folds = [(p, float(lam), k, int(found.rows[i, k]), int(found.correct[i, k]),
              100.0 * int(found.correct[i, k]) / int(found.rows[i, k]) if found.rows[i, k] else None)
             for i, (p, lam) in enumerate(found.pairs) for k in range(n_folds)]
    spark.createDataFrame(folds, "power int, lam double, fold int, rows bigint, correct bigint, accuracy double"
                          ).write.mode("overwrite").parquet(f"{out}/folds")
    model = (0, "logistic_l2", found.pairs[found.chosen][0], float(found.theta[0]), found.theta[1:].tolist(),
             dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([model], MODEL_SCHEMA).write.mode("overwrite").parquet(f"{out}/model")
    report = [(p, float(lam), int(found.correct[i].sum()), 100.0 * int(found.correct[i].sum()) / int(found.rows[i].sum()),
               i == found.chosen) for i, (p, lam) in enumerate(found.pairs)]
    return spark.createDataFrame(report, "power int, lam double, correct bigint, accuracy double, chosen boolean")


def tune_decision_threshold(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """model_id, dogs, cats, threshold, errors, errors_at_zero, auc of one stored linear model on the usable pet rows."""
    models = M.read_models(spark, table_path(data_dir, "models"))
    model = M.fetch_model(models, M.first_valid_model_id(models) if model_id is None else model_id)
    scored = pets.pet_rows(spark, table_path(data_dir, "pet_measurements")).select(
        "label", linear_score(model).alias("z")).persist()
    at_zero = scored.agg(F.coalesce(F.sum(sign_error(F.col("z"), F.col("label"))), F.lit(0)).alias("errors_at_zero"))
    return best_threshold(scored).join(F.broadcast(at_zero)).select(
        F.lit(model.model_id).cast("long").alias("model_id"), F.col("positives").alias("dogs"),
        F.col("negatives").alias("cats"), "threshold", "errors", "errors_at_zero", "auc")


def retrain_monthly(versions: DataFrame, alpha: float = 0.01, iterations: int = 100) -> list[tuple]:
    """(month, train_rows, test_rows, correct, coefficients) of a linear model for each month's start.

    A month's model learns from the versions that were the latest ones at its
    start, of measurements made before, and is tested on the current versions of
    the month's own measurements.  A version serves a range of months, so each is
    stored once and all months train in the same passes.  Months without
    training or test rows are left out.
    """
    sound = versions.where(F.col("species_code").isin(0, 1) & pets.features_finite() & pets.without_device_codes())
    measured, loaded, replaced = (month_number(utc_date(F.col(c))) for c in ("measured_at", "loaded_at", "replaced_at"))
    rows = sound.select("x1", "x2", F.col("species_code").alias("label"), measured.alias("measured"),
                        (F.greatest(measured, loaded) + 1).alias("first"), replaced.alias("last")).persist()
    try:
        tested = {r["measured"] for r in rows.where("last IS NULL").select("measured").distinct().collect()}
        spans = rows.select("first", "last").distinct().collect()
        months = sorted(m for m in tested if any(r["first"] <= m and (r["last"] is None or m <= r["last"]) for r in spans))
        if not months:
            return []
        known = F.lit(months)
        training = rows.select("x1", "x2", "label", F.size(F.filter(known, lambda m: m < F.col("first"))).alias("from"),
                               (F.size(F.filter(known, lambda m: F.col("last").isNull() | (m <= F.col("last")))) - 1
                                ).alias("to")).where("`from` <= `to`")
        last = L.fit_many(training, len(months), "range", "from", alpha, iterations, until="to").history[-1]
        place = (F.array_position(known, F.col("measured")) - 1).alias("place")
        test = prepare(rows.where(F.col("last").isNull() & F.col("measured").isin(months)).select("x1", "x2", "label", place),
                       group="place")
        _, _, n, correct = gradient_pass(test, last.theta, membership="key")
        test.unpersist()
    finally:
        rows.unpersist()
    return [(dt.date(m // 12, m % 12 + 1, 1), int(last.n_rows[i]), int(n[i]), int(correct[i]), last.theta[i])
            for i, m in enumerate(months)]


def monthly_retraining_job(spark: SparkSession, data_dir: str, alpha: float = 0.01, iterations: int = 100,
                           out_dir: str | None = None) -> DataFrame:
    """month, train_rows, test_rows, correct, accuracy, intercept, w1, w2: a model trained at each month's start.

    Writes the models, with the month (yyyymm) as model_id and its start as created_at.
    """
    raw = pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements"))
    found = retrain_monthly(pets.versions(raw), alpha, iterations)
    stored = [(m.year * 100 + m.month, "logistic", None, float(theta[0]), theta[1:].tolist(),
               dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc)) for m, *_, theta in found]
    spark.createDataFrame(stored, MODEL_SCHEMA).write.mode("overwrite").parquet(out_dir or work_path(spark, "monthly_models"))
    return spark.createDataFrame(
        [(m, train, test, correct, 100.0 * correct / test, *np.asarray(theta).tolist())
         for m, train, test, correct, theta in found],
        "month date, train_rows bigint, test_rows bigint, correct bigint, accuracy double, "
        "intercept double, w1 double, w2 double")


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """load_day, delivered, new_measurements, corrections, repeats, rejected, unlabelled of each day's deliveries.

    ``delivered`` counts rows; they are new measurements, corrections of known
    ones, or repeats.  Rejected and unlabelled versions are among the first two.
    """
    raw = pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements"))
    coded = raw.select("measure_id", "loaded_at", pets.species_code(F.col("species")).alias("code"),
                       F.col("whisker_length").alias("x1"), F.col("ear_flappiness_index").alias("x2"))
    rejected = ~pets.features_finite() | F.coalesce(F.col("code") == pets.UNKNOWN, F.lit(False))
    # Codes and flags are fixed-width, so copies collapse before the shuffle.
    copies = coded.select("measure_id", "loaded_at", rejected.alias("rejected"), F.col("code").isNull().alias("untyped")
                          ).groupBy("measure_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max("rejected").alias("rejected"), F.max("untyped").alias("untyped"))
    first = copies.groupBy("measure_id").agg(F.min("loaded_at").alias("first_loaded"))
    marked = copies.join(first, "measure_id").withColumn("is_new", F.col("loaded_at") == F.col("first_loaded"))
    return marked.groupBy(utc_date(F.col("loaded_at")).alias("load_day")).agg(
        F.sum("copies").alias("delivered"), F.count_if("is_new").alias("new_measurements"),
        F.count_if(~F.col("is_new")).alias("corrections"), F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if("rejected").alias("rejected"), F.count_if(F.col("untyped") & ~F.col("rejected")).alias("unlabelled"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DECISION_THRESHOLD_SQL = f"""WITH {PET_ROWS_CTES}, {VALID_MODELS_CTES}, s AS (
  SELECT label, intercept + w1 * x1 + w2 * x2 AS z FROM pet_usable, chosen_linear
), c AS (SELECT DISTINCT z AS t FROM s UNION ALL SELECT 'infinity'::DOUBLE
), e AS (SELECT t, count(*) FILTER ((z >= t) <> (label = 1)) AS errors FROM c LEFT JOIN s ON true GROUP BY t)
SELECT (SELECT model_id FROM chosen_linear) AS model_id,
  (SELECT count(*) FROM s WHERE label = 1) AS dogs, (SELECT count(*) FROM s WHERE label = 0) AS cats,
  (SELECT t FROM e ORDER BY errors, t LIMIT 1) AS threshold, (SELECT min(errors) FROM e) AS errors,
  (SELECT count(*) FROM s WHERE (z > 0) <> (label = 1)) AS errors_at_zero,
  (SELECT avg(CASE WHEN d.z > c.z THEN 1.0 WHEN d.z = c.z THEN 0.5 ELSE 0.0 END)
   FROM s d JOIN s c ON d.label = 1 AND c.label = 0) AS auc"""

DAILY_LOAD_AUDIT_SQL = f"""WITH v AS (
  SELECT measure_id, loaded_at, count(*) AS copies, any_value({SPECIES_FOLD_SQL}) AS kind,
         bool_and(coalesce(isfinite(whisker_length) AND isfinite(ear_flappiness_index), false)) AS finite
  FROM pet_measurements GROUP BY measure_id, loaded_at
), m AS (
  SELECT *, row_number() OVER (PARTITION BY measure_id ORDER BY loaded_at) = 1 AS is_new,
         NOT finite OR coalesce(kind NOT IN ('dog', 'cat'), false) AS bad FROM v)
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, CAST(sum(copies) AS BIGINT) AS delivered,
  count(*) FILTER (is_new) AS new_measurements, count(*) FILTER (NOT is_new) AS corrections,
  CAST(sum(copies - 1) AS BIGINT) AS repeats, count(*) FILTER (bad) AS rejected,
  count(*) FILTER (NOT bad AND kind IS NULL) AS unlabelled
FROM m GROUP BY ALL"""
