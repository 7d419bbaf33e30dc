"""Jobs that score, check and explain stored models.

Single-model jobs take a ``model_id`` (by default the smallest valid one of the
right kind); the model's few numbers become literals of JVM expressions.
Jobs over every stored model score all of them in one scan of the rows
(:mod:`hyperplane.operators.multimodel`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.numeric import logistic_prediction, sigmoid, sign_error, sign_prediction
from hyperplane.operators.boundary import boundary_lines, decision_surface
from hyperplane.operators.features import bounds_values
from hyperplane.operators.contours import contour_segments
from hyperplane.operators.multimodel import error_counts, loss_sums
from hyperplane.operators.ranking import number_rows
from hyperplane.operators.scoring import linear_score, polynomial_scores
from hyperplane.plans.descent import gradient_pass, prepare
from hyperplane.session import checkpoint_root, table_path, work_path
from hyperplane.sources import models as M
from hyperplane.sources import pets, points
from hyperplane.sources.models import VALID_MODELS_CTES as _M
from hyperplane.sources.pets import PET_ROWS_CTES as _P


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.read_models(spark, table_path(data_dir, "models"))


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return pets.pet_rows(spark, table_path(data_dir, "pet_measurements"))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return pets.current_measurements(
        pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements")))


def _linear(spark: SparkSession, data_dir: str, model_id: int | None) -> M.LinearModel:
    models = _models(spark, data_dir)
    if model_id is None:
        model_id = M.first_valid_model_id(models)
    return M.fetch_model(models, model_id)


def _polynomial(spark: SparkSession, data_dir: str, model_id: int | None,
                power: int | None = None) -> M.LinearModel:
    models = _models(spark, data_dir)
    if model_id is None:
        model_id = M.first_valid_model_id(models, polynomial=True, power=power)
    return M.fetch_model(models, model_id, polynomial=True)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.point_rows(spark, table_path(data_dir, "point_lines"))


# ---------------------------------------------------------------- validation

def model_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, family, power, reason (no_weights, bad_width, bad_value, zero_weights or ok)."""
    return M.validate_models(_models(spark, data_dir))


# ---------------------------------------------------------------- one model, every row

def model_scores(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """measure_id, z for every current measurement with finite features."""
    model = _linear(spark, data_dir, model_id)
    rows = pets.scorable_rows(_current(spark, data_dir))
    return rows.select("measure_id", linear_score(model).alias("z"))


def sign_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """measure_id, prediction = 1 when z > 0."""
    model = _linear(spark, data_dir, model_id)
    rows = pets.scorable_rows(_current(spark, data_dir))
    return rows.select("measure_id", sign_prediction(linear_score(model)).alias("prediction"))


def probability_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """measure_id, probability = 1 / (1 + e^-z)."""
    model = _linear(spark, data_dir, model_id)
    rows = pets.scorable_rows(_current(spark, data_dir))
    return rows.select("measure_id", sigmoid(linear_score(model)).alias("probability"))


def logistic_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """measure_id, prediction = 1 when the probability is at least one half."""
    model = _linear(spark, data_dir, model_id)
    rows = pets.scorable_rows(_current(spark, data_dir))
    return rows.select("measure_id", logistic_prediction(linear_score(model)).alias("prediction"))


def batch_score_unlabelled(spark: SparkSession, data_dir: str, model_id: int | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Score unlabelled current rows and write their predicted species, replacing the last run."""
    model = _linear(spark, data_dir, model_id)
    current = _current(spark, data_dir)
    rows = current.filter(F.col("species_code").isNull() & pets.features_finite())
    h = sigmoid(linear_score(model))
    out = rows.select("measure_id", "clinic_id", h.alias("probability")).withColumn(
        "predicted_species", F.when(F.col("probability") >= 0.5, F.lit("dog")).otherwise(F.lit("cat")))
    target = out_dir or f"{checkpoint_root(spark)}/hyperplane/unlabelled_predictions"
    # The model's partition is written by its path, so that a run without rows replaces the last one too.
    partition = f"{target}/model_id={model.model_id}"
    out.write.mode("overwrite").parquet(partition)
    return spark.read.schema(out.schema).parquet(partition)


def misclassified_rows(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """measure_id, clinic_id, label, z for usable rows the sign rule gets wrong."""
    model = _linear(spark, data_dir, model_id)
    rows = _usable(spark, data_dir).withColumn("z", linear_score(model))
    return rows.filter(sign_error(F.col("z"), F.col("label")) == 1).select(
        F.col("id").alias("measure_id"), "clinic_id", F.col("label").cast("int"), "z")


def prediction_accuracy(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """accuracy (percent, unrounded) and n_rows under the logistic rule."""
    model = _linear(spark, data_dir, model_id)
    rows = _usable(spark, data_dir)
    hit = (logistic_prediction(linear_score(model)) == F.col("label")).cast("long")
    return rows.agg(F.sum(hit).alias("correct"), F.count(F.lit(1)).alias("n_rows")).select(
        (F.lit(100.0) * F.col("correct") / F.col("n_rows")).alias("accuracy"), "n_rows")


def confusion_counts(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """label, prediction, rows for all four pairs (0 when none)."""
    model = _linear(spark, data_dir, model_id)
    rows = _usable(spark, data_dir)
    pred = logistic_prediction(linear_score(model))
    agg = rows.agg(*[
        F.count_if((F.col("label") == lab) & (pred == p)).alias(f"c{lab}{p}")
        for lab in (0, 1) for p in (0, 1)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(p).alias("prediction"), F.col(f"c{lab}{p}").alias("rows"))
        for lab in (0, 1) for p in (0, 1)]))
    return agg.select(cells.alias("c")).select(
        "c.label", "c.prediction", F.col("c.rows").cast("long").alias("rows"))


def accuracy_by_clinic(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """clinic_id, clinic_name, n_rows, correct, accuracy per clinic (null clinic its own group)."""
    model = _linear(spark, data_dir, model_id)
    rows = _usable(spark, data_dir)
    hit = (logistic_prediction(linear_score(model)) == F.col("label")).cast("long")
    agg = rows.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(hit).alias("correct"))
    clinics = F.broadcast(spark.read.parquet(table_path(data_dir, "clinics")).select("clinic_id", "clinic_name"))
    return agg.join(clinics, "clinic_id", "left").select(
        "clinic_id", "clinic_name", "n_rows", "correct",
        (F.lit(100.0) * F.col("correct") / F.col("n_rows")).alias("accuracy"))


def log_loss_gradient(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """term (0 intercept, 1 x1, 2 x2), gradient of the mean logistic loss."""
    model = _linear(spark, data_dir, model_id)
    rows = _usable(spark, data_dir)
    r = sigmoid(linear_score(model)) - F.col("label").cast("double")
    agg = rows.agg(F.avg(r).alias("g0"), F.avg(r * F.col("x1")).alias("g1"), F.avg(r * F.col("x2")).alias("g2"))
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("term"), F.col(f"g{k}").alias("gradient"))
                                for k in range(3)]))
    return agg.select(cells.alias("c")).select("c.term", "c.gradient")


def polynomial_model_scores(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """file_name, line_no, z, prediction (h >= 0.5) for every valid point row."""
    model = _polynomial(spark, data_dir, model_id)
    rows = _points(spark, data_dir)
    return rows.select("file_name", "line_no", polynomial_scores(model, F.col("x1"), F.col("x2")).alias("z")).withColumn(
        "prediction", logistic_prediction(F.col("z")))


def l2_cost_gradient(spark: SparkSession, data_dir: str, model_id: int | None = None,
                     lam: float = 7.0) -> DataFrame:
    """term, gradient = (sum((h - y) * term) + 2 lam c) / n, the constant not penalised."""
    model = _polynomial(spark, data_dir, model_id)
    data = prepare(_points(spark, data_dir))
    try:
        theta = model.theta[None, :]
        grad, _, n, _ = gradient_pass(data, theta, model.power)
    finally:
        data.unpersist()
    mask = np.ones(theta.shape[1])
    mask[0] = 0.0
    g = (grad[0] + 2.0 * lam * mask * theta[0]) / n[0]
    return spark.createDataFrame([(k, float(v)) for k, v in enumerate(g)], "term int, gradient double")


def decision_surface_grid(spark: SparkSession, data_dir: str, model_id: int | None = None,
                          resolution: int = 50) -> DataFrame:
    """i, j, x1, x2, z, cross_0, cross_001 on a grid spanning the valid point rows."""
    model = _polynomial(spark, data_dir, model_id)
    bounds = bounds_values(_points(spark, data_dir), ["x1", "x2"])
    return decision_surface(spark, model, bounds, resolution)


# ---------------------------------------------------------------- every stored model

def _linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.valid_linear_models(_models(spark, data_dir))


def model_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, errors, n_rows for every valid linear model on the usable pet rows."""
    rows = _usable(spark, data_dir)
    return error_counts(rows, _linear_models(spark, data_dir).select("model_id", "intercept", "weights"))


def per_clinic_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, clinic_id, errors, n_rows: each valid linear model's sign-rule errors per clinic.

    Shows which clinics a model fails in.  All models are scored in one scan;
    each task keeps a counter per (clinic, model), so a clinic holding a large
    share of the rows is summed by many tasks.  Null clinic_id is its own group.
    """
    rows = _usable(spark, data_dir)
    models = _linear_models(spark, data_dir).select("model_id", "intercept", "weights")
    return error_counts(rows, models, group_col="clinic_id").select(
        "model_id", F.col("grp").alias("clinic_id"), "errors", "n_rows")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, family, errors, rank (1 = fewest errors, ties by model_id)."""
    models = _linear_models(spark, data_dir)
    counts = error_counts(_usable(spark, data_dir), models.select("model_id", "intercept", "weights"))
    board = counts.join(models.select("model_id", "family"), "model_id")
    ranked = number_rows(board, ["errors", "model_id"], name="_pos")
    return ranked.select("model_id", "family", "errors", (F.col("_pos") + 1).alias("rank"))


def model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, loss (mean, finite for any finite score), n_rows for every valid linear model."""
    sums = loss_sums(_usable(spark, data_dir),
                     _linear_models(spark, data_dir).select("model_id", "intercept", "weights"))
    return sums.select("model_id", (F.col("loss_sum") / F.col("n_rows")).alias("loss"), "n_rows")


def model_l2_cost(spark: SparkSession, data_dir: str, lam: float = 7.0) -> DataFrame:
    """model_id, power, loss, penalty, cost for every valid polynomial model on the point rows."""
    models = M.valid_polynomial_models(_models(spark, data_dir)).select(
        "model_id", "power", "intercept", "weights").cache()
    rows = _points(spark, data_dir).cache()
    powers = [r[0] for r in models.select("power").distinct().orderBy("power").collect()]
    parts = []
    for p in powers:
        chosen = models.filter(F.col("power") == p)
        sums = loss_sums(rows, chosen.select("model_id", "intercept", "weights"), power=int(p))
        parts.append(sums.join(chosen.select("model_id", "power", "weights"), "model_id"))
    if not parts:
        return spark.createDataFrame([], "model_id long, power int, loss double, penalty double, cost double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    squares = F.aggregate(F.col("weights"), F.lit(0.0), lambda acc, w: acc + w * w)
    return out.select(
        "model_id", F.col("power").cast("int"),
        (F.col("loss_sum") / F.col("n_rows")).alias("loss"),
        (F.lit(lam) * squares / F.col("n_rows")).alias("penalty"),
    ).withColumn("cost", F.col("loss") + F.col("penalty"))


def polynomial_model_file_accuracy(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """model_id, power, file_name, rows, accuracy, loss of one polynomial model on each point file.

    Spots files whose data set disagrees with a model that was fitted elsewhere.
    """
    model = _polynomial(spark, data_dir, model_id)
    scored = _points(spark, data_dir).select("file_name", "label", polynomial_scores(model, F.col("x1"), F.col("x2")).alias("z"))
    hit = (logistic_prediction(F.col("z")) == F.col("label")).cast("long")
    loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("label") * F.col("z")
    return scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), (100.0 * F.avg(hit)).alias("accuracy"), F.avg(loss).alias("loss")
    ).select(F.lit(model.model_id).cast("long").alias("model_id"), F.lit(model.power).alias("power"),
             "file_name", "rows", "accuracy", "loss")


def polynomial_contour_lines(spark: SparkSession, data_dir: str, levels=(0.0, 0.01), resolution: int = 50) -> DataFrame:
    """model_id, level, i, j, side_a, side_b and both ends of each piece of every stored polynomial model's contours."""
    models = M.valid_polynomial_models(_models(spark, data_dir))
    return contour_segments(models, bounds_values(_points(spark, data_dir), ["x1", "x2"]), levels, resolution)


def model_boundary_lines(spark: SparkSession, data_dir: str, points_per_line: int = 50) -> DataFrame:
    """model_id, point, x1, x2 along every valid linear model's line over the padded pet range."""
    bounds = bounds_values(_usable(spark, data_dir), ["x1", "x2"], pad=1.0)
    models = _linear_models(spark, data_dir).select(
        "model_id", "intercept", F.col("weights")[0].alias("w1"), F.col("weights")[1].alias("w2"))
    return boundary_lines(models, ["model_id"], bounds, points_per_line)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Single-model queries use the smallest valid linear model_id, as the jobs do by default.
_Z = "(m.intercept + m.w1 * u.x1) + m.w2 * u.x2"
_ZC = "(m.intercept + m.w1 * x1) + m.w2 * x2"

MODEL_VERDICTS_SQL = """
SELECT model_id, family, power,
  CASE WHEN weights IS NULL THEN 'no_weights'
       WHEN len(weights) <> CASE WHEN power IS NULL THEN 2 ELSE (power + 1) * (power + 2) // 2 - 1 END THEN 'bad_width'
       WHEN NOT (coalesce(isfinite(intercept), false)
                 AND list_bool_and(list_transform(weights, lambda w: coalesce(isfinite(w), false)))) THEN 'bad_value'
       WHEN list_bool_and(list_transform(weights, lambda w: w = 0.0)) THEN 'zero_weights'
       ELSE 'ok' END AS reason
FROM models"""

MODEL_ERROR_COUNTS_SQL = f"""WITH {_P}, {_M}
SELECT m.model_id,
  CAST(count(*) FILTER (WHERE (u.label = 1 AND {_Z} <= 0) OR (u.label = 0 AND {_Z} > 0)) AS BIGINT) AS errors,
  CAST(count(u.id) AS BIGINT) AS n_rows
FROM linear_models m CROSS JOIN pet_usable u GROUP BY m.model_id"""

MODEL_LEADERBOARD_SQL = f"""WITH {_P}, {_M}, e AS (
  SELECT m.model_id, any_value(m.family) AS family,
    CAST(count(*) FILTER (WHERE (u.label = 1 AND {_Z} <= 0) OR (u.label = 0 AND {_Z} > 0)) AS BIGINT) AS errors
  FROM linear_models m CROSS JOIN pet_usable u GROUP BY m.model_id)
SELECT model_id, family, errors, row_number() OVER (ORDER BY errors, model_id) AS rank FROM e"""

MODEL_LOG_LOSS_SQL = f"""WITH {_P}, {_M}
SELECT m.model_id,
  avg(greatest({_Z}, 0) + ln(1 + exp(-abs({_Z}))) - u.label * ({_Z})) AS loss,
  CAST(count(*) AS BIGINT) AS n_rows
FROM linear_models m CROSS JOIN pet_usable u GROUP BY m.model_id"""

PREDICTION_ACCURACY_SQL = f"""WITH {_P}, {_M}
SELECT 100.0 * count(*) FILTER (WHERE CAST(1.0 / (1.0 + exp(-({_Z}))) >= 0.5 AS INTEGER) = u.label) / count(*) AS accuracy,
       CAST(count(*) AS BIGINT) AS n_rows
FROM chosen_linear m CROSS JOIN pet_usable u"""

ACCURACY_BY_CLINIC_SQL = f"""WITH {_P}, {_M}, s AS (
  SELECT u.clinic_id, CAST(1.0 / (1.0 + exp(-({_Z}))) >= 0.5 AS INTEGER) = u.label AS hit
  FROM chosen_linear m CROSS JOIN pet_usable u)
SELECT s.clinic_id, any_value(c.clinic_name) AS clinic_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS correct,
       100.0 * count(*) FILTER (WHERE hit) / count(*) AS accuracy
FROM s LEFT JOIN clinics c USING (clinic_id) GROUP BY s.clinic_id"""

CONFUSION_COUNTS_SQL = f"""WITH {_P}, {_M}, s AS (
  SELECT u.label, CAST(1.0 / (1.0 + exp(-({_Z}))) >= 0.5 AS INTEGER) AS prediction
  FROM chosen_linear m CROSS JOIN pet_usable u), cells AS (
  SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction))
SELECT c.label, c.prediction, CAST(count(s.label) AS BIGINT) AS rows
FROM cells c LEFT JOIN s USING (label, prediction) GROUP BY c.label, c.prediction"""

MISCLASSIFIED_ROWS_SQL = f"""WITH {_P}, {_M}
SELECT u.id AS measure_id, u.clinic_id, u.label, {_Z} AS z
FROM chosen_linear m CROSS JOIN pet_usable u
WHERE (u.label = 1 AND {_Z} <= 0) OR (u.label = 0 AND {_Z} > 0)"""

LINEAR_SCORES_SQL = f"""WITH {_P}, {_M}
SELECT measure_id, {_ZC} AS z FROM chosen_linear m CROSS JOIN pet_coded WHERE finite"""

SIGN_PREDICTIONS_SQL = f"""WITH {_P}, {_M}
SELECT measure_id, CAST({_ZC} > 0 AS INTEGER) AS prediction FROM chosen_linear m CROSS JOIN pet_coded WHERE finite"""

PROBABILITIES_SQL = f"""WITH {_P}, {_M}
SELECT measure_id, 1.0 / (1.0 + exp(-({_ZC}))) AS probability FROM chosen_linear m CROSS JOIN pet_coded WHERE finite"""

LOGISTIC_PREDICTIONS_SQL = f"""WITH {_P}, {_M}
SELECT measure_id, CAST(1.0 / (1.0 + exp(-({_ZC}))) >= 0.5 AS INTEGER) AS prediction
FROM chosen_linear m CROSS JOIN pet_coded WHERE finite"""

UNLABELLED_PREDICTIONS_SQL = f"""WITH {_P}, {_M}
SELECT measure_id, clinic_id, 1.0 / (1.0 + exp(-({_ZC}))) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-({_ZC}))) >= 0.5 THEN 'dog' ELSE 'cat' END AS predicted_species
FROM chosen_linear m CROSS JOIN pet_coded WHERE finite AND species IS NULL"""

LOG_LOSS_GRADIENT_SQL = f"""WITH {_P}, {_M}, r AS (
  SELECT 1.0 / (1.0 + exp(-({_Z}))) - u.label AS r, u.x1, u.x2 FROM chosen_linear m CROSS JOIN pet_usable u)
SELECT 0 AS term, avg(r) AS gradient FROM r
UNION ALL SELECT 1, avg(r * x1) FROM r
UNION ALL SELECT 2, avg(r * x2) FROM r"""

MODEL_BOUNDARY_LINES_SQL = f"""WITH {_P}, {_M}, b AS (
  SELECT min(x1) - 1 AS lo1, max(x1) + 1 AS hi1, min(x2) - 1 AS lo2, max(x2) + 1 AS hi2 FROM pet_usable),
g AS (
  SELECT m.*, p.point,
    CASE WHEN p.point = 49 THEN hi1 ELSE lo1 + p.point * ((hi1 - lo1) / 49) END AS g1,
    CASE WHEN p.point = 49 THEN hi2 ELSE lo2 + p.point * ((hi2 - lo2) / 49) END AS g2
  FROM linear_models m, b, range(50) p(point) WHERE m.w1 <> 0 OR m.w2 <> 0)
SELECT model_id, CAST(point AS INTEGER) AS point,
  CASE WHEN w2 <> 0 THEN g1 ELSE -intercept / w1 END AS x1,
  CASE WHEN w2 <> 0 THEN -(w1 * g1 + intercept) / w2 ELSE g2 END AS x2
FROM g"""

PER_CLINIC_ERROR_COUNTS_SQL = f"""WITH {_P}, {_M}
SELECT m.model_id, u.clinic_id,
  CAST(count(*) FILTER (WHERE (u.label = 1 AND {_Z} <= 0) OR (u.label = 0 AND {_Z} > 0)) AS BIGINT) AS errors,
  CAST(count(*) AS BIGINT) AS n_rows
FROM linear_models m CROSS JOIN pet_usable u GROUP BY m.model_id, u.clinic_id"""
