"""Training jobs: random search, perceptron, logistic regression (plain, polynomial, L2),
grouped fits, resumable runs, splits, folds and model selection.

Pet-row jobs train on the usable pet rows (x1 = whisker_length,
x2 = ear_flappiness_index, dog = 1); point-row jobs train on the valid
point-file rows.  Each writes the tables its users need (histories, model
rows, splits) below the shared checkpoint folder and returns the report.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.numeric import logistic_prediction, sign_error, sign_prediction
from hyperplane.operators.boundary import boundary_lines, decision_surface
from hyperplane.operators.features import bounds_values
from hyperplane.operators.ranking import assign_folds, holdout_split as mark_holdout
from hyperplane.operators.scoring import theta_score
from hyperplane.plans import logistic as L
from hyperplane.plans.descent import gradient_pass, prepare
from hyperplane.plans.perceptron import fit_perceptron, history_frame as perceptron_frame
from hyperplane.plans.random_search import cross_validate, fit_random_linear
from hyperplane.session import table_path, work_path
from hyperplane.sources import models as M
from hyperplane.sources import pets, points
from hyperplane.sources.pets import PET_ROWS_CTES as _P

MODEL_SCHEMA = ("model_id bigint, family string, power int, intercept double, "
                "weights array<double>, created_at timestamp")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return pets.pet_rows(spark, table_path(data_dir, "pet_measurements"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.point_rows(spark, table_path(data_dir, "point_lines"))


def _write_models(spark: SparkSession, rows: list[tuple], path: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(*r, now) for r in rows], MODEL_SCHEMA).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- random search

def random_search_classifier_job(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 0,
                                 out_dir: str | None = None) -> DataFrame:
    """intercept, w1, w2, errors, n_rows of the best of k random linear models.

    Writes the quarantined measurements and the chosen model row.
    """
    raw = pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements"))
    out = out_dir or work_path(spark, "random_search")
    pets.quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = pets.usable_rows(pets.current_measurements(raw))
    model, errors, n = fit_random_linear(rows, k, seed, search="random_search")
    _write_models(spark, [(0, "random_search", None, model.intercept, list(model.weights))], f"{out}/model")
    return spark.createDataFrame(
        [(model.intercept, model.weights[0], model.weights[1], errors, n)],
        "intercept double, w1 double, w2 double, errors bigint, n_rows bigint")


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """id, label, is_test with exactly ceil(test_size * n) test rows chosen by keyed hash."""
    return mark_holdout(_usable(spark, data_dir), test_size, seed).select("id", "label", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str, n_splits: int = 5, seed: int = 42) -> DataFrame:
    """id, label, fold with equal class shares per fold."""
    return assign_folds(_usable(spark, data_dir), n_splits, seed).select("id", "label", "fold")


BUDGETS = [1, 10, 50, 100, 200, 250]


def cross_validated_budget(spark: SparkSession, data_dir: str, budgets=tuple(BUDGETS),
                           n_splits: int = 5, seed: int = 42) -> DataFrame:
    """k, mean_errors, is_best over stratified folds of all usable rows."""
    folded = assign_folds(_usable(spark, data_dir), n_splits, seed)
    return cross_validate(folded, list(budgets), n_splits, seed)


def holdout_model_selection_job(spark: SparkSession, data_dir: str, budgets=tuple(BUDGETS),
                                n_splits: int = 5, test_size: float = 0.2, seed: int = 42,
                                out_dir: str | None = None, select_on: str = "train") -> DataFrame:
    """split, label, prediction, rows, best_k after selecting the budget by cross-validation.

    ``select_on='train'`` folds only the training rows, so the test rows stay
    unseen until the final count; ``'all'`` folds every row, as a study that
    cross-validates before splitting would.  Writes the split, the folds, the
    cross-validation means and the refitted model.
    """
    if select_on not in ("train", "all"):
        raise ValueError("select_on must be 'train' or 'all'")
    out = out_dir or work_path(spark, "holdout_selection")
    split = mark_holdout(_usable(spark, data_dir), test_size, seed)
    split.write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train = split.filter(~F.col("is_test"))
    folded = assign_folds(train if select_on == "train" else split, n_splits, seed)
    folded.select("id", "label", "fold").write.mode("overwrite").parquet(f"{out}/folds")
    cv = cross_validate(folded, list(budgets), n_splits, seed)
    cv.write.mode("overwrite").parquet(f"{out}/cv")
    best_k = int(spark.read.parquet(f"{out}/cv").filter("is_best").collect()[0]["k"])
    model, _, _ = fit_random_linear(train, best_k, seed, search="refit")
    _write_models(spark, [(0, "random_search", None, model.intercept, list(model.weights))], f"{out}/model")
    scored = split.select(
        F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.col("label").cast("int"), sign_prediction(theta_score(model.theta)).alias("prediction"))
    return scored.groupBy("split", "label", "prediction").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("best_k", F.lit(best_k))


# ---------------------------------------------------------------- perceptron

def perceptron_trace_job(spark: SparkSession, data_dir: str, steps: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """step, mistake_id, intercept, w1, w2 for steps 0..steps; the history is written too."""
    history = perceptron_frame(spark, fit_perceptron(_usable(spark, data_dir), steps))
    out = out_dir or work_path(spark, "perceptron_history")
    history.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def perceptron_history_lines(spark: SparkSession, data_dir: str, steps: int = 10,
                             points_per_line: int = 50) -> DataFrame:
    """step, point, x1, x2 along the perceptron's line after each step 1..steps."""
    rows = _usable(spark, data_dir).cache()
    bounds = bounds_values(rows, ["x1", "x2"], pad=1.0)
    history = perceptron_frame(spark, fit_perceptron(rows, steps)).filter(F.col("step") >= 1)
    return boundary_lines(history, ["step"], bounds, points_per_line)


# ---------------------------------------------------------------- logistic, pet rows

def _linear_history(spark: SparkSession, rows: DataFrame, alpha: float, iterations: int,
                    theta0=None) -> DataFrame:
    result = L.fit_logistic(rows, alpha, iterations, theta0=theta0)
    return L.history_frame(spark, result.history)


def linear_logistic_job(spark: SparkSession, data_dir: str, alpha: float = 0.01,
                        iterations: int = 100, out_dir: str | None = None) -> DataFrame:
    """step, intercept, w1, w2, loss for steps 0..iterations; writes history and final model."""
    history = _linear_history(spark, _usable(spark, data_dir), alpha, iterations)
    out = out_dir or work_path(spark, "linear_logistic")
    history.write.mode("overwrite").parquet(f"{out}/history")
    last = spark.read.parquet(f"{out}/history").orderBy(F.col("step").desc()).limit(1).collect()[0]
    _write_models(spark, [(0, "logistic", None, last["intercept"], [last["w1"], last["w2"]])], f"{out}/model")
    return spark.read.parquet(f"{out}/history")


def warm_start_logistic_training(spark: SparkSession, data_dir: str, model_id: int | None = None,
                                 alpha: float = 0.01, iterations: int = 100) -> DataFrame:
    """History of descent started from a stored linear model (step 0 is that model)."""
    models = M.read_models(spark, table_path(data_dir, "models"))
    if model_id is None:
        model_id = M.first_valid_model_id(models)
    start = M.fetch_model(models, model_id).theta
    return _linear_history(spark, _usable(spark, data_dir), alpha, iterations, theta0=start)


def resume_logistic_training(spark: SparkSession, data_dir: str, stop_after: int = 37,
                             alpha: float = 0.01, iterations: int = 100,
                             folder: str | None = None) -> DataFrame:
    """Run, stop after step ``stop_after``, restart from the written steps, return the history."""
    rows = _usable(spark, data_dir)
    target = folder or work_path(spark, "resumable_logistic")
    first = L.fit_resumable(rows, target, alpha, iterations, stop_after=stop_after)
    done = first if first is not None else L.fit_resumable(rows, target, alpha, iterations)
    return done.select("step", F.col("theta")[0].alias("intercept"), F.col("theta")[1].alias("w1"),
                       F.col("theta")[2].alias("w2"), "loss")


def logistic_history_lines(spark: SparkSession, data_dir: str, alpha: float = 0.01,
                           iterations: int = 100, every: int = 10,
                           points_per_line: int = 50) -> DataFrame:
    """step, point, x1, x2 along the logistic line at every ``every``-th step."""
    rows = _usable(spark, data_dir).cache()
    bounds = bounds_values(rows, ["x1", "x2"], pad=1.0)
    history = _linear_history(spark, rows, alpha, iterations)
    chosen = history.filter((F.col("step") > 0) & (F.col("step") % every == 0))
    return boundary_lines(chosen, ["step"], bounds, points_per_line)


def per_clinic_logistic_models(spark: SparkSession, data_dir: str, alpha: float = 0.01,
                               iterations: int = 100, out_dir: str | None = None) -> DataFrame:
    """clinic_id, intercept, w1, w2, loss, n_rows: one model per clinic, each trained where its rows are."""
    found = L.fit_each(_usable(spark, data_dir), "clinic_id", alpha, iterations, power=None)
    report = work_path(spark, "clinic_training")
    found.groupBy("clinic_id").agg(
        *[F.max(F.when(F.col("term") == i, F.col("coefficient"))).alias(name)
          for i, name in enumerate(["intercept", "w1", "w2"])],
        F.max("loss").alias("loss"), F.max("n_rows").alias("n_rows")).write.parquet(report)
    trained = spark.read.parquet(report)
    trained.select(F.col("clinic_id").alias("model_id"), F.lit("logistic").alias("family"),
                   F.lit(None).cast("int").alias("power"), "intercept", F.array("w1", "w2").alias("weights"),
                   F.current_timestamp().alias("created_at")).write.mode("overwrite").parquet(
        out_dir or work_path(spark, "clinic_models"))
    return trained


def train_test_logistic_accuracy(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                                 seed: int = 42, alpha: float = 0.01, iterations: int = 100) -> DataFrame:
    """split, rows, correct, accuracy of a model trained on the training rows only."""
    split = mark_holdout(_usable(spark, data_dir), test_size, seed).cache()
    theta = L.fit_logistic(split.filter(~F.col("is_test")), alpha, iterations).theta[0]
    hit = (logistic_prediction(theta_score(theta)) == F.col("label")).cast("long")
    agg = split.groupBy(F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("split")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct"))
    return agg.withColumn("accuracy", F.lit(100.0) * F.col("correct") / F.col("rows"))


def kfold_logistic_accuracy(spark: SparkSession, data_dir: str, n_splits: int = 5, seed: int = 42,
                            alpha: float = 0.01, iterations: int = 100) -> DataFrame:
    """fold, train_rows, val_rows, accuracy; the k models train together, one pass per step."""
    folded = assign_folds(_usable(spark, data_dir), n_splits, seed).cache()
    result = L.fit_many(folded, n_splits, "exclude", "fold", alpha, iterations)
    last = result.history[-1]
    pred = None
    for g in range(n_splits):
        p = logistic_prediction(theta_score(last.theta[g]))
        pred = F.when(F.col("fold") == g, p) if pred is None else pred.when(F.col("fold") == g, p)
    agg = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("val_rows"),
                                     F.sum((pred == F.col("label")).cast("long")).alias("correct"))
    train_rows = spark.createDataFrame([(g, int(last.n_rows[g])) for g in range(n_splits)],
                                       "fold int, train_rows bigint")
    return agg.join(train_rows, "fold").select(
        F.col("fold").cast("int"), "train_rows", "val_rows",
        (F.lit(100.0) * F.col("correct") / F.col("val_rows")).alias("accuracy"))


def compare_classifiers(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """method, test_rows, errors for random search, perceptron and logistic regression."""
    split = mark_holdout(_usable(spark, data_dir), test_size, seed).cache()
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    search, _, _ = fit_random_linear(train, 100, seed, search="compare")
    trace = fit_perceptron(train, 10)
    _, _, b, w1, w2 = trace[-1]
    theta_l = L.fit_logistic(train, 0.01, 100).theta[0]
    methods = [("random_search", search.theta), ("perceptron", np.array([b, w1, w2])),
               ("logistic", theta_l)]
    agg = test.agg(F.count(F.lit(1)).alias("test_rows"), *[
        F.sum(sign_error(theta_score(theta), F.col("label"))).alias(name) for name, theta in methods])
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).alias("errors"))
                                for name, _ in methods]))
    return agg.select("test_rows", cells.alias("c")).select(
        "c.method", "test_rows", F.coalesce(F.col("c.errors"), F.lit(0)).cast("long").alias("errors"))


# ---------------------------------------------------------------- logistic, point rows

def _write_surface(spark: SparkSession, rows: DataFrame, theta: np.ndarray, power: int,
                   out: str) -> None:
    """Write the 50 x 50 decision surface of a polynomial model over the rows' feature range."""
    model = M.LinearModel(None, float(theta[0]), tuple(float(v) for v in theta[1:]), power)
    bounds = bounds_values(rows, ["x1", "x2"])
    decision_surface(spark, model, bounds).write.mode("overwrite").parquet(f"{out}/surface")


def polynomial_logistic_job(spark: SparkSession, data_dir: str, power: int = 20, alpha: float = 0.6,
                            iterations: int = 20_000, flush_every: int = 500,
                            folder: str | None = None) -> DataFrame:
    """term, power_x1, power_x2, coefficient after ``iterations`` steps on the point rows.

    Progress (coefficients, loss and training accuracy of every step) is
    written to ``folder``/steps every ``flush_every`` steps; running again with the same folder
    resumes from the last written step and gives the same result.  Invalid
    lines are written to a quarantine table and the decision surface of the
    final model beside it.
    """
    raw = points.read_point_lines(spark, table_path(data_dir, "point_lines"))
    target = folder or work_path(spark, "polynomial_logistic")
    points.quarantined_lines(raw).write.mode("overwrite").parquet(f"{target}/quarantine")
    rows = points.valid_points(raw).cache()
    history = L.fit_resumable(rows, f"{target}/steps", alpha, iterations, power=power,
                              flush_every=flush_every)
    last = history.orderBy(F.col("step").desc()).limit(1).collect()[0]
    theta = np.asarray(last["theta"], dtype=float)
    _write_surface(spark, rows, theta, power, target)
    return L.coefficient_frame(spark, theta, power)


def polynomial_fit_to_loss_job(spark: SparkSession, data_dir: str, power: int = 20, lam: float = 1e-4,
                               out_dir: str | None = None) -> DataFrame:
    """term, power_x1, power_x2, coefficient, loss of a polynomial model fitted to convergence.

    Newton's method needs tens of passes where gradient descent is still far
    from the minimum after 20,000.  A very small penalty keeps coefficients
    finite where the classes can be separated; ``loss`` is without it.  The
    quarantine, the training accuracy and the decision surface are written too.
    """
    raw = points.read_point_lines(spark, table_path(data_dir, "point_lines"))
    out = out_dir or work_path(spark, "polynomial_fit")
    points.quarantined_lines(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = points.valid_points(raw).cache()
    theta, _, _ = L.fit_newton_l2(rows, power, lam, max_iter=30)
    data = prepare(rows)
    _, loss, n, correct = gradient_pass(data, theta[None, :], power)
    data.unpersist()
    spark.createDataFrame([(float(100.0 * correct[0] / n[0]),)], "accuracy double").write.mode("overwrite").parquet(f"{out}/accuracy")
    _write_surface(spark, rows, theta, power, out)
    rows.unpersist()
    return L.coefficient_frame(spark, theta, power).withColumn("loss", F.lit(float(loss[0] / n[0])))


def _l2_history(rows: DataFrame, power: int, alpha: float, iterations: int, lams):
    lams = list(lams)
    return L.fit_many(rows, len(lams), "all", None, alpha, iterations, power=power, lam=np.array(lams))


def l2_logistic_job(spark: SparkSession, data_dir: str, power: int = 15, alpha: float = 0.6,
                    iterations: int = 48, lam: float = 7.0, out_dir: str | None = None) -> DataFrame:
    """step, term, coefficient, cost for steps 0..iterations (intercept penalised in updates)."""
    raw = points.read_point_lines(spark, table_path(data_dir, "point_lines"))
    out = out_dir or work_path(spark, "l2_logistic")
    points.quarantined_lines(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = points.valid_points(raw).cache()
    result = _l2_history(rows, power, alpha, iterations, [lam])
    final = result.history[-1]
    spark.createDataFrame([(float(final.accuracy[0]),)], "accuracy double").write.mode(
        "overwrite").parquet(f"{out}/accuracy")
    _write_surface(spark, rows, final.theta[0], power, out)
    data = [(rec.step, k, float(rec.theta[0, k]), float(rec.cost[0]))
            for rec in result.history for k in range(rec.theta.shape[1])]
    return spark.createDataFrame(data, "step int, term int, coefficient double, cost double")


def l2_lambda_sweep(spark: SparkSession, data_dir: str, lams=(0.0, 1.0, 7.0, 20.0), power: int = 15,
                    alpha: float = 0.6, iterations: int = 48) -> DataFrame:
    """lam, accuracy, cost at the final coefficients; all penalties train in the same passes."""
    result = _l2_history(_points(spark, data_dir), power, alpha, iterations, lams)
    final = result.history[-1]
    return spark.createDataFrame(
        [(float(lam), float(final.accuracy[i]), float(final.cost[i])) for i, lam in enumerate(lams)],
        "lam double, accuracy double, cost double")


def accuracy_by_iteration(spark: SparkSession, data_dir: str, power: int = 15, alpha: float = 0.6,
                          iterations: int = 48, lam: float = 7.0) -> DataFrame:
    """step, training accuracy of the L2 model after each of its steps."""
    result = _l2_history(_points(spark, data_dir), power, alpha, iterations, [lam])
    return spark.createDataFrame([(r.step, float(r.accuracy[0])) for r in result.history],
                                 "step int, accuracy double")


def converged_l2_logistic(spark: SparkSession, data_dir: str, power: int = 15, lam: float = 7.0) -> DataFrame:
    """term, coefficient minimising the L2-regularised cost (Newton's method)."""
    theta, _, _ = L.fit_newton_l2(_points(spark, data_dir), power, lam)
    return spark.createDataFrame([(k, float(v)) for k, v in enumerate(theta)], "term int, coefficient double")


def per_file_polynomial_models(spark: SparkSession, data_dir: str, power: int = 2, alpha: float = 0.01,
                               iterations: int = 100) -> DataFrame:
    """file_name, term, coefficient, accuracy: one power-2 model per point file."""
    return L.fit_each(_points(spark, data_dir), "file_name", alpha, iterations, power).select(
        "file_name", "term", "coefficient", "accuracy")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Keyed uniform draws: first 13 hex digits of md5('seed:stream:id'), plus 0.5, over 2^52.
def _uniform_sql(seed: int, stream: str, key: str) -> str:
    return (f"((('0x' || substr(md5('{seed}:{stream}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT + 0.5)"
            f" / 4503599627370496.0)")


HOLDOUT_SPLIT_SQL = f"""WITH {_P}, r AS (
  SELECT id, label, row_number() OVER (ORDER BY {_uniform_sql(42, "holdout", "id")}, id) - 1 AS rank
  FROM pet_usable)
SELECT id, label, rank < ceil(0.2 * (SELECT count(*) FROM pet_usable)) AS is_test FROM r"""

STRATIFIED_FOLDS_SQL = f"""WITH {_P}, r AS (
  SELECT id, label,
    row_number() OVER (PARTITION BY label ORDER BY {_uniform_sql(42, "folds", "id")}, id) - 1 AS rank
  FROM pet_usable)
SELECT id, label, CAST(rank % 5 AS INTEGER) AS fold FROM r"""
