"""Logistic regression trainers built on :mod:`hyperplane.plans.descent`.

* :func:`fit_logistic` - one model, linear (intercept, w1, w2) or polynomial.
* :func:`fit_grouped` - one model per group (clinic, file) in the same passes.
* :func:`fit_each` - one model for each of any number of groups.
* :func:`search_grid` - cross-validation over powers and penalty weights.
* :func:`fit_resumable` - writes every step before the next and restarts from
  the last written step, giving the same history as an unbroken run.
* :func:`fit_newton_l2` - the L2-regularised model to convergence (Newton's
  method on distributed gradient and Hessian sums).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.batches import packed_chunks
from hyperplane.functions.polynomial import exponents, n_terms, terms_matrix
from hyperplane.plans.descent import (
    DescentResult, StepRecord, descend, features_matrix, gradient_pass, logistic_terms, prepare, spread, summed_stats,
)
from hyperplane.session import read_if_present

MAX_GROUPS_PER_PASS = 100_000
# Rows of a group that one task trains on by itself.
TASK_ROWS = 1_000_000


def fit_logistic(rows: DataFrame, alpha: float = 0.01, iterations: int = 100,
                 power: int | None = None, theta0=None, lam: float = 0.0,
                 penalize_intercept: bool = True, partitions: int | None = None,
                 on_step=None, features: str | None = None) -> DescentResult:
    """Full-batch descent of one model.

    Rows carry x1, x2 and label (linear, or polynomial with ``power``), or a
    ``features`` array of any width and label (linear in all features).
    """
    if features is not None:
        from hyperplane.operators.metrics import validate_labelled

        validate_labelled(rows, features)
        width = len(rows.select(features).first()[0])
        d = width + 1
    else:
        d = 3 if power is None else n_terms(power)
    theta = np.zeros((1, d)) if theta0 is None else np.asarray(theta0, dtype=float).reshape(1, d)
    data = prepared_input(rows, partitions, features=features)
    try:
        return descend(data, theta, alpha, iterations, power=power, lam=lam,
                       penalize_intercept=penalize_intercept, on_step=on_step)
    finally:
        data.unpersist()


def prepared_input(rows: DataFrame, partitions: int | None = None, **columns) -> DataFrame:
    """The persisted input of a training run, computed once and partitioned for many passes."""
    return spread(prepare(rows, **columns), partitions)


def fit_many(rows: DataFrame, n_models: int, membership: str, group: str | None,
             alpha: float, iterations: int, power: int | None = None, lam=0.0,
             penalize_intercept: bool = True, until: str | None = None) -> DescentResult:
    """Several models sharing each pass (any membership of :mod:`hyperplane.plans.descent`)."""
    d = 3 if power is None else n_terms(power)
    data = prepared_input(rows, group=group, until=until)
    try:
        return descend(data, np.zeros((n_models, d)), alpha, iterations, power=power,
                       membership=membership, lam=lam, penalize_intercept=penalize_intercept)
    finally:
        data.unpersist()


@dataclass
class GridSearch:
    """What :func:`search_grid` finds; arrays have one row per pair of power and penalty weight."""

    pairs: list[tuple[int, float]]
    rows: np.ndarray       # held-out rows of each fold
    correct: np.ndarray    # of these, the ones that the model without the fold predicts
    chosen: int
    theta: np.ndarray      # coefficients of the chosen pair, trained on all rows


def search_grid(rows: DataFrame, powers: list[int], lams: list[float], fold: str, n_folds: int,
                alpha: float = 0.6, iterations: int = 48) -> GridSearch:
    """Cross-validate polynomial L2 models over every pair of power and penalty weight.

    The terms of a lower power are the first terms of a higher one, so a single
    term matrix serves all models and every step is one pass for the whole grid.
    Each pair also trains on all rows in these passes, so its final model is
    there when it wins.  Most correct held-out predictions win; of equal pairs,
    the smaller power and then the larger weight.
    """
    pairs = [(p, lam) for p in powers for lam in lams]
    per_pair, d = n_folds + 1, n_terms(max(powers))
    groups = np.tile(np.append(np.arange(n_folds), -1), len(pairs))  # no fold is -1: that model leaves nothing out
    trained = np.repeat([(np.arange(d) < n_terms(p)).astype(float) for p, _ in pairs], per_pair, axis=0)
    lam = np.repeat([lam for _, lam in pairs], per_pair)
    data = prepared_input(rows, group=fold)
    try:
        theta = descend(data, np.zeros((len(groups), d)), alpha, iterations, power=max(powers), membership="exclude",
                        lam=lam, keep_history=False, groups=groups, trained=trained).theta
        _, _, n, correct = gradient_pass(data, theta, max(powers), "only", groups=groups)
    finally:
        data.unpersist()
    n, correct = (v.reshape(len(pairs), per_pair)[:, :n_folds].astype(int) for v in (n, correct))
    chosen = min(range(len(pairs)), key=lambda i: (-correct[i].sum(), pairs[i][0], -pairs[i][1]))
    return GridSearch(pairs, n, correct, chosen, theta[chosen * per_pair + n_folds, :n_terms(pairs[chosen][0])])


def fit_grouped(rows: DataFrame, group_col: str, alpha: float = 0.01, iterations: int = 100,
                power: int | None = None, max_groups: int = MAX_GROUPS_PER_PASS) -> tuple[list, DescentResult]:
    """One model per distinct non-null ``group_col`` value; returns (group values, result).

    The coefficient table travels with each pass, so the number of groups is
    counted first; beyond ``max_groups`` the groups are trained in chunks, each
    chunk its own series of passes over its own rows.  The returned history
    stacks the chunks' models in group order.
    """
    keys = [r[0] for r in rows.select(group_col).filter(F.col(group_col).isNotNull())
            .distinct().orderBy(group_col).collect()]
    if not keys:
        raise ValueError("no groups to train")
    results = []
    for lo in range(0, len(keys), max_groups):
        chunk = keys[lo: lo + max_groups]
        index = rows.sparkSession.createDataFrame(
            [(k, i) for i, k in enumerate(chunk)], f"`{group_col}` {dict(rows.dtypes)[group_col]}, _gi long")
        indexed = rows.join(F.broadcast(index), group_col)
        results.append(fit_many(indexed, len(chunk), "key", "_gi", alpha, iterations, power))
    if len(results) == 1:
        return keys, results[0]
    history = [
        StepRecord(recs[0].step, np.vstack([r.theta for r in recs]), np.concatenate([r.loss for r in recs]),
                   np.concatenate([r.cost for r in recs]), np.concatenate([r.accuracy for r in recs]),
                   np.concatenate([r.n_rows for r in recs]))
        for recs in zip(*[r.history for r in results])
    ]
    return keys, DescentResult(theta=np.vstack([r.theta for r in results]), history=history)


def fit_each(rows: DataFrame, group_col: str, alpha: float = 0.01, iterations: int = 100, power: int | None = 2,
             task_rows: int = TASK_ROWS) -> DataFrame:
    """group, term, coefficient, accuracy, loss, n_rows: one model for each of any number of groups.

    A group of up to ``task_rows`` rows is trained whole inside one task.  Larger
    ones are few for the size of the input; they share distributed passes.
    """
    spark, kind = rows.sparkSession, dict(rows.dtypes)[group_col]
    schema = f"`{group_col}` {kind}, term int, coefficient double, accuracy double, loss double, n_rows long"
    rows = rows.where(F.col(group_col).isNotNull()).select(group_col, "x1", "x2", "label")
    large = rows.groupBy(group_col).count().where(F.col("count") > task_rows).select(group_col).persist()

    def train(key, group):
        t = features_matrix(group["x1"].to_numpy(float), group["x2"].to_numpy(float), power)
        y, theta = group["label"].to_numpy(float), np.zeros(t.shape[1])
        for _ in range(iterations):
            theta -= alpha * (t.T @ (logistic_terms(t @ theta, y)[0] - y)) / len(y)
        h, losses = logistic_terms(t @ theta, y)
        return pd.DataFrame({group_col: key[0], "term": np.arange(len(theta), dtype="int32"),
                             "coefficient": theta, "accuracy": 100.0 * ((h >= 0.5) == (y == 1.0)).mean(),
                             "loss": losses.mean(), "n_rows": len(y)})

    if large.isEmpty():
        return rows.groupBy(group_col).applyInPandas(train, schema)
    small = rows.join(F.broadcast(large), group_col, "left_anti").groupBy(group_col).applyInPandas(train, schema)
    keys, result = fit_grouped(rows.join(F.broadcast(large), group_col, "left_semi"), group_col, alpha, iterations,
                               power, max_groups=1000)
    last = result.history[-1]
    shared = [(k, t, float(c), float(last.accuracy[i]), float(last.loss[i]), int(last.n_rows[i]))
              for i, k in enumerate(keys) for t, c in enumerate(last.theta[i])]
    return small.unionByName(spark.createDataFrame(shared, schema))


def history_frame(spark: SparkSession, history: list[StepRecord], model: int = 0) -> DataFrame:
    """Linear history: step, intercept, w1, w2, loss."""
    rows = [(h.step, float(h.theta[model, 0]), float(h.theta[model, 1]),
             float(h.theta[model, 2]), float(h.loss[model])) for h in history]
    return spark.createDataFrame(rows, "step int, intercept double, w1 double, w2 double, loss double")


def coefficient_frame(spark: SparkSession, theta: np.ndarray, power: int) -> DataFrame:
    """term, power_x1, power_x2, coefficient for one polynomial model."""
    rows = [(k, a, b, float(theta[k])) for k, (a, b) in enumerate(exponents(power))]
    return spark.createDataFrame(rows, "term int, power_x1 int, power_x2 int, coefficient double")


# ---------------------------------------------------------------- resumable runs

_STEP_SCHEMA = "step int, theta array<double>, loss double, cost double, accuracy double"


def _written_steps(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_if_present(spark, folder, _STEP_SCHEMA)


def fit_resumable(rows: DataFrame, folder: str, alpha: float = 0.01, iterations: int = 100,
                  power: int | None = None, lam: float = 0.0, stop_after: int | None = None,
                  flush_every: int = 1) -> DataFrame | None:
    """Descent that persists its progress in ``folder`` and resumes from it.

    Each step's state (coefficients, loss, cost, accuracy) is appended to the
    Parquet folder before the next pass runs, in batches of ``flush_every``
    steps.  A restart reads the last written step s and its coefficients and
    continues from s; steps up to s are not written again.  ``stop_after`` stops the run after that
    step is written (to interrupt a run on purpose).  Returns the written
    history once the run is complete, else None.
    """
    spark = rows.sparkSession
    done = _written_steps(spark, folder)
    resume, theta0 = None, None
    if done is not None:
        last = done.orderBy(F.col("step").desc()).limit(1).collect()
        if last:
            resume = int(last[0]["step"])
            theta0 = np.asarray(last[0]["theta"], dtype=float)
    if resume is not None and resume >= iterations:
        return spark.read.schema(_STEP_SCHEMA).parquet(folder)
    d = 3 if power is None else n_terms(power)
    if theta0 is None:
        theta0 = np.zeros(d)
    start = 0 if resume is None else resume
    pending: list[tuple] = []

    def flush():
        if pending:
            spark.createDataFrame(list(pending), _STEP_SCHEMA).coalesce(1).write.mode(
                "append").parquet(folder)
            pending.clear()

    class Stop(Exception):
        pass

    def record(rec: StepRecord):
        if resume is not None and rec.step <= resume:
            return
        pending.append((rec.step, [float(v) for v in rec.theta[0]], float(rec.loss[0]),
                        float(rec.cost[0]), float(rec.accuracy[0])))
        if len(pending) >= flush_every or rec.step == iterations or rec.step == stop_after:
            flush()
        if stop_after is not None and rec.step >= stop_after and rec.step < iterations:
            raise Stop()

    data = prepared_input(rows)
    try:
        descend(data, theta0[None, :], alpha, iterations, power=power, lam=lam,
                start_step=start, on_step=record, keep_history=False)
    except Stop:
        return None
    finally:
        data.unpersist()
    return spark.read.schema(_STEP_SCHEMA).parquet(folder)


# ---------------------------------------------------------------- converged L2 fit

def _newton_function(theta: np.ndarray, power: int):
    d = len(theta)

    def run(batches):
        g = np.zeros(d)
        hess = np.zeros((d, d))
        loss = 0.0
        n = 0.0
        for x1, x2, y in packed_chunks(batches, [float, float, float]):
            t = terms_matrix(x1, x2, power)
            z = t @ theta
            h = 1.0 / (1.0 + np.exp(-z))
            g += t.T @ (h - y)
            hess += (t * (h * (1.0 - h))[:, None]).T @ t
            loss += float((np.logaddexp(0.0, z) - y * z).sum())
            n += len(y)
        context = TaskContext.get()
        part = context.partitionId() if context is not None else 0
        stats = np.concatenate([g, hess.ravel(), [loss, n]])
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([stats.tolist()], pa.list_(pa.float64()))],
            names=["part", "stats"])

    return run


def fit_newton_l2(rows: DataFrame, power: int = 15, lam: float = 7.0, tol: float = 1e-9,
                  max_iter: int = 100) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise mean logistic loss + lam * (sum of squared non-constant coefficients) / n.

    Each iteration is one distributed pass returning the gradient and Hessian
    sums (terms x terms numbers per partition); the Spark driver solves the
    Newton system and backtracks on the cost.  Returns (theta, cost, gradient).
    """
    d = n_terms(power)
    data = prepared_input(rows)
    partitions = data.rdd.getNumPartitions()
    mask = np.ones(d)
    mask[0] = 0.0

    def evaluate(theta):
        parts = data.mapInArrow(_newton_function(theta, power),
                                "part long, stats array<double>")
        total = summed_stats(parts, partitions, d + d * d + 2)
        n = total[-1]
        g = total[:d] / n + 2.0 * lam * mask * theta / n
        hess = total[d: d + d * d].reshape(d, d) / n + np.diag(2.0 * lam * mask / n)
        cost = total[-2] / n + lam * float((mask * theta ** 2).sum()) / n
        return cost, g, hess

    try:
        theta = np.zeros(d)
        cost, g, hess = evaluate(theta)
        for _ in range(max_iter):
            if np.max(np.abs(g)) <= tol:
                break
            step = np.linalg.lstsq(hess, g, rcond=None)[0]
            scale = 1.0
            while True:
                cand = theta - scale * step
                c_cost, c_g, c_hess = evaluate(cand)
                if c_cost <= cost or scale < 1e-8:
                    break
                scale *= 0.5
            theta, cost, g, hess = cand, c_cost, c_g, c_hess
        return theta, cost, g
    finally:
        data.unpersist()
