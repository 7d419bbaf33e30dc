"""Full-batch gradient descent for logistic models, one distributed pass per step.

Every step needs the exact gradient over all rows, so each step is one Spark
job over the same persisted input, which is packed once: tasks read it as NumPy
arrays, score them against the current coefficients of every model being
trained, and return per-model partial sums (gradient, loss, row count, correct
predictions).  Only those few numbers per partition travel to the Spark driver,
which adds them up and applies the update; the numbers of many partitions are
added up on executors first.  The same pass trains many models at
once - one per clinic, per file, per fold or per penalty weight - so a grouped
job costs one scan per step regardless of the number of groups.

A step t of the history holds the coefficients after t updates and the loss,
cost and accuracy at those coefficients; a run of T steps takes T + 1 passes.

Membership of a row in a model's training set:

* ``all``     - every row trains every model;
* ``key``     - the row's integer ``_g`` names the one model it trains;
* ``exclude`` - the row trains every model except those whose group is ``_g``
  (k-fold training sets);
* ``only``    - the row counts for the models whose group is ``_g`` (their
  held-out rows);
* ``range``   - the row trains the models from ``_g`` to ``_until``.

``groups`` names the group of each model for ``exclude`` and ``only``; without it,
the model's own number is its group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperplane.functions.batches import ROWS_PER_CHUNK, pack_rows, packed_chunks
from hyperplane.functions.polynomial import n_terms, terms_matrix

_STATS_SCHEMA = "part long, stats array<double>"
# Rows of sums that the Spark driver takes, and that one task adds up before.
ROWS_TO_DRIVER, ROWS_PER_SUM = 256, 64
# Numbers in these rows, all together, where a row is a small part of them.
NUMBERS_TO_DRIVER = 1 << 19
# Rows that a task reads in each pass: enough to outweigh its fixed cost, and at most as many as it has seconds for.
MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK = 3000, 2_000_000
# Numbers in the term matrix that a task builds at once.
VALUES_AT_ONCE = 1 << 21


@dataclass
class StepRecord:
    step: int
    theta: np.ndarray          # (G, d)
    loss: np.ndarray           # (G,) mean logistic loss
    cost: np.ndarray           # (G,) loss plus L2 penalty
    accuracy: np.ndarray       # (G,) percent of rows with (h >= 0.5) == label
    n_rows: np.ndarray         # (G,)


@dataclass
class DescentResult:
    theta: np.ndarray
    history: list[StepRecord] = field(default_factory=list)


def features_matrix(x1: np.ndarray, x2: np.ndarray, power: int | None) -> np.ndarray:
    if power is None:
        return np.stack([np.ones_like(x1), x1, x2], axis=1)
    return terms_matrix(x1, x2, power)


def _members(keys: list[np.ndarray], groups: np.ndarray, membership: str) -> np.ndarray:
    """Whether a row (across) counts for a model (down)."""
    if membership == "range":
        models = np.arange(len(groups))[:, None]
        return (keys[0] <= models) & (models <= keys[1])
    same = keys[0] == groups[:, None]
    return same if membership == "only" else ~same


def logistic_terms(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability 1 / (1 + e^-z) and loss ln(1 + e^z) - y*z of each score, from a single exponential."""
    with np.errstate(over="ignore", divide="ignore"):
        e = np.exp(-z)
        # ln(1 + e^z) = max(z, 0) + ln(1 + e^-|z|)
        return 1.0 / (1.0 + e), np.maximum(z, 0.0) - y * z + np.log1p(np.minimum(e, 1.0 / e))


def _pass_function(theta: np.ndarray, power: int | None, membership: str, wide: bool = False, n_keys: int = 0,
                   groups: np.ndarray | None = None):
    n_models, d = theta.shape
    groups = np.arange(n_models) if groups is None else groups
    kinds = [float] * (2 if wide else 3) + [int] * n_keys

    def run(batches):
        grad = np.zeros((n_models, d))
        loss = np.zeros(n_models)
        count = np.zeros(n_models)
        correct = np.zeros(n_models)
        context = TaskContext.get()
        part = context.partitionId() if context is not None else 0
        for columns in packed_chunks(batches, kinds, max(1, min(ROWS_PER_CHUNK, VALUES_AT_ONCE // d))):
            *x, y = columns[:len(kinds) - n_keys]
            keys = columns[len(x) + 1:]
            t = np.column_stack([np.ones(len(y)), *x]) if wide else features_matrix(*x, power)
            if membership == "key":
                g = keys[0]
                z = np.einsum("ij,ij->i", t, theta[g])
                h, losses = logistic_terms(z, y)
                r = h - y
                for k in range(d):
                    grad[:, k] += np.bincount(g, weights=r * t[:, k], minlength=n_models)
                loss += np.bincount(g, weights=losses, minlength=n_models)
                count += np.bincount(g, minlength=n_models)
                correct += np.bincount(g, weights=((h >= 0.5) == (y == 1.0)).astype(float),
                                       minlength=n_models)
            else:
                # One model after the other in memory: sums along rows are the faster ones.
                z = theta @ t.T
                h, losses = logistic_terms(z, y)
                r, right = h - y, (h >= 0.5) == (y == 1.0)
                if membership == "all":
                    loss += losses.sum(axis=1)
                    count += len(y)
                    correct += np.count_nonzero(right, axis=1)
                else:
                    mask = _members(keys, groups, membership)
                    r = np.where(mask, r, 0.0)
                    loss += np.where(mask, losses, 0.0).sum(axis=1)
                    count += np.count_nonzero(mask, axis=1)
                    correct += np.count_nonzero(right & mask, axis=1)
                grad += r @ t
        stats = np.concatenate([grad.ravel(), loss, count, correct])
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([stats.tolist()], pa.list_(pa.float64()))],
            names=["part", "stats"],
        )

    return run


def _add_up(batches):
    """One row with the sum of a task's rows, added in the order in which they come."""
    total = None
    for batch in batches:
        for stats in batch.column(1):
            numbers = stats.values.to_numpy()
            total = numbers.copy() if total is None else np.add(total, numbers, out=total)
    if total is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([total], pa.list_(pa.float64()))],
            names=["part", "stats"])


def summed_stats(parts: DataFrame, partitions: int, numbers: int) -> np.ndarray:
    """The sum of ``stats``, so many numbers, over ``parts``, which has one row for each of so many partitions."""
    while partitions > max(1, min(ROWS_TO_DRIVER, NUMBERS_TO_DRIVER // numbers)):
        partitions = -(-partitions // ROWS_PER_SUM)
        parts = parts.repartition(partitions, "part").sortWithinPartitions("part").mapInArrow(_add_up, _STATS_SCHEMA)
    return np.sum([row["stats"] for row in sorted(parts.collect(), key=lambda r: r["part"])], axis=0)


def prepare(rows: DataFrame, group: str | None = None, features: str | None = None,
            until: str | None = None) -> DataFrame:
    """Persist the narrow training input once for all passes.

    Columns: x1, x2 (or the ``features`` array), label and, when models are
    trained per group, the integer group ``_g``; ``until`` is the last model of a
    row that trains a range of them.  Many rows are packed into one
    (:func:`hyperplane.functions.batches.pack_rows`), which ``n_rows`` counts.
    """
    cols = ([F.col(features).cast("array<double>").alias("features")] if features else
            [F.col("x1").cast("double"), F.col("x2").cast("double")])
    groups = [F.col(c).cast("long").alias(name) for c, name in ((group, "_g"), (until, "_until")) if c]
    data = rows.select(*cols, F.col("label").cast("double"), *groups)
    return pack_rows(data).persist(StorageLevel.MEMORY_AND_DISK)


def spread(data: DataFrame, partitions: int | None = None) -> DataFrame:
    """Persisted packed rows, dealt out evenly over as few tasks as keep all cores busy.

    A task's fixed cost is that of hundreds of thousands of rows, and a run pays
    it in every pass.  There is one task per core, or a multiple of that where
    tasks would get more than ``MAX_ROWS_PER_TASK`` rows.
    """
    n, current = data.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0], data.rdd.getNumPartitions()
    if partitions is None:
        cores = data.sparkSession.sparkContext.defaultParallelism
        partitions = min(cores * max(1, -(-n // (cores * MAX_ROWS_PER_TASK))), max(1, -(-n // MIN_ROWS_PER_TASK)))
    if partitions == current:
        return data
    dealt = data.repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    data.unpersist()
    return dealt


def gradient_pass(data: DataFrame, theta: np.ndarray, power: int | None = None,
                  membership: str = "all", partitions: int | None = None, groups: np.ndarray | None = None):
    """One distributed pass: summed gradient (G, d), loss sum, count and correct per model.

    ``partitions`` is the number that ``data`` has, for callers with many passes.
    """
    n_models, d = theta.shape
    n_keys = len({"_g", "_until"} & set(data.columns))
    parts = data.mapInArrow(_pass_function(theta, power, membership, "features" in data.columns, n_keys, groups),
                            _STATS_SCHEMA)
    total = summed_stats(parts, partitions or data.rdd.getNumPartitions(), n_models * (d + 3))
    grad = total[: n_models * d].reshape(n_models, d)
    rest = total[n_models * d:]
    return grad, rest[:n_models], rest[n_models: 2 * n_models], rest[2 * n_models:]


def descend(data: DataFrame, theta0: np.ndarray, alpha: float, iterations: int,
            power: int | None = None, membership: str = "all", lam=0.0,
            penalize_intercept: bool = True, start_step: int = 0,
            on_step=None, keep_history: bool = True, groups: np.ndarray | None = None,
            trained: np.ndarray | None = None) -> DescentResult:
    """Run ``iterations`` full-batch steps from ``theta0`` (G, d) on prepared data.

    Update: theta <- theta - alpha * (sum((h - y) * t) + 2 * lam * mask * theta) / n,
    where mask leaves the intercept out unless ``penalize_intercept``.  The
    reported cost always leaves the intercept out of the penalty.
    ``on_step(record)`` is called after each step's state is known, before the
    next pass, so callers can persist progress.  ``trained`` is 1 for the
    coefficients of each model that change and 0 for those that stay.
    """
    theta = np.array(theta0, dtype=float, copy=True)
    if theta.ndim == 1:
        theta = theta[None, :]
    n_models, d = theta.shape
    if "features" in data.columns:
        expected = d
    else:
        expected = 3 if power is None else n_terms(power)
    if d != expected:
        raise ValueError(f"expected {expected} coefficients, got {d}")
    lam = np.broadcast_to(np.asarray(lam, dtype=float), (n_models,)).copy()
    update_mask = np.ones(d)
    if not penalize_intercept:
        update_mask[0] = 0.0
    cost_mask = np.ones(d)
    cost_mask[0] = 0.0
    result = DescentResult(theta=theta)
    partitions = data.rdd.getNumPartitions()
    for step in range(start_step, iterations + 1):
        grad, loss_sum, n, correct = gradient_pass(data, theta, power, membership, partitions, groups)
        if np.any(n == 0):
            raise ValueError("a model has no training rows")
        loss = loss_sum / n
        cost = loss + lam * (theta ** 2 * cost_mask).sum(axis=1) / n
        record = StepRecord(step, theta.copy(), loss, cost, 100.0 * correct / n, n)
        if keep_history:
            result.history.append(record)
        if on_step is not None:
            on_step(record)
        if step == iterations:
            break
        penalty = 2.0 * lam[:, None] * theta * update_mask[None, :]
        change = alpha * (grad + penalty) / n[:, None]
        theta = theta - (change if trained is None else change * trained)
    result.theta = theta
    return result
