"""Logistic models with an effect for every group of rows, however many groups there are.

Given the weights of the features, groups do not depend on each other: the best
effect of each follows from its own rows, which all lie in one task.  A pass
takes the weights alone, and returns cost, gradient and curvature where all
effects are at their best.  Newton's method then needs few passes, and neither a
pass nor the Spark driver ever holds the effects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperplane.functions.batches import pack_rows, packed_chunks
from hyperplane.plans.descent import logistic_terms, summed_stats

_FOUND = "measurements long, positives long, expected double, effect double"


def best_effects(scores: np.ndarray, y: np.ndarray, starts: np.ndarray, lam: float) -> np.ndarray:
    """For each group, which begins at its entry of ``starts``, the effect with the least loss + lam * effect^2."""
    sizes = np.diff(np.append(starts, len(y)))
    effects, high = np.zeros(len(starts)), sizes / (2 * lam)
    low = -high
    for _ in range(100):
        h, _ = logistic_terms(scores + np.repeat(effects, sizes), y)
        slope = np.add.reduceat(h - y, starts) + 2 * lam * effects
        if np.all(np.abs(slope) <= 1e-12 * (1 + sizes)):
            break
        low, high = np.where(slope < 0, effects, low), np.where(slope > 0, effects, high)
        nearer = effects - slope / (np.add.reduceat(h * (1 - h), starts) + 2 * lam)
        effects = np.where((low <= nearer) & (nearer <= high), nearer, (low + high) / 2)
    return effects


def _judged_groups(batches, n_keys: int, theta: np.ndarray, lam: float) -> Iterator[tuple]:
    """Keys, terms, scores, labels and starts of many whole groups at a time, with their best effects."""
    def judged(columns: list[np.ndarray], starts: np.ndarray) -> tuple:
        y, *x = columns[n_keys:]
        t = np.column_stack([np.ones(len(y)), *x])
        scores = t @ theta
        return columns[:n_keys], t, scores, y, starts, best_effects(scores, y, starts, lam)

    rest = None
    for columns in packed_chunks(batches, [int] * n_keys + [float] * len(theta)):
        if rest:
            columns = [np.concatenate(both) for both in zip(rest, columns)]
        starts = np.append(0, 1 + np.flatnonzero(np.any([k[1:] != k[:-1] for k in columns[:n_keys]], axis=0)))
        last = starts[-1]  # the next rows may belong to this group too
        if last:
            yield judged([c[:last] for c in columns], starts[:-1])
        rest = [c[last:] for c in columns]
    if rest:
        yield judged(rest, np.zeros(1, int))


@dataclass
class GroupedRows:
    """Persisted training rows, those of a group side by side in one task."""

    data: DataFrame
    keys: list[str]
    width: int
    lam: float

    @classmethod
    def of(cls, rows: DataFrame, keys: list[str], features: list[str], lam: float, label: str = "label") -> GroupedRows:
        """``keys`` are integer columns without nulls; a group has to fit in a task's memory."""
        narrow = rows.select(*[F.col(k).cast("long") for k in keys], F.col(label).cast("double"),
                             *[F.col(c).cast("double") for c in features])
        placed = narrow.repartition(*keys).sortWithinPartitions(*keys)
        return cls(pack_rows(placed).persist(StorageLevel.MEMORY_AND_DISK), keys, 1 + len(features), lam)

    def evaluate(self, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Summed loss with the effects' penalty, its gradient and its curvature in the weights."""
        d, lam, n_keys = self.width, self.lam, len(self.keys)

        def run(batches):
            cost, gradient, curvature = 0.0, np.zeros(d), np.zeros((d, d))
            for _, t, scores, y, starts, effects in _judged_groups(batches, n_keys, theta, lam):
                h, losses = logistic_terms(scores + np.repeat(effects, np.diff(np.append(starts, len(y)))), y)
                bent = t * (h * (1 - h))[:, None]
                shared = np.add.reduceat(bent, starts, axis=0)
                cost += losses.sum() + lam * effects @ effects
                gradient += t.T @ (h - y)
                # Effects give way when the weights change, which takes their share of the curvature away.
                curvature += t.T @ bent - (shared / (shared[:, :1] + 2 * lam)).T @ shared
            stats = np.concatenate([[cost], gradient, curvature.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              pa.array([stats], pa.list_(pa.float64()))], names=["part", "stats"])

        parts = self.data.mapInArrow(run, "part long, stats array<double>")
        total = np.zeros(1 + d + d * d) + summed_stats(parts, self.data.rdd.getNumPartitions(), 1 + d + d * d)
        return float(total[0]), total[1:1 + d], total[1 + d:].reshape(d, d)

    def fit(self, tol: float = 1e-12, max_steps: int = 100) -> np.ndarray:
        """Intercept and weights at the minimum of summed loss + lam * (squares of weights and effects).

        Stops where a step promises to lower the summed cost by no more than ``tol``.
        """
        free = np.arange(self.width) > 0

        def penalised(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            cost, gradient, curvature = self.evaluate(theta)
            return (cost + self.lam * (free * theta) @ theta, gradient + 2 * self.lam * free * theta,
                    curvature + np.diag(2.0 * self.lam * free))

        theta = np.zeros(self.width)
        cost, gradient, curvature = penalised(theta)
        for _ in range(max_steps):
            step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
            if gradient @ step <= tol:
                break
            while True:
                found = penalised(theta - step)
                if found[0] <= cost * (1 + 1e-13) or np.abs(step).max() < 1e-12:
                    break
                step = step / 2
            theta, (cost, gradient, curvature) = theta - step, found
        return theta

    def effects(self, theta: np.ndarray) -> DataFrame:
        """Keys, measurements, positives, expected (positives by the features alone) and effect of every group."""
        lam, n_keys = self.lam, len(self.keys)
        names = self.keys + [column.split()[0] for column in _FOUND.split(", ")]

        def run(batches):
            for keys, _, scores, y, starts, effects in _judged_groups(batches, n_keys, theta, lam):
                sizes = np.diff(np.append(starts, len(y)))
                yield pa.record_batch([*(k[starts] for k in keys), sizes, np.add.reduceat(y, starts).astype(np.int64),
                                       np.add.reduceat(logistic_terms(scores, y)[0], starts), effects], names)

        return self.data.mapInArrow(run, ", ".join([*(f"`{k}` long" for k in self.keys), _FOUND]))
