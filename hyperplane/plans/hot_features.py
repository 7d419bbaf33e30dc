"""Logistic models with one-hot features, trained without their zeros.

A row holds its measured features and the position of the one indicator that is
1.  A pass adds that coefficient to the row's score, and the row's residual to
that entry of the gradient, so its cost does not depend on the number of
indicators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperplane.functions.batches import pack_rows, packed_chunks
from hyperplane.plans.descent import logistic_terms, spread, summed_stats


@dataclass
class HotRows:
    """Persisted training rows; a model has an intercept, a weight per measured feature and one per indicator."""

    data: DataFrame
    dense: int
    width: int
    partitions: int

    @classmethod
    def of(cls, rows: DataFrame, dense: list[str], position: str, indicators: int, label: str = "label") -> HotRows:
        """``position`` numbers each row's indicator from 0 to ``indicators`` - 1."""
        data = spread(pack_rows(rows.select(F.col(label).cast("double"), F.col(position).cast("long"), *[
            F.col(c).cast("double") for c in dense])).persist(StorageLevel.MEMORY_AND_DISK))
        return cls(data, len(dense), 1 + len(dense) + indicators, data.rdd.getNumPartitions())

    def evaluate(self, theta: np.ndarray) -> tuple[np.ndarray, float, float, float]:
        """Summed gradient, summed loss, rows, and rows with (h >= 0.5) equal to the label."""
        first, width, kinds = self.dense + 1, self.width, [float, int] + [float] * self.dense

        def run(batches):
            gradient, rest = np.zeros(width), np.zeros(3)
            for y, position, *dense in packed_chunks(batches, kinds):
                t = np.column_stack([np.ones(len(y)), *dense])
                z = t @ theta[:first] + theta[first + position]
                h, losses = logistic_terms(z, y)
                gradient[:first] += t.T @ (h - y)
                gradient[first:] += np.bincount(position, h - y, width - first)
                rest += losses.sum(), len(y), ((h >= 0.5) == (y == 1.0)).sum()
            stats = np.concatenate([gradient, rest])
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              pa.array([stats], pa.list_(pa.float64()))], names=["part", "stats"])

        total = summed_stats(self.data.mapInArrow(run, "part long, stats array<double>"), self.partitions, width + 3)
        return total[:width], *map(float, total[width:])
