"""Perceptron trained one update per step.

Each step scans the rows in ``id`` order for the first one with
``y * (intercept + w.x) <= 0`` (y = +1 for label 1, -1 for label 0) and applies
``w += y*x``, ``intercept += y`` once.  On Spark a step is a filter plus a
top-1 by id: every task keeps only its own first mistake, and the Spark driver
merges those few rows.  A step with no mistake leaves the state unchanged, and
since nothing can change after it, no further jobs are launched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMA = "step int, mistake_id bigint, intercept double, w1 double, w2 double"


def fit_perceptron(rows: DataFrame, steps: int = 10) -> list[tuple]:
    """History rows (step, mistake_id, intercept, w1, w2) for steps 0..steps."""
    data = rows.select(
        F.col("id"), F.col("x1").cast("double"), F.col("x2").cast("double"),
        F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("y"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    b, w1, w2 = 0.0, 0.0, 0.0
    history = [(0, None, b, w1, w2)]
    clean = False
    try:
        for step in range(1, steps + 1):
            mistake = None
            if not clean:
                z = F.lit(b) + F.lit(w1) * F.col("x1") + F.lit(w2) * F.col("x2")
                found = (data.filter(F.col("y") * z <= F.lit(0.0))
                         .orderBy("id").limit(1).collect())
                if found:
                    mistake = found[0]
                else:
                    clean = True
            if mistake is not None:
                y = mistake["y"]
                w1 += y * mistake["x1"]
                w2 += y * mistake["x2"]
                b += y
                history.append((step, int(mistake["id"]), b, w1, w2))
            else:
                history.append((step, None, b, w1, w2))
    finally:
        data.unpersist()
    return history


def history_frame(spark: SparkSession, history: list[tuple]) -> DataFrame:
    return spark.createDataFrame(history, HISTORY_SCHEMA)
