"""Error counts and losses of many stored models on the rows of one table.

Rather than a cross join, which would materialise every (row, model) pair, the
models' coefficients are broadcast.  Rows that lie close together in the plane
meet in one task, which judges all models by few of them
(:mod:`hyperplane.operators.regions`) and emits one row per (group, model); Spark
then sums those partial results.  Coefficients beyond ``MODEL_BYTES_PER_PASS``
take further passes over the rows, which are then computed once and stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperplane.operators.ranking import number_rows
from hyperplane.operators.regions import logistic_losses, sign_errors

# Coefficients that one pass brings to the Spark driver and broadcasts.
MODEL_BYTES_PER_PASS = 32 << 20
# Strips of the plane that rows are sorted into before they are cut across.
STRIPS = 8
# Limits on what a task holds and passes on: rows judged together, counters kept, results in a batch.
_ROWS_AT_ONCE, _COUNTERS_AT_ONCE, _RESULTS_PER_BATCH = 1 << 21, 1 << 22, 1 << 16

_OUT_SCHEMA = "model_index long, grp long, errors long, n_rows long"


def _blocks(batches) -> Iterator[pa.Table]:
    """The rows of many Arrow batches at a time."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= _ROWS_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def _in_batches(columns: list, names: list[str]) -> Iterator[pa.RecordBatch]:
    """One table in pieces that Spark takes at a time."""
    yield from pa.table(columns, names).to_batches(max_chunksize=_RESULTS_PER_BATCH)


def _counter(shared, grouped: bool):
    def counted(totals: dict[int | None, tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
        for grp, (errors, n) in totals.items():
            m = len(errors)
            yield from _in_batches([np.arange(m), pa.array([grp], pa.int64()).take(pa.array(np.zeros(m, np.int8))),
                                    errors, np.full(m, n)], ["model_index", "grp", "errors", "n_rows"])

    def count(batches):
        intercepts, weights = shared.value
        totals: dict[int | None, tuple[np.ndarray, int]] = {}
        for block in _blocks(batches):
            x1, x2 = (block.column(i).to_numpy().astype(float) for i in (0, 1))
            y = block.column(2).to_numpy().astype(np.int64)
            groups = block.column(3).to_pandas() if grouped else pd.Series(np.zeros(len(y), np.int64))
            for grp, rows in groups.groupby(groups, dropna=False).indices.items():
                key = None if pd.isna(grp) else int(grp)
                errors, n = totals.get(key, (0, 0))
                totals[key] = errors + sign_errors(x1[rows], x2[rows], y[rows], intercepts, weights), n + len(rows)
            if len(totals) * len(intercepts) > _COUNTERS_AT_ONCE:
                yield from counted(totals)
                totals = {}
        yield from counted(totals)

    return count


def _placed(rows: DataFrame, group_col: str | None = None) -> DataFrame:
    """``rows`` with those of one group, and there those that lie close together, in one task."""
    strips = rows.repartitionByRange(STRIPS, "x1").withColumn("strip", F.spark_partition_id())
    if not group_col:
        return strips.repartitionByRange("strip", "x2").drop("strip")
    return strips.repartitionByRange(group_col, "strip", "x2").sortWithinPartitions(group_col).drop("strip")


def _score_in_passes(data: DataFrame, models: DataFrame, model_key: str, width: int,
                     kernel: Callable, schema: str) -> tuple[DataFrame, DataFrame]:
    """The models' keys by model_index, and the kernel's partial results for every model.

    Both are dealt out by model_index, so that sums and joins by it move nothing again.
    """
    numbered = number_rows(models.select(model_key, "intercept", "weights"), [model_key], name="model_index")
    n_models = numbered.count()
    step = max(1, MODEL_BYTES_PER_PASS // (8 * (width + 1)))
    if n_models > step:
        data = data.checkpoint()
    partial = None
    for start in range(0, max(1, n_models), step):
        chunk = numbered.filter(F.col("model_index").between(start, start + step - 1)).orderBy(
            "model_index").select("intercept", "weights").toArrow()
        b = chunk["intercept"].to_numpy().astype(float)
        w = chunk["weights"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(b), width)
        found = data.mapInArrow(kernel(data.sparkSession.sparkContext.broadcast((b, w))), schema).withColumn(
            "model_index", F.col("model_index") + F.lit(start))
        partial = found if partial is None else partial.unionByName(found)
    return numbered.select("model_index", model_key), partial.repartition("model_index")


def error_counts(rows: DataFrame, models: DataFrame, group_col: str | None = None,
                 model_key: str = "model_id") -> DataFrame:
    """Sign-rule errors of each model: ``model_key``, [grp,] errors, n_rows.

    ``rows`` needs x1, x2 and label (0/1); ``models`` needs ``model_key``,
    intercept and ``weights`` with two finite entries.  With ``group_col`` the
    counts are split by that integer column of the rows (for example a fold;
    null is a group of its own) and only groups that occur are reported.
    Without it, every model is reported, with zero counts when there are no rows.
    """
    cols = [F.col("x1").cast("double"), F.col("x2").cast("double"), F.col("label").cast("int")]
    if group_col:
        cols.append(F.col(group_col).cast("long").alias("grp"))
    keys, counted = _score_in_passes(_placed(rows.select(*cols), "grp" if group_col else None), models, model_key, 2,
                                     lambda shared: _counter(shared, bool(group_col)), _OUT_SCHEMA)
    summed = counted.groupBy("model_index", "grp").agg(
        F.sum("errors").alias("errors"), F.sum("n_rows").alias("n_rows"))
    if group_col:
        return keys.join(summed, "model_index").select(model_key, "grp", "errors", "n_rows")
    return keys.join(summed, "model_index", "left").select(
        model_key, F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def _loss_kernel(shared, power: int | None):
    def run(batches):
        intercepts, weights = shared.value
        loss, n = np.zeros(len(intercepts)), 0
        for block in _blocks(batches):
            x1, x2, y = (block.column(i).to_numpy() for i in range(3))
            loss += logistic_losses(x1, x2, y, intercepts, weights, power)
            n += len(y)
        if n:
            yield from _in_batches([np.arange(len(loss)), loss, np.full(len(loss), n)],
                                   ["model_index", "loss_sum", "n_rows"])

    return run


def loss_sums(rows: DataFrame, models: DataFrame, power: int | None = None,
              model_key: str = "model_id") -> DataFrame:
    """Summed logistic loss ln(1 + e^z) - y*z of each model: model_key, loss_sum, n_rows.

    All models must share ``power`` (None for linear models with two weights);
    polynomial weights pair with the non-constant terms in the library order.
    """
    width = 2 if power is None else (power + 1) * (power + 2) // 2 - 1
    data = _placed(rows.select(F.col("x1").cast("double"), F.col("x2").cast("double"), F.col("label").cast("int")))
    keys, partial = _score_in_passes(data, models, model_key, width, lambda shared: _loss_kernel(shared, power),
                                     "model_index long, loss_sum double, n_rows long")
    summed = partial.groupBy("model_index").agg(F.sum("loss_sum").alias("loss_sum"),
                                                F.sum("n_rows").alias("n_rows"))
    return keys.join(summed, "model_index", "left").select(
        model_key, F.coalesce("loss_sum", F.lit(0.0)).alias("loss_sum"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
