"""Random-search linear classifiers and budget selection by cross-validation.

A search with budget k draws k candidate models whose intercept and weights
are standard normal, keyed by (seed, search name, trial) so they are the same
on any cluster, and keeps the candidate with the fewest sign-rule errors; the
earliest trial wins ties.  All candidates of a search - or of every
(budget, fold) of a cross-validation - are scored in a single scan of the rows
(:mod:`hyperplane.operators.multimodel`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperplane.functions.randomness import normal
from hyperplane.operators.multimodel import error_counts
from hyperplane.session import work_path
from hyperplane.sources.models import LinearModel


def candidate_models(spark: SparkSession, k: int, seed: int, search: str) -> DataFrame:
    """model_id (= trial 0..k-1), intercept, weights for one search."""
    trial = F.col("id")
    return spark.range(k).select(
        trial.alias("model_id"),
        normal(seed, f"{search}:intercept", trial).alias("intercept"),
        F.array(normal(seed, f"{search}:w1", trial), normal(seed, f"{search}:w2", trial)).alias("weights"),
    )


def fit_random_linear(rows: DataFrame, k: int = 100, seed: int = 0,
                      search: str = "search") -> tuple[LinearModel, int, int]:
    """Best of k random candidates on ``rows``: (model, errors, n_rows)."""
    spark = rows.sparkSession
    candidates = candidate_models(spark, k, seed, search)
    counts = error_counts(rows, candidates)
    best = (counts.join(candidates, "model_id")
            .orderBy("errors", "model_id").limit(1).collect())
    if not best:
        raise ValueError("no candidates")
    r = best[0]
    model = LinearModel(int(r["model_id"]), float(r["intercept"]),
                        tuple(float(v) for v in r["weights"]))
    return model, int(r["errors"]), int(r["n_rows"])


def cv_candidates(spark: SparkSession, budgets: list[int], n_splits: int, seed: int,
                  search: str = "cv") -> DataFrame:
    """Candidates for every (budget, fold): key, budget_index, k, fold, trial, intercept, weights."""
    plan = spark.createDataFrame(
        [(i, k, f) for i, k in enumerate(budgets) for f in range(n_splits)],
        "budget_index int, k int, fold int",
    )
    width = max(budgets)
    cands = plan.select("budget_index", "k", "fold",
                        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("trial"))
    tag = F.concat_ws(":", F.col("k"), F.col("fold"), F.col("trial"))
    return cands.select(
        ((F.col("budget_index") * n_splits + F.col("fold")) * width + F.col("trial"))
        .cast("long").alias("key"),
        "budget_index", "k", "fold", "trial",
        normal(seed, f"{search}:intercept", tag).alias("intercept"),
        F.array(normal(seed, f"{search}:w1", tag), normal(seed, f"{search}:w2", tag)).alias("weights"),
    )


def cross_validate(rows: DataFrame, budgets: list[int], n_splits: int = 5,
                   seed: int = 42) -> DataFrame:
    """Mean validation errors per budget: k, mean_errors, is_best.

    ``rows`` needs x1, x2, label and fold.  For budget k and fold f, the
    fewest-error candidate on the other folds (earliest trial on ties) is
    scored on fold f; the lowest mean wins, the earlier budget on ties.
    """
    spark = rows.sparkSession
    record = work_path(spark, "cross_validation", "candidates")
    cv_candidates(spark, budgets, n_splits, seed).write.parquet(record)
    cands = spark.read.parquet(record)
    counts = error_counts(rows, cands.select(F.col("key"), "intercept", "weights"),
                          group_col="fold", model_key="key")
    per_cand = (
        counts.join(cands.select("key", "budget_index", "k", "fold", "trial"), "key")
        .groupBy("key", "budget_index", "k", "fold", "trial")
        .agg(F.sum(F.when(F.col("grp") != F.col("fold"), F.col("errors")).otherwise(0)).alias("train_errors"),
             F.sum(F.when(F.col("grp") == F.col("fold"), F.col("errors")).otherwise(0)).alias("val_errors"))
    )
    best = per_cand.groupBy("budget_index", "k", "fold").agg(
        F.min(F.struct("train_errors", "trial", "val_errors")).alias("best"))
    means = best.groupBy("budget_index", "k").agg(
        F.avg(F.col("best.val_errors").cast("double")).alias("mean_errors"))
    order = Window.orderBy("mean_errors", "budget_index")
    return means.select(
        F.col("k").cast("int").alias("k"), "mean_errors",
        (F.row_number().over(order) == 1).alias("is_best"),
    )
