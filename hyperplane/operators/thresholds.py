"""Where to cut a score, and how well the score ranks.

Equal scores are counted together first, so the table that is sorted has one row
per distinct score.  The sort is range-partitioned; running counts are taken
within its partitions and raised by the totals of the partitions before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hyperplane.session import checkpoint_root


def score_counts(scored: DataFrame, score: str = "z", label: str = "label") -> DataFrame:
    """z, positives, negatives, positives_below, negatives_below for every distinct score."""
    checkpoint_root(scored.sparkSession)
    counts = scored.groupBy(F.col(score).alias("z")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"))
    placed = counts.orderBy("z").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = placed.groupBy("part").agg(*[F.sum(c).alias(f"{c}_all") for c in ("positives", "negatives")])
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", *[F.coalesce(F.sum(f"{c}_all").over(earlier), F.lit(0)).alias(f"{c}_before")
                                      for c in ("positives", "negatives")])
    within = Window.partitionBy("part").orderBy("z").rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(F.broadcast(offsets), "part").select(
        "z", "positives", "negatives",
        *[(F.col(f"{c}_before") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below")
          for c in ("positives", "negatives")])


def best_threshold(scored: DataFrame, score: str = "z", label: str = "label") -> DataFrame:
    """One row: positives, negatives, threshold, errors, auc.

    A row is predicted positive when its score is at least the threshold.  Every
    score is tried, and infinity, which predicts no positives; the smallest one
    with the fewest errors wins.  ``auc`` is the share of all pairs of a positive
    and a negative row in which the positive one has the higher score, equal
    scores counting half; null where there are no pairs.
    """
    counts = score_counts(scored, score, label)
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"all_{c}") for c in ("positives", "negatives")])
    wide = "decimal(19,0)"
    judged = counts.join(F.broadcast(total)).select(
        F.struct((F.col("positives_below") + F.col("all_negatives") - F.col("negatives_below")).alias("errors"),
                 F.col("z").alias("threshold")).alias("cut"),
        (F.col("positives").cast(wide) * (2 * F.col("negatives_below") + F.col("negatives")).cast(wide)).alias("wins"))
    pairs = F.col("all_positives").cast("double") * F.col("all_negatives")
    none = F.struct(F.col("all_positives").alias("errors"), F.lit(float("inf")).alias("threshold"))
    return judged.agg(F.min("cut").alias("cut"), F.sum("wins").alias("wins")).join(F.broadcast(total)).withColumn(
        "cut", F.least(F.coalesce("cut", none), none)).select(
        F.col("all_positives").alias("positives"), F.col("all_negatives").alias("negatives"),
        "cut.threshold", "cut.errors", F.when(pairs > 0, F.col("wins").cast("double") / 2 / pairs).alias("auc"))
