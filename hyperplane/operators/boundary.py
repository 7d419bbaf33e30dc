"""Decision boundaries as point tables, ready for plotting.

* :func:`boundary_lines` - for every row of a model or history table, points
  on its line ``intercept + w1*x1 + w2*x2 = 0``; a vertical line when w2 = 0,
  nothing when both weights are 0.
* :func:`decision_surface` - raw scores of a model on a grid, with flags where
  the surface crosses contour levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.sources.models import LinearModel
from hyperplane.operators.scoring import polynomial_score


def linspace(lo: float, hi: float, n: int, i: Column) -> Column:
    """Value i of n evenly spaced numbers from lo to hi, ends included (last is exactly hi)."""
    if n == 1:
        return F.lit(float(lo))
    step = (hi - lo) / (n - 1)
    return F.when(i == n - 1, F.lit(float(hi))).otherwise(F.lit(float(lo)) + i.cast("double") * F.lit(step))


def boundary_lines(models: DataFrame, keys: list[str], bounds: list[tuple[float, float]],
                   points: int = 50) -> DataFrame:
    """keys..., point, x1, x2 for each model row with intercept, w1 and w2 columns."""
    (lo1, hi1), (lo2, hi2) = bounds
    p = F.col("point")
    b, w1, w2 = F.col("intercept"), F.col("w1"), F.col("w2")
    grid1 = linspace(lo1, hi1, points, p)
    grid2 = linspace(lo2, hi2, points, p)
    x1 = F.when(w2 != 0.0, grid1).otherwise(-b / w1)
    x2 = F.when(w2 != 0.0, -(w1 * grid1 + b) / w2).otherwise(grid2)
    return (
        models.filter((w1 != 0.0) | (w2 != 0.0))
        .select(*keys, "intercept", "w1", "w2",
                F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .select(*keys, p.cast("int").alias("point"), x1.alias("x1"), x2.alias("x2"))
    )


def decision_surface(spark: SparkSession, model: LinearModel, bounds: list[tuple[float, float]],
                     resolution: int = 50, levels: tuple[float, ...] = (0.0, 0.01),
                     names: tuple[str, ...] = ("cross_0", "cross_001")) -> DataFrame:
    """i, j, x1, x2, z and one crossing flag per level on a resolution x resolution grid.

    A level L is crossed at (i, j) when z - L there and at (i+1, j) or
    (i, j+1) lie on different sides (one < 0, the other >= 0).  Neighbour
    scores are computed directly rather than with a window, so the grid is
    scored in parallel without a shuffle.
    """
    (lo1, hi1), (lo2, hi2) = bounds
    grid = spark.range(resolution * resolution).select(
        (F.col("id") / resolution).cast("int").alias("i"),
        (F.col("id") % resolution).cast("int").alias("j"),
    )

    scored = grid.select(
        "i", "j",
        linspace(lo1, hi1, resolution, F.col("i")).alias("x1"),
        linspace(lo2, hi2, resolution, F.col("j")).alias("x2"),
        linspace(lo1, hi1, resolution, F.col("i") + 1).alias("x1_next"),
        linspace(lo2, hi2, resolution, F.col("j") + 1).alias("x2_next"),
    )
    scored = scored.select(
        "i", "j", "x1", "x2",
        polynomial_score(model, "x1", "x2").alias("z"),
        F.when(F.col("i") < resolution - 1, polynomial_score(model, "x1_next", "x2")).alias("z_right"),
        F.when(F.col("j") < resolution - 1, polynomial_score(model, "x1", "x2_next")).alias("z_up"),
    )

    def crosses(level: float) -> Column:
        here = F.col("z") - level < 0

        def differs(other: str) -> Column:
            return F.coalesce((F.col(other) - level < 0) != here, F.lit(False))

        return differs("z_right") | differs("z_up")

    return scored.select("i", "j", "x1", "x2", "z",
                         *[crosses(lv).alias(nm) for lv, nm in zip(levels, names)])
