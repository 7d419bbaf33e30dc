"""Feature building: assembling, stacking, clipping, intercepts, polynomials, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperplane.functions.polynomial import terms_expr
from hyperplane.operators.ranking import number_rows


def assemble(df: DataFrame, id_col: str, feature_cols: list[str], label_col: str) -> DataFrame:
    """Pack feature columns into ``features array<double>`` next to ``id`` and ``label``."""
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        F.col(label_col).cast("int").alias("label"),
    )


def union_classes(positive: DataFrame, negative: DataFrame, order_col: str = "id") -> DataFrame:
    """Stack a positive and a negative table, positives first, with fresh ids.

    Each input is numbered in ``order_col`` order; positives get ids 0..p-1 and
    negatives p..p+n-1.  The old id is kept as ``source_id``.  Filtering the
    result by label gives back each input.
    """
    stacked = positive.withColumn("label", F.lit(1)).unionByName(
        negative.withColumn("label", F.lit(0))
    )
    numbered = number_rows(stacked, [F.col("label").desc(), F.col(order_col)], name="_new_id")
    return numbered.select(
        F.col("_new_id").alias("id"), "features", F.col("label").cast("int"),
        F.col(order_col).alias("source_id"),
    )


def clip_columns(df: DataFrame, cols: list[str], lo: float = -0.9, hi: float = 0.999) -> DataFrame:
    """Clamp each column to [lo, hi]; null stays null (``least``/``greatest`` skip nulls)."""
    return df.withColumns(
        {c: F.when(F.col(c).isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), F.col(c))))
         for c in cols}
    )


def add_intercept(df: DataFrame, features: str = "features") -> DataFrame:
    """Prepend a constant 1.0 to the feature array."""
    return df.withColumn(features, F.concat(F.array(F.lit(1.0)), F.col(features)))


def expand_polynomial(df: DataFrame, x1: str = "x1", x2: str = "x2", power: int = 2,
                      out: str = "features") -> DataFrame:
    """All monomials of two features up to ``power``, constant first."""
    if power < 0:
        raise ValueError("power must be >= 0")
    return df.withColumn(out, terms_expr(F.col(x1), F.col(x2), power))


def feature_bounds(df: DataFrame, cols: list[str], pad: float = 0.0) -> DataFrame:
    """Minimum - pad and maximum + pad of each column: position, lo, hi."""
    if pad < 0:
        raise ValueError("pad must be >= 0")
    agg = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), (F.col(f"lo{i}") - pad).alias("lo"),
                 (F.col(f"hi{i}") + pad).alias("hi"))
        for i in range(len(cols))
    ]))
    return agg.select(stacked.alias("b")).select("b.*")


def bounds_values(df: DataFrame, cols: list[str], pad: float = 0.0) -> list[tuple[float, float]]:
    """The same bounds brought to the Spark driver as (lo, hi) pairs (one tiny row)."""
    row = df.agg(*[F.min(c) for c in cols], *[F.max(c) for c in cols]).collect()[0]
    k = len(cols)
    if row[0] is None:
        raise ValueError("no rows to take bounds from")
    return [(row[i] - pad, row[k + i] + pad) for i in range(k)]


def scale_unit_range(df: DataFrame, cols: list[str], out: list[str]) -> DataFrame:
    """Rescale each column linearly so the table spans exactly [-1, 1] (0 when constant)."""
    bounds = bounds_values(df, cols)
    exprs = {}
    for c, o, (lo, hi) in zip(cols, out, bounds):
        if hi == lo:
            exprs[o] = F.lit(0.0)
        else:
            exprs[o] = F.lit(2.0) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo) - F.lit(1.0)
    return df.withColumns(exprs)
