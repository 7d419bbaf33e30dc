"""Exact ranks, reproducible splits and stratified folds.

A global ``row_number()`` window runs in a single task, which does not scale.
:func:`number_rows` instead sorts with Spark's range-partitioned sort, freezes
the result with a reliable checkpoint, and adds each partition's starting
offset (one small row per partition, broadcast) to the row's index inside its
partition, read from ``monotonically_increasing_id``.  Splits and folds rank
rows by a keyed hash (:mod:`hyperplane.functions.randomness`), so they depend
only on the seed and the data, never on partitioning or row order.
"""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyperplane.functions.randomness import uniform
from hyperplane.session import checkpoint_root

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a 0-based position of each row in the given total order."""
    checkpoint_root(df.sparkSession)
    frozen = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        frozen.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local)
        .drop("_mid", "_part", "_offset")
    )


def hash_rank(df: DataFrame, seed: int, stream: str, key: str = "id",
              by: list[str] | None = None, name: str = "rank") -> DataFrame:
    """0-based rank of each row in keyed-hash order, restarting per ``by`` group."""
    by = by or []
    keyed = df.withColumn("_u", uniform(seed, stream, F.col(key)))
    ranked = number_rows(keyed, [*by, "_u", key], name="_pos")
    if by:
        starts = ranked.groupBy(*by).agg(F.min("_pos").alias("_start"))
        ranked = ranked.join(F.broadcast(starts), by, "left")
        rank = F.col("_pos") - F.col("_start")
    else:
        rank = F.col("_pos")
    return ranked.withColumn(name, rank).drop("_u", "_pos", "_start")


def test_row_count(n: int, test_size: float) -> int:
    """ceil(test_size * n), with test_size taken as the decimal it is written as."""
    return math.ceil(Fraction(str(test_size)) * n)


def holdout_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                  key: str = "id") -> DataFrame:
    """Mark exactly ceil(test_size * n) rows, chosen by keyed hash, as ``is_test``."""
    ranked = hash_rank(df, seed, "holdout", key=key)
    n = ranked.count()  # the ranked rows are stored, so the input is not read again
    if n == 0:
        raise ValueError("cannot split an empty table")
    return ranked.withColumn("is_test", F.col("rank") < F.lit(test_row_count(n, test_size))).drop("rank")


def assign_folds(df: DataFrame, n_splits: int = 5, seed: int = 42, key: str = "id",
                 by: str = "label") -> DataFrame:
    """Deal rows of each ``by`` class round-robin into folds 0..n_splits-1 in hash order.

    A class with m rows puts floor(m/k) + 1 rows in folds below m mod k and
    floor(m/k) in the others, so every fold has the same class shares.
    """
    ranked = hash_rank(df, seed, "folds", key=key, by=[by])
    return ranked.withColumn("fold", (F.col("rank") % F.lit(n_splits)).cast("int")).drop("rank")
