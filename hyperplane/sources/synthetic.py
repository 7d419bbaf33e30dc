"""Generated labelled tables: Gaussian classes and disc-and-ring point sets.

Draws are keyed hashes of (seed, stream, row id) (:mod:`hyperplane.functions.randomness`),
so a table is the same for any partitioning and is generated in parallel from
``spark.range``.  Only distributions and sizes are meant to match other
generators, not individual draws.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.randomness import normal, uniform
from hyperplane.operators.features import clip_columns


@dataclass(frozen=True)
class GaussianClass:
    label: int
    rows: int
    means: tuple[float, ...]
    sds: tuple[float, ...]


def gaussian_classes(spark: SparkSession, classes: list[GaussianClass], seed: int) -> DataFrame:
    """id, features, label with independent normal features per class, classes in order."""
    total = sum(c.rows for c in classes)
    bounds, start = [], 0
    for c in classes:
        bounds.append((start, start + c.rows, c))
        start += c.rows
    rid = F.col("id")

    def pick(values) -> F.Column:
        expr = None
        for (lo, hi, c), v in zip(bounds, values):
            cond = (rid >= lo) & (rid < hi)
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        return expr

    width = len(classes[0].means)
    feats = []
    for f in range(width):
        per_class = [F.lit(float(c.means[f])) + F.lit(float(c.sds[f])) * normal(seed, f"gauss:{c.label}:{f}", rid)
                     for _, _, c in bounds]
        feats.append(pick(per_class))
    label = pick([F.lit(c.label) for _, _, c in bounds])
    return spark.range(total).select(rid.alias("id"), F.array(*feats).alias("features"),
                                     label.cast("int").alias("label"))


@dataclass(frozen=True)
class RingBand:
    rows: int
    r_lo: float
    r_hi: float
    sigma: float
    label: int


def ring_classes(spark: SparkSession, bands: list[RingBand], seed: int, stream: str = "ring",
                 lo: float = -0.9, hi: float = 0.999) -> DataFrame:
    """band, seq, x1, x2, label: per band radius ~ U(r_lo, r_hi), angle ~ U(0, 2 pi),
    x = (r cos a, r sin a) + N(0, sigma) jitter, each value clamped to [lo, hi].

    ``seq`` numbers rows from 1 across all bands, in band order.
    """
    parts, start = [], 0
    for b_index, band in enumerate(bands):
        key = F.col("id")
        r = F.lit(band.r_lo) + F.lit(band.r_hi - band.r_lo) * uniform(seed, f"{stream}:{b_index}:r", key)
        a = F.lit(2.0 * math.pi) * uniform(seed, f"{stream}:{b_index}:a", key)
        x1 = r * F.cos(a) + F.lit(band.sigma) * normal(seed, f"{stream}:{b_index}:n1", key)
        x2 = r * F.sin(a) + F.lit(band.sigma) * normal(seed, f"{stream}:{b_index}:n2", key)
        parts.append(spark.range(band.rows).select(
            F.lit(b_index).alias("band"), (key + F.lit(start + 1)).alias("seq"),
            x1.alias("x1"), x2.alias("x2"), F.lit(band.label).alias("label")))
        start += band.rows
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return clip_columns(out, ["x1", "x2"], lo, hi)


def boundary_noise_bands(m: int = 1) -> list[RingBand]:
    """Mislabelled rows near a disc (radius 0.3) and ring (0.4 to 0.8) boundary:
    2m at radius U(0.25, 0.35) labelled 0, then 2m at U(0.4, 0.5) labelled 1, jitter 0.03."""
    if m < 1:
        raise ValueError("m must be >= 1")
    return [RingBand(2 * m, 0.25, 0.35, 0.03, 0), RingBand(2 * m, 0.4, 0.5, 0.03, 1)]


def add_boundary_noise(points: DataFrame, m: int = 1, seed: int = 7) -> DataFrame:
    """Append 4m mislabelled rows (is_noise true, file_name null, line_no 1..4m) to point rows."""
    spark = points.sparkSession
    noise = ring_classes(spark, boundary_noise_bands(m), seed, stream="noise")
    kept = points.select("file_name", "line_no", "x1", "x2", F.col("label").cast("int"),
                         F.lit(False).alias("is_noise"))
    added = noise.select(F.lit(None).cast("string").alias("file_name"),
                         F.col("seq").cast("long").alias("line_no"), "x1", "x2",
                         F.col("label").cast("int"), F.lit(True).alias("is_noise"))
    return kept.unionByName(added)
