"""A quality score from a quadratic discriminant over document statistics.

Each class of labelled documents is described by the mean and covariance of
transformed text statistics.  Covariances are shrunk towards their pool and
towards its diagonal, so that rare classes and nearly constant statistics stay
usable.  The score compares the two normal densities at a document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.llm.tables import map_rows, read_table, staged
from hyperplane.llm.text_statistics import count_text, line_words

STATISTICS = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "distinct_words",
              "digits", "capitals", "stops", "line_words", "long_words", "top_word")
POOLED, DIAGONAL = 0.1, 0.05
# Statistics are not normal; densities are taken to this power so that scores are not all 0 or 1.
SOFTENING = 0.5
THRESHOLD = 0.7


def statistics(text: str | None) -> list[float]:
    """Shares and logarithms that describe a text whatever its language; all 0 without words."""
    text = text or ""
    lines = line_words(text)
    counts = count_text(text, lines)
    n = counts.n_words
    if not n:
        return [0.0] * len(STATISTICS)
    words = [w for line in lines for w in line]
    distinct: dict[bytes, int] = {}
    for w in words:
        distinct[w] = distinct.get(w, 0) + 1
    filled = sum(map(bool, lines))
    return [
        math.log1p(n),
        math.log(counts.word_chars / n),
        math.log1p(10 * counts.n_symbols / n),
        math.sqrt(counts.n_dup_lines / filled),
        math.sqrt(counts.n_repeat_words / n),
        math.log(len(distinct)) / math.log(n + 1),
        math.log1p(10 * sum(map(text.count, "0123456789")) / n),
        math.sqrt(sum(w[:1].isupper() for w in words) / n),
        math.log1p(10 * sum(map(text.count, ".!?")) / n),
        math.log1p(n / filled),
        math.sqrt(sum(len(w) > 20 for w in words) / n),
        math.sqrt(max(distinct.values()) / n),
    ]


def document_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and one double column per statistic, for every row."""
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((k, *statistics(value)) for k, value in rows)

    return map_rows(docs.select(F.col(key).cast("long"), text), kernel,
                    "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


class ClassDensity(NamedTuple):
    """A normal density; ``whiten`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


class QualityModel(NamedTuple):
    """Densities of good and bad documents; None where the labels had no such rows."""

    good: ClassDensity | None
    bad: ClassDensity | None
    log_odds: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance that each row of statistics is good; without both classes, 1, 0 or 0.5 for all."""
        if self.good is None or self.bad is None:
            return np.full(len(rows), 0.5 + 0.5 * ((self.good is not None) - (self.bad is not None)))
        margin = self.log_odds + SOFTENING * (self.good.log_density(rows) - self.bad.log_density(rows))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_quality_model(described: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit to all rows of ``described`` that have a label of 0 or 1.

    Means and covariances are ordinary aggregates; two rows reach the Spark driver.
    """
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[:i + 1]]
    rows = described.join(labels.select("doc_id", F.col(label).alias("_label")), "doc_id")
    found = {r["_label"]: r for r in rows.where("_label IN (0, 1)").groupBy("_label").agg(
        F.count(F.lit(1)).alias("n"), *(F.avg(s).alias(s) for s in STATISTICS),
        *(F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs)).collect()}
    if not found:
        return QualityModel(None, None, 0.0)

    def covariance(row) -> np.ndarray:
        full = np.zeros((len(STATISTICS), len(STATISTICS)))
        for a, b in pairs:
            i, j = STATISTICS.index(a), STATISTICS.index(b)
            full[i, j] = full[j, i] = row[f"{a}*{b}"]
        return full

    pool = sum(r["n"] * covariance(r) for r in found.values()) / sum(r["n"] for r in found.values())
    pool = (1 - DIAGONAL) * pool + DIAGONAL * np.diag(np.diag(pool)) + 1e-6 * np.eye(len(pool))

    def density(row) -> ClassDensity | None:
        if row is None:
            return None
        factor = np.linalg.cholesky((1 - POOLED) * covariance(row) + POOLED * pool)
        return ClassDensity(np.array([row[s] for s in STATISTICS]), np.linalg.inv(factor),
                            -float(np.log(np.diag(factor)).sum()))

    odds = math.log(found[1]["n"] / found[0]["n"]) if len(found) == 2 else 0.0
    return QualityModel(density(found.get(1)), density(found.get(0)), odds)


def score_documents(described: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) for every row of :func:`document_statistics`."""
    @F.pandas_udf("double")
    def score(rows):
        import pandas as pd
        return pd.Series(model.score(np.vstack(rows)) if len(rows) else [], dtype="float64")

    return described.select("doc_id", score(F.array(*STATISTICS)).alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    described = staged(document_statistics(read_table(spark, data_dir, "documents")), "document_statistics")
    model = fit_quality_model(described, read_table(spark, data_dir, "labels").where(~held_out))
    return score_documents(described, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
