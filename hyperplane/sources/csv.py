"""Labelled CSV files: ``feature1,...,featureN,label`` with the label last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def labeled_schema(n_features: int) -> str:
    return ", ".join([f"feature{i + 1} double" for i in range(n_features)] + ["label int"])


def read_labeled_csv(spark: SparkSession, path: str, n_features: int = 2,
                     header: bool = False) -> DataFrame:
    """Read with an explicit schema, trimming padded fields and failing on a bad line."""
    return (
        spark.read.schema(labeled_schema(n_features))
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_labeled_csv(df: DataFrame, path: str, feature_cols: list[str], label_col: str = "label",
                      header: bool = True) -> None:
    """Write ``feature1..N,label`` under a header line, replacing earlier output.

    Doubles are written in their shortest round-trip form, so they read back equal.
    """
    out = df.select(*[F.col(c).cast("double").alias(f"feature{i + 1}") for i, c in enumerate(feature_cols)],
                    F.col(label_col).cast("int").alias("label"))
    out.write.mode("overwrite").option("header", header).csv(path)
