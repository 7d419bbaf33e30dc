"""Micro-batches kept as Parquet partitions, one ``epoch`` for each batch.

A batch that failed is delivered again under the same number, with the same
rows.  Spark's dynamic partition overwrite then puts its rows in place of those
written before, so every batch counts once.  No batch touches what others wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.session import read_if_present, replace_partitions


def write_epoch(rows: DataFrame, path: str, epoch: int, *within: str) -> None:
    """Store a batch's rows as partition ``epoch``, partitioned further by the columns ``within``."""
    replace_partitions(rows.withColumn("epoch", F.lit(epoch).cast("long")), path, "epoch", *within)


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches with their ``epoch``; none before the first batch."""
    schema = f"{schema}, epoch bigint"
    stored = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored
