"""Cutting a corpus into shards that all have its mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  The rank as
a fraction of the source's size spreads every source evenly from 0 to 1, so any
stretch of the rows in that order holds each source in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.llm.tables import join_groups, read_table, staged
from hyperplane.operators.ranking import number_rows


def interleave(docs: DataFrame, shards: int = 8, seed: int = 42, key: str = "doc_id",
               source: str = "source") -> DataFrame:
    """``docs`` without ``source``, with the shard of each row and its slot there, gapless from 0.

    Shard sizes differ by one row at most, and each shard's count of a source by
    little more than its share.  Rows without a source are a source of their
    own.  Give the columns to be carried only: every row is sorted twice.
    """
    stratum = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    mixed = docs.withColumn("_source", stratum).drop(source).withColumn(
        "_draw", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = number_rows(mixed, ["_source", "_draw", key], "_rank")
    sources = staged(ranked.groupBy("_source").agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_rows")), "source_sizes")
    total = sources.agg(F.sum("_rows")).first()[0] or 1
    fraction = (F.col("_rank") - F.col("_first") + 0.5) / F.col("_rows")
    spread = join_groups(ranked, sources, "_source", "_rows").withColumn("_fraction", fraction)
    placed = number_rows(spread, ["_fraction", "_draw", "_rank"], "_place")
    return placed.withColumn("shard", F.expr(f"int(_place * {shards} div {total})")).withColumn(
        "slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}")
    ).drop("_source", "_draw", "_rank", "_first", "_rows", "_fraction", "_place")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write whole rows of ``docs`` to one folder per shard, each in slot order."""
    rows = docs.join(placed.select(key, "shard", "slot"), key)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = staged(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "document_sizes")
    return interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
