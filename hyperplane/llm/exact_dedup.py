"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A delivery is grouped by
digest, the digests that the index lacks are found by a sort-merge anti-join
that moves none of the index, and are appended.  The entry says which row of a
text stays, so a delivery that is processed again gets the same decisions.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.llm.tables import ascii_lower, free_names, join_groups, read_table, staged
from hyperplane.session import read_if_present, work_path


class DigestIndex:
    """The digests of all texts seen so far, in a Parquet table under ``path``.

    The number of buckets is fixed when the table is first made; it defaults to
    the session's shuffle partitions.  It is kept beside the files, so a session
    whose catalog does not know the table opens it as it was made.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        layout = read_if_present(spark, f"{path}/_layout", "buckets int")
        if layout is None:
            layout = spark.range(1).select(
                F.lit(buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))).alias("buckets"))
            layout.write.parquet(f"{path}/_layout")
        self.buckets = layout.first()["buckets"]
        self.name = f"digest_index_{zlib.crc32(path.encode()):08x}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        """digest, keep_id: the row that stays of each known text."""
        return self.spark.table(self.name)

    def append(self, groups: DataFrame) -> None:
        """Add the groups whose digest is new; one file per bucket."""
        fresh = groups.select("digest", "keep_id").join(
            self.entries().hint("merge"), "digest", "left_anti")
        (fresh.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def _digest(text: str) -> Column:
    return F.sha2(ascii_lower(F.coalesce(F.col(text), F.lit(""))), 256)


def deduplicate(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256: the decision on every row of a delivery.

    Texts are equal when identical after lower-casing A-Z; a missing text equals
    an empty one.  Of a text new to the index the row with the largest key stays,
    of a known text the row that the index names.  ``group_size`` counts the
    delivery's rows.  Rows without a key stay only where no row of their text has
    one.  Rows that repeat a key share its decision.
    """
    digests = staged(docs.select(
        F.col(key).cast("long").alias("doc_id"),
        _digest(text).alias("digest")), "text_digests")
    groups = staged(digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest_groups")
    index.append(groups)
    decided = staged(groups.drop("keep_id").join(index.entries().hint("merge"), "digest"), "digest_decisions")
    return join_groups(digests, decided, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`deduplicate` keeps."""
    digest, = free_names(docs, "digest")
    dropped = staged(deduplicate(docs, index, key, text).where("NOT kept").select(
        F.col("doc_id").alias(key), F.col("text_sha256").alias(digest)), "dropped_copies")
    keyed = docs.join(dropped.select(key).hint("merge"), key, "left_anti").where(F.col(key).isNotNull())
    # Rows without a key are told apart by their text.
    keyless = docs.where(F.col(key).isNull()).join(
        dropped.where(F.col(key).isNull()).select(digest).distinct(), _digest(text) == F.col(digest), "left_anti")
    return keyed.select(docs.columns).unionByName(keyless.select(docs.columns))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision on every document, delivered to an index that is still empty."""
    index = DigestIndex(spark, work_path(spark, "digest_index"))
    return deduplicate(read_table(spark, data_dir, "documents"), index)
