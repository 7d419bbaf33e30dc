"""Dropping lines that many documents share.

Every line is normalised and hashed.  A line held by several documents stays in
the one with the largest key and goes from all others; the remaining lines keep
their order.  Only hashes and line numbers are exchanged to find the lines; each
text moves once, to the numbers of the lines it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.llm.tables import ascii_lower, free_names, join_groups, once, read_table, staged

ASCII_SPACE = " \t\n\r\x0b\x0c"


def split_lines(text: Column) -> Column:
    """The lines of a text; a missing or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, min_length: int) -> Column:
    """One 64-bit hash per line, without surrounding white space and with A-Z in lower case; null for short lines."""
    stripped = F.transform(split_lines(text), lambda line: F.trim(line, F.lit(ASCII_SPACE)))
    return F.transform(stripped, lambda line: F.when(F.length(line) >= min_length, F.xxhash64(ascii_lower(line))))


def shared_line_places(docs: DataFrame, min_documents: int = 3, min_length: int = 20, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """doc_id, text_key, dropped: the numbers (from 0) of the lines that each document loses.

    ``text_key`` is the text's xxhash64; documents that lose nothing are left out.
    """
    hashed = staged(docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                                line_hashes(F.col(text), min_length).alias("lines")), "line_hashes")
    places = hashed.select("doc_id", "text_key", F.posexplode("lines").alias("place", "line")).where("line IS NOT NULL")
    documents = places.groupBy("line", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("places"))
    shared = staged(documents.groupBy("line").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("places").alias("places"),
        F.max(F.struct("doc_id", "text_key")).alias("keeper")).where(F.col("documents") >= min_documents), "shared_lines")
    lost = join_groups(places, shared, "line", "places").where(
        ~F.struct("doc_id", "text_key").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("dropped"))


def _with_lost_places(docs: DataFrame, min_documents: int, min_length: int, key: str, text: str) -> tuple[DataFrame, Column]:
    """``docs`` joined with the lines that each row loses, and the column that has them."""
    names = free_names(docs, "lost_key", "lost_text", "lost_places")
    lost = shared_line_places(docs, min_documents, min_length, key, text).toDF(*names)
    same = F.col(key).eqNullSafe(F.col(names[0])) & (F.xxhash64(text) == F.col(names[1]))
    return docs.join(lost, same, "left"), F.col(names[2])


def _kept_text(text: Column, lost: Column) -> Column:
    def join_rest(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)
        return F.array_join(F.transform(rest, lambda place: F.get(lines, place)), "\n")

    return F.when(lost.isNull(), text).otherwise(once(split_lines(text), join_rest))


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_length: int = 20, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs``, all rows and columns, without the lines that at least ``min_documents`` documents share.

    Only lines of ``min_length`` characters or more count.  Rows equal in key and
    text are one document.  Rows without a key are documents told apart by their
    text, and keep a shared line only where no document with a key holds it.
    Missing texts stay missing.
    """
    marked, lost = _with_lost_places(docs, min_documents, min_length, key, text)
    return marked.select(*(_kept_text(F.col(text), lost).alias(text) if name == text else F.col(name)
                           for name in docs.columns))


def line_dedup_report(spark: SparkSession, data_dir: str, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """What every document loses to lines that at least three documents share, and the digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked, lost = _with_lost_places(docs, min_documents, min_length, "doc_id", "text")
    return marked.select(
        "doc_id", F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size(lost), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_text(F.col("text"), lost), F.lit("")), 256).alias("kept_sha256"))
