"""Cleaning and packing a text corpus, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that is
written before the next stage reads it.  All but the last return the columns
of ``documents``.  ``run(spark, data_dir)`` applies them to the documents of a
data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hyperplane.llm.disclosure import sanitise_documents
from hyperplane.llm.exact_dedup import DigestIndex, drop_exact_copies
from hyperplane.llm.line_quality import clean_documents
from hyperplane.llm.near_dedup import drop_near_duplicates
from hyperplane.llm.packing import pack_documents
from hyperplane.llm.tables import read_table, staged
from hyperplane.session import work_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take boilerplate lines out and drop documents that fail the quality rules."""
    return clean_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs, DigestIndex(spark, work_path(spark, "digest_index")))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data and take out the terms that disclose it."""
    return sanitise_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training: one row per piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
