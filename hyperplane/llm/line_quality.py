"""Quality rules: boilerplate lines that many documents of a host share.

Lines are hashed after lower-casing, with digits made equal and white space
left out.  A line goes from all documents of a host when it is in too large a
part of them.  Documents with too little left are rejected.

Copies of a document share all their lines too, but prove nothing about them:
near duplicates count as one document.  What differs between documents is
looked for in their whole text, so shared blocks of many lines go as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hyperplane.llm.copy_sketches import copy_groups, sketch_texts
from hyperplane.llm.tables import free_names, join_groups, map_rows, read_table, staged
from hyperplane.llm.text_statistics import TextCounts, count_text, line_words

# A line may be in one document in a hundred of its host, and in twenty in any case.
MAX_SHARE, MIN_DOCUMENTS = 0.01, 20
# Words that must be left, and the part of all words.
MIN_WORDS_LEFT, MIN_PART_LEFT = 30, 0.3
MIN_WORDS, MAX_REPEATED = 50, 0.5

_PLAIN = bytes(48 if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b for b in range(256))
_COUNTS = ", ".join(f"{name} long" for name in TextCounts._fields)
_SCHEMA = (f"row long, doc_id long, host string, text_key long, {_COUNTS}, "
           "lines array<struct<line: long, words: long, places: array<int>>>, marks binary, bands array<long>")
# Shingles in common, in percent, from which documents are copies as evidence, and the signature values in a band.
COPY_PERCENT, BAND_ROWS = 80, 7


def _signed_hash(value: bytes) -> int:
    return xxh3_64_intdigest(value) - (1 << 63)


def _lines(text: str, words: list[list[bytes]]) -> list[tuple]:
    """Each different line with words once: hash, words in all, places."""
    plain = [line.translate(_PLAIN, b" \t\r\x0b\x0c") for line in text.encode("utf-8", "replace").split(b"\n")]
    found: dict[bytes, dict] = {}
    for i, own in enumerate(words):
        if own:
            line = found.setdefault(plain[i], {"line": _signed_hash(plain[i]), "words": 0, "places": []})
            line["words"] += len(own)
            line["places"].append(i)
    return list(found.values())


def _read_lines(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(rows, 128):
            for (*own, value), sketch in zip(some, sketch_texts([row[-1] for row in some], BAND_ROWS)):
                words = line_words(value or "")
                yield *own, *count_text(value or "", words), _lines(value or "", words), *sketch

    numbered = docs.select(F.monotonically_increasing_id(), F.col(key).cast("long"),
                           F.coalesce(F.col(host).cast("string"), F.lit("")), F.xxhash64(text), text)
    return staged(map_rows(numbered, kernel, _SCHEMA), "document_lines")


def _above_limits(held: DataFrame, hosts: DataFrame) -> DataFrame:
    """place, documents of the lines with too many rows in ``held`` (host, place)."""
    return held.groupBy("host", "place").agg(F.count(F.lit(1)).alias("documents")).where(
        F.col("documents") > MIN_DOCUMENTS).join(hosts, "host").where(
        F.col("documents") > F.col("host_documents") * MAX_SHARE).select("place", "documents")


def boilerplate_lines(lined: DataFrame) -> DataFrame:
    """row, words, places of every boilerplate line of a document."""
    lined = lined.withColumn("host", F.xxhash64("host"))
    hosts = lined.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    own = lined.select("row", "host", "text_key", F.explode("lines").alias("own")).select(
        "row", "host", "text_key", F.xxhash64("own.line", "host").alias("place"),
        "own.words", "own.places")
    shared = staged(_above_limits(own, hosts), "shared_lines")
    held = staged(join_groups(own, shared, "place", "documents").drop("documents"), "held_lines")
    holders = lined.join(held.select("text_key").distinct(), "text_key", "left_semi")
    different = held.select("host", "place", "text_key").distinct().join(
        copy_groups(holders, COPY_PERCENT), "text_key").select("host", "place", "copy_group").distinct()
    common = staged(_above_limits(different, hosts), "common_lines")
    return join_groups(held, common, "place", "documents").select("row", "words", "places")


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The counts of every row with base_failed, kept, words_left and removed (line numbers from 0).

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated 3-word windows; missing and empty texts are among them.
    Rows without a host form a host of their own.  Repeated rows are documents
    like any other.
    """
    lined = _read_lines(docs, key, text, host)
    removed = boilerplate_lines(lined).groupBy("row").agg(
        F.sum("words").alias("gone"), F.flatten(F.collect_list("places")).alias("removed"))
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return lined.drop("lines", "host", "text_key", "marks", "bands").join(removed, "row", "left").withColumns({
        "words_left": left, "base_failed": failed,
        "kept": ~failed & (left >= MIN_WORDS_LEFT) & (left >= MIN_PART_LEFT * F.col("n_words")),
    }).drop("row", "gone")


def clean_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The rows that are kept, all columns, without their boilerplate lines.

    Rows that repeat a key stay or go together.  Rows without a key cannot be
    looked up and are passed on as they are.
    """
    own, good, gone = free_names(docs, "own", "good", "gone")
    judged = judge_documents(docs, key, text, host).groupBy(F.col("doc_id").alias(own)).agg(
        F.bool_and("kept").alias(good), F.max("removed").alias(gone))
    kept_lines = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(gone, i))
    return docs.join(judged.hint("merge"), F.col(key) == F.col(own), "left").where(F.coalesce(good, F.lit(True))).withColumn(
        text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(kept_lines, "\n"))
    ).select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", *TextCounts._fields, "base_failed", "kept", "words_left")
