"""Removing personal data and the terms that give it away.

An entity is an address or number found by its form.  A term discloses an
entity when knowing the term all but names the entity: its pointwise mutual
information with the entity, as a part of the entity's own information,

    (ln p(entity | term) - ln p(entity)) / -ln p(entity),

is near 1.  Probabilities are shares of all documents of the corpus.  Every word
of a document meets every entity in it, but near copies of one document count as
one piece of evidence.  A term that discloses goes from all documents, also from
those without the entity.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hyperplane.llm.copy_sketches import copy_groups, sketch_texts
from hyperplane.llm.personal_data import KINDS, find_personal_data
from hyperplane.llm.tables import free_names, join_groups, map_rows, read_table, staged

DISCLOSURE = 0.8
# Different documents in which term and entity must meet, and the part of the term's documents that hold the entity.
MIN_MEETINGS, MIN_SHARE = 3, 0.5
# Highest probability that so many meetings are chance, were words and entities spread at random.
MAX_CHANCE = 1e-6
# Shingles in common, in percent, from which documents are copies as evidence, and the signature values in a band.
COPY_PERCENT, BAND_ROWS = 50, 3
# Size of the table that tells most other words from disclosing terms; a power of two.
SLOTS = 1 << 20
DOCUMENTS_AT_ONCE = 2000

_WORD = re.compile(r"[^\W\d_]{3,}")
_SPANS = "array<struct<kind: string, start: long, end: long>>"


def _signed(value: str) -> int:
    return xxh3_64_intdigest(value.lower().encode("utf-8", "replace")) - (1 << 63)


def _hashes(values: Iterable[str]) -> list[int]:
    return list({_signed(value) for value in values})


def _outside(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text without its entities."""
    parts, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        parts.append(text[done:start])
        done = max(done, end)
    return " ".join([*parts, text[done:]])


def _read_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of two kinds: one per document with its spans, and counts of the documents per word."""
    def counted(seen: list[np.ndarray]) -> tuple:
        terms, counts = np.unique(np.concatenate(seen), return_counts=True)
        return *[None] * 8, terms, counts

    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen = []
        for row, k, text_key, value in rows:
            value = value or ""
            spans = find_personal_data(value)
            words = set(_WORD.findall(value))
            seen.append(np.unique(np.fromiter(map(_signed, words), np.int64, len(words))))
            yield (row, k, text_key, [dict(zip(("kind", "start", "end"), s)) for s in spans],
                   _hashes(value[start:end] for _, start, end in spans),
                   _hashes(_WORD.findall(_outside(value, spans))) if spans else [],
                   *(sketch_texts([value], BAND_ROWS)[0] if spans else (None, None)), None, None)
            if len(seen) == DOCUMENTS_AT_ONCE:
                yield counted(seen)
                seen = []
        if seen:
            yield counted(seen)

    numbered = docs.select(F.monotonically_increasing_id(), F.col(key).cast("long"), F.xxhash64(text), text)
    return staged(map_rows(numbered, kernel, f"row long, doc_id long, text_key long, spans {_SPANS}, "
                                             "entities array<long>, words array<long>, marks binary, bands array<long>, "
                                             "terms array<long>, counts array<long>"), "personal_data")


def _chance(meetings: Column, expected: Column) -> Column:
    """Logarithm of a bound on the probability of so many meetings where ``expected`` are usual (Chernoff's, for rare events)."""
    return F.when(meetings > expected, meetings * (1 + F.log(expected / meetings)) - expected).otherwise(0.0)


def disclosing_terms(read: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """term: the terms that disclose some entity at or above the threshold.

    Entities found in just the same documents meet the same terms, so one of them
    stands for all, and likewise for terms.  A directory of thousands of addresses
    and words therefore does not pair each with each.
    """
    total = read.where("row IS NOT NULL").count()
    rows = F.bit_xor(F.xxhash64("row"))  # equal for equal sets of documents
    named = read.where("size(entities) > 0").select("row", "text_key", F.explode("entities").alias("entity"))
    # An entity of every document has no information that a term could disclose.
    entities = staged(named.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), rows.alias("entity_rows")).where(
        (F.col("n_entity") >= MIN_MEETINGS) & (F.col("n_entity") < total)), "repeated_entities")
    held = staged(join_groups(named, entities, "entity", "n_entity").select(
        "row", "text_key", "n_entity", "entity_rows").distinct(), "held_entities")
    holders = read.join(held.select("row").distinct(), "row", "left_semi")
    # Terms of more documents than this cannot reach the least share with any entity.
    most = (entities.agg(F.max("n_entity")).first()[0] or 0) / MIN_SHARE
    counted = read.where("terms IS NOT NULL").select(F.explode(F.arrays_zip("terms", "counts")).alias("w"))
    terms = staged(counted.groupBy(F.col("w.terms").alias("term")).agg(F.sum("w.counts").alias("n_term")).where(
        F.col("n_term").between(MIN_MEETINGS, most)), "rare_terms")
    words = staged(join_groups(holders.select("row", F.explode("words").alias("term")), terms, "term", "n_term"), "held_terms")
    # Nor can terms that too few documents with any entity hold.
    likely = staged(words.groupBy("term", "n_term").agg(F.count(F.lit(1)).alias("n_held"), rows.alias("term_rows")).where(
        (F.col("n_held") >= MIN_MEETINGS) & (F.col("n_held") >= F.col("n_term") * MIN_SHARE)), "likely_terms")
    chosen = likely.groupBy("term_rows", "n_term").agg(F.min("term").alias("term"))
    met = words.join(chosen.select("term", "term_rows"), "term").join(
        held.join(copy_groups(holders, COPY_PERCENT), "text_key"), "row").where(
        F.col("n_entity") >= F.col("n_term") * MIN_SHARE)
    pairs = met.groupBy("entity_rows", "term_rows", "n_entity", "n_term").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_distinct("copy_group").alias("different"))
    own = F.log(F.lit(float(total)) / F.col("n_entity"))
    share = F.col("meetings") / F.col("n_term")
    chance = _chance(F.col("different"), F.col("n_entity") * F.col("n_term") / F.lit(float(total)))
    disclosing = pairs.where((F.col("different") >= MIN_MEETINGS) & (share >= MIN_SHARE) & (
        chance <= math.log(MAX_CHANCE)) & (1 + F.log(share) / own >= threshold))
    return likely.join(disclosing.select("term_rows", "n_term").distinct(), ["term_rows", "n_term"]).select("term")


def _term_places(docs: DataFrame, terms: DataFrame, text: str) -> DataFrame:
    """text_key, more: the spans of every occurrence of ``terms`` in each different text."""
    slots = bytearray(SLOTS)
    for row in terms.select(F.pmod("term", F.lit(SLOTS)).alias("slot")).distinct().collect():
        slots[row["slot"]] = 1
    marked = bytes(slots)

    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_key, value in rows:
            hashes = {word: _signed(word) for word in set(_WORD.findall(value))}
            likely = {word: term for word, term in hashes.items() if marked[term % SLOTS]}
            if likely:
                for m in _WORD.finditer(value):
                    if m[0] in likely:
                        yield text_key, likely[m[0]], m.start(), m.end()

    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text), text)
    return map_rows(texts, kernel, "text_key long, term long, start long, end long").join(
        terms, "term", "left_semi").groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct(
            F.lit("term").alias("kind"), "start", "end"))).alias("more"))


def find_disclosures(docs: DataFrame, threshold: float = DISCLOSURE, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """doc_id, spans (kind, start, end) of every row: entities by kind, then ``term`` spans.

    Places count characters.  Missing and empty texts have no spans.  Repeated
    rows are documents like any other.
    """
    read = _read_documents(docs, key, text)
    terms = staged(disclosing_terms(read, threshold), "disclosing_terms")
    found = read.where("row IS NOT NULL")
    if terms.isEmpty():
        return found.select("doc_id", "spans")
    free = F.filter("more", lambda term: ~F.exists(
        "spans", lambda own: (term["start"] < own["end"]) & (own["start"] < term["end"])))
    return found.join(staged(_term_places(docs, terms, text), "term_places"), "text_key", "left").select(
        "doc_id", F.concat("spans", F.coalesce(free, F.array().cast(_SPANS))).alias("spans"))


def masked(text: str, spans: list[dict]) -> str:
    """The text with entities replaced by their kind and disclosing terms taken out."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done:span["start"]], "" if span["kind"] == "term" else f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def sanitise_documents(docs: DataFrame, threshold: float = DISCLOSURE, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs``, all rows and columns, without personal data and the terms that disclose it.

    Rows that share a key must share their text.  The texts of rows without a
    key are searched for entities only.
    """
    found = find_disclosures(docs, threshold, key, text).where("size(spans) > 0 AND doc_id IS NOT NULL")

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series, known: pd.Series) -> pd.Series:
        def one(value, own, has_key):
            if value is None or (own is None and has_key):
                return value
            if own is None:
                own = [dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(value)]
            return masked(value, list(own))
        return pd.Series([one(*row) for row in zip(texts, spans, known)], dtype=object)

    own, places = free_names(docs, "own", "places")
    spans = found.groupBy(F.col("doc_id").alias(own)).agg(F.max("spans").alias(places))
    return docs.join(spans.hint("merge"), F.col(key) == F.col(own), "left").withColumn(
        text, clean(F.col(text), F.col(places), F.col(key).isNotNull())).select(docs.columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document has, and where."""
    found = find_disclosures(read_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        joined("spans").alias("spans"))
