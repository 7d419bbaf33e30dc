"""Phrases whose words keep company more often than chance has it.

Phrases are counted level by level.  A phrase of n + 1 words is a pair of
overlapping phrases of n words, and only pairs of frequent ones can be frequent.
At each level the most frequent phrases are ranked, which makes a pair of them a
cell in a table addressed by two ranks.  The table is cut into square tiles.  Of
each stretch of text, crowded tiles are counted densely, one counter per cell;
what falls anywhere else is sorted and counted as coordinates.  Frequent pairs
are ranked anew for the next level.

Tasks know the frequent phrases of a level by a bit table of fixed size.  An
infrequent one that it takes for frequent is counted too, and dropped when Spark
has added all counts up.

Phrases of three words and more are counted twice.  First they only share
counters, a few bytes each.  What a phrase shares its counter with can just add
to its count, so where the counter stays low no phrase is frequent, and those are
not counted one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hyperplane.llm.shingles import STEP, mix
from hyperplane.llm.tables import map_rows, read_table, staged

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2000
# Phrases that have a rank, the side of a tile, and the pairs that make a tile crowded.
RANKED, TILE, CROWDED = 1 << 16, 1 << 10, 1 << 17
# Bits that tell frequent phrases from most others.
BITS = 1 << 26
# Shared counters in a block, and in all.
BLOCK, MAX_COUNTERS = 1 << 16, 1 << 26
# Words counted at once, and different pairs that a task adds up before it passes them on.
WORDS_AT_ONCE, PAIRS_KEPT, PAIRS_PER_BATCH = 1 << 20, 1 << 21, 1 << 16
# Ends of pieces become a word of their own; no word contains a full stop.
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]  # left, right, n


def piece_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a full stop between pieces."""
    marked = (text or "").encode("utf-8", "replace").lower().translate(_MARKS)
    return marked.replace(b".", b" . ").split()


def _phrase_id(language: str, word: bytes) -> int:
    return xxh3_64_intdigest(word, xxh3_64_intdigest(language)) or 1


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of the phrases that pairs of overlapping phrases make; 0 where one is missing."""
    return np.where((left != 0) & (right != 0), mix(mix(left + STEP) ^ right) | np.uint64(1), np.uint64(0))


class _Languages(dict):
    """For each language the ids of its words, computed when first met."""

    def __missing__(self, language: str) -> dict:
        class Words(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = found = _phrase_id(language, word)
                return found

        self[language] = words = Words({b".": 0})
        return words


def _read_texts(rows: Iterator[tuple]) -> Iterator[np.ndarray]:
    """Word ids of many texts at a time; 0 ends a piece."""
    languages, parts, size = _Languages(), [], 0
    for language, text in rows:
        words = piece_words(text)
        parts += [np.fromiter(map(languages[language].__getitem__, words), np.uint64, len(words)), np.zeros(1, np.uint64)]
        size += len(words) + 1
        if size >= WORDS_AT_ONCE:
            yield np.concatenate(parts)
            languages, parts, size = _Languages(), [], 0
    if parts:
        yield np.concatenate(parts)


def _read_chains(rows: Iterator[tuple]) -> Iterator[np.ndarray]:
    return (np.frombuffer(chain, np.uint64) for (chain,) in rows)


class KnownPhrases:
    """The frequent phrases of one level, as tasks see them."""

    def __init__(self, phrases: DataFrame):
        slot = F.col("id").bitwiseAND(F.lit(BITS - 1))
        bits = phrases.groupBy(F.shiftright(slot, 6).alias("place")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits")).toArrow()
        self.bits = np.zeros(BITS // 64, np.uint64)
        self.bits[bits["place"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
        top = phrases.orderBy(F.desc("n"), "id").select("id").limit(RANKED).toArrow()["id"].to_numpy().view(np.uint64)
        self.by_rank, self.ranks = top, np.argsort(top).astype(np.int64)
        self.by_id = top[self.ranks]

    def only(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with 0 in place of those that are surely not frequent."""
        known = self.bits[(ids & np.uint64(BITS - 1)) >> np.uint64(6)] >> (ids & np.uint64(63)) & np.uint64(1)
        return np.where(known == 1, ids, np.uint64(0))

    def rank(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each phrase by frequency, -1 for those without one."""
        place = np.minimum(np.searchsorted(self.by_id, ids), len(self.by_id) - 1)
        return np.where(self.by_id[place] == ids, self.ranks[place], -1)


class LikelyPairs:
    """Tells pairs that may be frequent, by one bit for each shared counter."""

    def __init__(self, counters: int):
        self.bits = np.zeros(counters // 8, np.uint8)

    def counter(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs >> np.uint64(1) & np.uint64(len(self.bits) * 8 - 1)).astype(np.int64)  # the last bit is always set

    def has(self, pairs: np.ndarray) -> np.ndarray:
        counter = self.counter(pairs)
        return (self.bits[counter >> 3] >> (counter & 7).astype(np.uint8) & 1).astype(bool)


def count_pairs(ids: np.ndarray, known: KnownPhrases, likely: LikelyPairs | None = None) -> Counts:
    """left, right, n of every pair of neighbours in ``ids``, or of the ``likely`` ones; 0 has no neighbours."""
    pairs = pair_ids(ids[:-1], ids[1:])
    both = pairs != 0
    if likely is not None:
        both &= likely.has(pairs)
    left, right, pairs = ids[:-1][both], ids[1:][both], pairs[both]
    if not len(left):
        return left, right, np.empty(0, np.int64)
    a, b = known.rank(left), known.rank(right)
    across = -(-RANKED // TILE)
    tile = np.where((a >= 0) & (b >= 0), a // TILE * across + b // TILE, across * across)
    found = []
    sparse = np.ones(len(left), bool)
    for crowded in np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] >= CROWDED):
        own = tile == crowded
        counts = np.bincount(a[own] % TILE * TILE + b[own] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((known.by_rank[crowded // across * TILE + cells // TILE],
                      known.by_rank[crowded % across * TILE + cells % TILE], counts[cells]))
        sparse &= ~own
    left, right = left[sparse], right[sparse]
    _, first, counts = np.unique(pairs[sparse], return_index=True, return_counts=True)
    found.append((left[first], right[first], counts))
    return tuple(np.concatenate(column) for column in zip(*found))


def _added_up(parts: list[Counts]) -> Counts:
    left, right, n = (np.concatenate(column) for column in zip(*parts))
    _, first, which = np.unique(pair_ids(left, right), return_index=True, return_inverse=True)
    return left[first], right[first], np.bincount(which, n, len(first)).astype(np.int64)


def _merged(counts: Iterable[Counts]) -> Iterator[Counts]:
    """The same counts with each pair as few times as fits in memory."""
    parts, size, merged = [], 0, 0
    for part in counts:
        parts.append(part)
        size += len(part[2])
        if size > merged + PAIRS_KEPT // 2:
            parts = [_added_up(parts)]
            size = merged = len(parts[0][2])
            if merged > PAIRS_KEPT:
                yield parts[0]
                parts, size, merged = [], 0, 0
    if parts:
        yield _added_up(parts)


def _joined(ids: np.ndarray, joins: int) -> np.ndarray:
    """The ids of phrases that are longer by ``joins`` words."""
    for _ in range(joins):
        ids = pair_ids(ids[:-1], ids[1:])
    return ids


def likely_pairs(chains: DataFrame, joins: int, known: KnownPhrases, min_count: int) -> LikelyPairs:
    """The pairs of frequent phrases in ``chains`` whose shared counter reaches ``min_count``."""
    ids = (chains.agg(F.sum(F.length("chain"))).first()[0] or 0) // 8
    # An average counter stays at an eighth of the count that matters.
    likely = LikelyPairs(min(MAX_COUNTERS, max(BLOCK, 1 << (8 * ids // max(1, min_count)).bit_length())))
    shared = chains.sparkSession.sparkContext.broadcast((known, likely))
    enough = min(min_count, 255)

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        known, likely = shared.value
        counts = np.zeros(len(likely.bits) * 8, np.uint8)
        for ids in _read_chains(rows):
            ids = known.only(_joined(ids, joins))
            pairs = pair_ids(ids[:-1], ids[1:])
            counters, n = np.unique(likely.counter(pairs[pairs != 0]), return_counts=True)
            counts[counters] = np.minimum(counts[counters] + n, enough)
        for block, own in enumerate(counts.reshape(-1, BLOCK)):
            used = np.flatnonzero(own)
            if len(used):
                yield block, used.astype(np.uint16).tobytes(), own[used].tobytes()

    def add_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, parts in groupby(rows, lambda row: row[0]):
            total = np.zeros(BLOCK, np.int64)
            for _, used, counts in parts:
                total[np.frombuffer(used, np.uint16)] += np.frombuffer(counts, np.uint8)
            yield block, np.packbits(total >= enough, bitorder="little").tobytes()

    counted = map_rows(chains, count, "block int, used binary, counts binary").repartition("block")
    for block, bits in map_rows(counted.sortWithinPartitions("block"), add_up, "block int, bits binary").collect():
        likely.bits[block * BLOCK // 8:(block + 1) * BLOCK // 8] = np.frombuffer(bits, np.uint8)
    return likely


def _counted_pairs(source: DataFrame, read: Callable, joins: int, known: KnownPhrases,
                   likely: LikelyPairs | None = None) -> DataFrame:
    """left, right, n: how often frequent phrases follow each other, one word further on.

    ``joins`` is the number of levels between what ``read`` gives and ``known``.
    Pairs that are not ``likely`` to be frequent are left out.
    """
    shared = source.sparkSession.sparkContext.broadcast((known, likely))

    def counted(ids: np.ndarray) -> Counts:
        known, likely = shared.value
        return count_pairs(known.only(_joined(ids, joins)), known, likely)

    def kernel(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for counts in _merged(map(counted, read(rows))):
            for start in range(0, len(counts[2]), PAIRS_PER_BATCH):
                yield pa.record_batch([column[start:start + PAIRS_PER_BATCH].view(np.int64) for column in counts],
                                      names=["left", "right", "n"])

    return map_rows(source, kernel, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def _pair_chains(texts: DataFrame, known: KnownPhrases) -> DataFrame:
    """Stretches of frequent two-word phrases, all that longer phrases can be found in."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids in _read_texts(rows):
            pairs = shared.value.only(pair_ids(ids[:-1], ids[1:]))
            yield (pairs[(pairs != 0) | np.append(pairs[1:] != 0, False)].tobytes(),)

    return staged(map_rows(texts, kernel, "chain binary"), "phrase_chains")


def _count_words(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words of each language, and the number of all its words."""
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts, size = {}, 0
        for language, text in rows:
            words = piece_words(text)
            counts.setdefault(language, Counter()).update(words)
            size += len(words)
            if size >= WORDS_AT_ONCE:
                yield from found(counts)
                counts, size = {}, 0
        yield from found(counts)

    def found(counts: dict[str, Counter]) -> Iterator[tuple]:
        for language, own in counts.items():
            own.pop(b".", None)
            yield language, None, None, own.total()
            for word, n in own.items():
                yield language, word.decode(), _phrase_id(language, word) - (1 << 64) * (
                    _phrase_id(language, word) >> 63), n

    counted = staged(map_rows(texts, kernel, "lang string, phrase string, id long, n long").groupBy(
        "lang", "phrase", "id").agg(F.sum("n").alias("n")).where(
        F.col("phrase").isNull() | (F.col("n") >= min_count)), "phrase_words")
    empty = F.array().cast("array<long>")
    words = counted.where("phrase IS NOT NULL").select(
        "lang", "id", "phrase", F.col("phrase").alias("last"), "n", empty.alias("heads"), empty.alias("tails"))
    return words, counted.where("phrase IS NULL").select("lang", F.col("n").alias("words"))


def _named_pairs(pairs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases that ``pairs`` make, with the counts of all their beginnings and ends, shortest first."""
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for left, right, n in rows:
            sides = np.array([[left], [right]], np.int64).view(np.uint64)
            yield int(pair_ids(*sides).view(np.int64)[0]), left, right, n

    named = map_rows(pairs, kernel, "id long, left long, right long, n long")
    first = phrases.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"),
                           F.concat("heads", F.array("n")).alias("heads"))
    rest = phrases.select(F.col("id").alias("right"), "last", F.concat("tails", F.array("n")).alias("tails"))
    return named.join(first, "left").join(rest, "right").select(
        "lang", "id", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n", "heads", "tails", "left", "right")


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, text: str = "text",
                  language: str = "lang") -> tuple[list[DataFrame], DataFrame]:
    """The frequent phrases of one word, two words and so on, and the number of words of each language.

    Missing texts count as empty, a missing language as ``und``.  Repeated rows
    all count.
    """
    texts = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")), text)
    words, totals = _count_words(texts, min_count)
    levels, source, read, joins, likely = [words], texts, _read_texts, 0, None
    while len(levels) < max_words:
        known = KnownPhrases(levels[-1])
        if len(levels) == 2:
            source, read, joins = _pair_chains(texts, known), _read_chains, 0
        if len(levels) >= 2:
            likely = likely_pairs(source, joins, known, min_count)
        pairs = staged(_counted_pairs(source, read, joins, known, likely).where(F.col("n") >= min_count), "phrase_pairs")
        levels.append(staged(_named_pairs(pairs, levels[-1]), "phrases"))
        joins += 1
    return levels, totals


def _weakest_cut(heads: Column, tails: Column) -> Column:
    """score, cut, l, r of the cut with the lowest score, the first of equal ones."""
    def scored(head: Column, cut: Column) -> Column:
        tail = F.get(tails, F.size(tails) - 1 - cut)
        wide = [c.cast("decimal(19,0)") for c in (F.col("n"), F.col("words"), head, tail)]
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1], wide[2] * wide[3])
        return F.struct(score.alias("score"), cut.alias("cut"), head.alias("l"), tail.alias("r"))

    return F.array_min(F.transform(heads, scored))


def collocations(docs: DataFrame, top: int = TOP, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``top`` phrases of each language.

    A phrase of a words in all, cut into parts that occur l and r times among n
    words, scores 1000 * a * n / (l * r), rounded down; its weakest cut counts.
    Phrases that only occur inside one longer phrase are left out.  Phrases are
    kept within pieces between punctuation marks and line ends.
    """
    levels, totals = count_phrases(docs, max_words, min_count, text, language)
    found = []
    for own, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("inside"))
            own = own.join(inside.groupBy("id").agg(F.max("inside").alias("inside")), "id", "left").where(
                "inside IS NULL OR inside < n")
        found.append(own.select("lang", "phrase", "n", "heads", "tails"))
    best = reduce(DataFrame.unionByName, found).join(totals, "lang").withColumn(
        "best", _weakest_cut(F.col("heads"), F.col("tails")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("n"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "best.l", "best.r",
        F.col("words").alias("n"), "best.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
