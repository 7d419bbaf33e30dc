"""Groups of near-duplicate documents.

SuperMinHash signatures are cut into bands, and documents that share a band are
candidates.  The smallest document of a band is its hub.  Each document is first
compared, by full shingle sets, with the smallest of its hubs; this joins nearly
all copies in time linear in their number.  Where a band then still holds
documents of different groups, these are compared with each other, and the
largest group only with the rest.  Documents with equal sets are one candidate.

With 40 bands of 7 values a pair at the similarity 0.8 is missed with a
probability of 8 in 100,000, a pair at 0.85 of 2 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hyperplane.llm.components import connected_components
from hyperplane.llm.shingles import mix, shingle_set, superminhash
from hyperplane.llm.tables import join_groups, map_rows, read_table, staged

BANDS, ROWS = 40, 7
# Shingles of the documents that one task compares; more of them are cut into blocks.
BLOCK_SHINGLES = 1 << 17


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per document and band; equal bands have equal keys."""
    values = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = mix(np.arange(1, bands + 1, dtype=np.uint64)) + np.zeros((len(signatures), 1), np.uint64)
    for i in range(values.shape[2]):
        keys = mix(keys ^ values[:, :, i])
    return keys.view(np.int64)


def is_linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``100 * intersection >= percent * union`` holds for two sorted sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def linked_pairs(sets: list[np.ndarray], blocks: list[int], percent: int,
                 groups: list[int] | None = None) -> Iterator[tuple[int, int]]:
    """Index pairs that join all linked sets; pairs that add no connection are left out.

    Sets are linked when ``100 * intersection >= percent * union``.  If there are
    two different ``blocks``, only sets of different blocks are compared.  Sets of
    equal ``groups`` are joined already.  A set with too many shingles of its own
    cannot be linked with any other.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    common = np.bincount(owner[shared], minlength=len(sets))
    able = 100 * common >= percent * sizes
    keep = shared & able[owner]
    owner, shingle = owner[keep], shingle[keep]
    by_shingle = np.argsort(shingle, kind="stable")
    holders = owner[by_shingle]
    starts = np.searchsorted(shingle[by_shingle], np.arange(len(count) + 1))
    own = np.searchsorted(owner, np.arange(len(sets) + 1))
    block, across = np.array(blocks), len(set(blocks)) > 1
    group = np.arange(len(sets)) if groups is None else np.array(groups)
    for i in np.flatnonzero(able & (block == block.min())):
        mine = shingle[own[i]:own[i + 1]]
        both = np.bincount(np.concatenate([holders[starts[s]:starts[s + 1]] for s in mine]),
                           minlength=len(sets))
        linked = 100 * both >= percent * (sizes[i] + sizes - both)
        if across:
            linked &= block != block[i]
        for j in np.flatnonzero(linked & (group != group[i])):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield int(i), int(j)


def _sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """doc_id, n_shingles, digest (of the set) and bands of every row."""
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(rows, 128):
            sets = [shingle_set(value) for _, value in some]
            bands = band_keys(superminhash(sets, BANDS * ROWS))
            for (k, _), own, keys in zip(some, sets, bands):
                yield k, len(own), xxh3_128_digest(own.tobytes()), keys if len(own) else None

    return staged(map_rows(docs.select(F.col(key).cast("long"), text), kernel,
                           "doc_id long, n_shingles long, digest binary, bands array<long>"), "shingle_sketches")


def _hub_links(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """a, b: the rows of ``members`` (node, hub, n_shingles) whose texts are linked.

    A task holds the hub's set and reads the members one by one.  A hub with many
    members is sent to several tasks.  ``texts`` (node, text) meets the members in
    a sort-merge join at every size, as both grow with the corpus.
    """
    hubs = staged(members.groupBy("hub").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"),
        F.count(F.lit(1)).alias("members")), "hub_sizes")
    tasks = join_groups(members, hubs, "hub", "members").select(
        "hub", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), "node").unionByName(
        hubs.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("hub").alias("node")))

    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (hub, _), some in groupby(rows, key=lambda row: row[:2]):
            own = []  # more than one where rows repeat the hub's key; as the smallest node it comes first
            for _, _, node, text in some:
                found = shingle_set(text)
                if node == hub:
                    own.append(found)
                elif any(is_linked(one, found, percent) for one in own):
                    yield node, hub

    gathered = texts.join(tasks.hint("merge"), "node").select("hub", "part", "node", "text")
    return map_rows(gathered.repartition("hub", "part").sortWithinPartitions("hub", "part", "node"), kernel, "a long, b long")


def _group_links(texts: DataFrame, members: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """a, b: groups that linked documents join, enough of them to connect all that belong together.

    ``members`` (node, n_shingles, group) are compared within the clusters of
    groups.  Where a cluster is too large for one task, its largest group is cut
    into blocks that only meet the other groups' blocks, not each other.
    """
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("shingles"), F.count(F.lit(1)).alias("members")).join(
        clusters.select(F.col("node").alias("group"), "component"), "group")
    whole = sizes.groupBy("component").agg(
        F.max(F.struct("shingles", "group")).alias("largest"), F.sum("shingles").alias("total"))
    small = F.col("total") <= BLOCK_SHINGLES
    rest = F.ceil((F.col("total") - F.col("largest.shingles")) / BLOCK_SHINGLES)
    most = F.ceil(F.col("largest.shingles") / BLOCK_SHINGLES)
    apart = F.col("group") == F.col("largest.group")
    layout = staged(sizes.join(whole, "component").select(
        "group", "component", "members",
        F.when(apart & ~small, rest).otherwise(0).cast("int").alias("first"),
        F.when(small, 1).when(apart, most).otherwise(rest).cast("int").alias("span"),
        F.when(small, 1).when(apart, rest).otherwise(rest + most).cast("int").alias("others")), "group_blocks")
    cut = join_groups(members, layout, "group", "members").withColumn(
        "block", (F.col("first") + F.pmod(F.xxhash64("node"), "span")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    place = ["component", "low", "high"]
    tasks = cut.select("component", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"), "block", "group", "node")

    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, some in groupby(rows, key=lambda row: row[:3]):
            *_, block, group, values = zip(*some)
            for i, j in linked_pairs(list(map(shingle_set, values)), block, percent, group):
                yield group[i], group[j]

    gathered = texts.join(tasks.hint("merge"), "node").select(*place, "block", "group", "text")
    return map_rows(gathered.repartition(*place).sortWithinPartitions(*place, "group"), kernel, "a long, b long")


def _linked_groups(texts: DataFrame, banded: DataFrame, percent: int) -> DataFrame:
    """node, component of the nodes that are linked with others; ``banded`` has node, n_shingles and band.

    Most bands have one document, so rows meet those of shared bands in one plain
    join, which drops the others at once.  Rows are narrow; Spark splits a band
    that is too large for one task.
    """
    hubs = staged(banded.groupBy("band").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last"), "band_hubs")
    shared = staged(banded.join(hubs, "band").select("node", "n_shingles", "band", "hub"), "shared_bands")
    members = shared.groupBy("node").agg(F.min("hub").alias("hub"), F.max("n_shingles").alias("n_shingles")).where("hub < node")
    groups = connected_components(_hub_links(texts, members, percent))
    placed = staged(shared.join(groups, "node", "left").select(
        "node", "n_shingles", "band", F.coalesce("component", "node").alias("group")), "grouped_bands")
    mixed = staged(placed.groupBy("band").agg(
        F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").drop("high"), "mixed_bands")
    open_members = staged(placed.join(mixed, "band").select(
        "node", "n_shingles", "group", "low").distinct(), "open_members")
    clusters = connected_components(open_members.select(F.col("group").alias("a"), F.col("low").alias("b")))
    joined = connected_components(_group_links(
        texts, open_members.select("node", "n_shingles", "group").distinct(), clusters, percent))
    named = placed.select("node", "group").distinct().join(
        joined.select(F.col("node").alias("group"), "component"), "group", "left")
    return named.select("node", F.coalesce("component", "group").alias("component"))


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of ``docs``.

    Two documents are linked when their sets of 5-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    key that links lead to, and the row that has it is kept.  Texts without
    words are linked with nothing and kept.  Rows that repeat a key share its
    decision; rows without one are only kept where no row of their group has one.
    """
    sketches = _sketches(docs, key, text)
    sets = staged(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")), "equal_sets")
    banded = sketches.select(F.col("doc_id").alias("node"), "n_shingles", "bands").join(sets.select("node"), "node").select(
        "node", "n_shingles", F.explode("bands").alias("band"))
    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    groups = _linked_groups(texts, banded, percent)
    named = staged(sets.join(groups, "node", "left").select(
        "digest", "copies", F.coalesce("component", "node").alias("component_id")), "named_sets")
    narrow = sketches.select("doc_id", "n_shingles", "digest")
    decided = join_groups(narrow.where("n_shingles > 0"), named, "digest", "copies")
    wordless = narrow.where("n_shingles = 0").select("*", F.lit(1).alias("copies"), F.col("doc_id").alias("component_id"))
    return decided.unionByName(wordless).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each group."""
    dropped = near_duplicates(docs, percent, key, text).where("NOT kept").select(F.col("doc_id").alias(key))
    return docs.join(dropped.hint("merge"), key, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
