"""Stretches of a text that repeat a few words over and over.

A run is a stretch of words in which words ``period`` apart are identical, for
the smallest such period, and which no neighbouring word extends.  Every run
contains a Lyndon word of its period's length that is the longest one at its
place, in the order of the words or in the opposite order.  So there are at most
two candidates a word; each is extended to the right with a suffix tree of the
text, to the left with one of the reversed text.

In a run of ``repeats`` periods every window of a few words occurs twice, which
most text does not.  Trees are built only for stretches of such windows; no run
reaches beyond one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyperplane.llm.shingles import mix
from hyperplane.llm.suffix_tree import SuffixTree
from hyperplane.llm.tables import map_rows

# A run has at least so many words and holds its period so many times.
MIN_WORDS, MIN_REPEATS = 24, 3
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """For each place the end of the longest Lyndon word there: the next suffix that is smaller."""
    ranks, size = ranks.tolist(), len(ranks) - 1
    ends = [size] * size
    for i in range(size - 1, -1, -1):
        end = i + 1
        while ranks[end] > ranks[i]:
            end = ends[end]
        ends[i] = end
    return np.array(ends)


def all_runs(items: np.ndarray) -> np.ndarray:
    """start, length, period of every run of at least two periods, one row each."""
    tree, mirrored, size = SuffixTree(items), SuffixTree(items[::-1]), len(items)
    start = np.tile(np.arange(size), 2)
    end = np.concatenate([_lyndon_ends(tree.rank), _lyndon_ends(tree.ranks_descending())])
    right = tree.common_prefix(start, end)
    left = mirrored.common_prefix(size - start, size - end)
    found = np.column_stack([start - left, end - start + left + right, end - start])
    return np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)


def _repeating_stretches(items: np.ndarray, width: int, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of words in which every window of ``width`` words occurs twice or more in the text."""
    count = len(items) - width + 1
    if count <= 0:
        return
    windows = np.zeros(count, np.uint64)
    for i in range(width):
        windows = mix(windows + items[i:count + i].astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], times[which] > 1, [0]])))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start + width - 1 >= min_words:
            yield start, end + width - 1


def find_runs(words: list, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """start, length, period of the runs with enough words and repeats (two at least), by start and period."""
    known: dict = {}
    items = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    # Of a run's words, at least so many are left without two of its periods.
    width = min_words * (repeats - 2) // repeats
    stretches = _repeating_stretches(items, width, min_words) if width > 0 else [(0, len(items))] if words else []
    found = [np.empty((0, 3), np.int64)]
    for start, end in stretches:
        runs = all_runs(items[start:end])
        found.append(runs[runs[:, 1] >= np.maximum(min_words, repeats * runs[:, 2])] + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed_words(words: list, runs: np.ndarray) -> list:
    """The words without what a run repeats: all but its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [w for w, repeated in zip(words, np.cumsum(change).tolist()) if not repeated]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """doc_id, n_words, runs (start, length, period in words), collapsed: one row per row of ``docs``.

    Words are split at ASCII white space.  ``collapsed`` joins the words that are
    left with single spaces.  Missing texts count as empty, which have no runs;
    rows that repeat a key are each looked at.
    """
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for k, value in rows:
            words = (value or "").encode("utf-8", "replace").split()
            runs = find_runs(words, min_words, repeats)
            left = collapsed_words(words, runs) if len(runs) else words
            yield (k, len(words), [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()],
                   b" ".join(left).decode())

    return map_rows(docs.select(F.col(key).cast("long"), text), kernel, _SCHEMA)


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, the first and then the shortest period of equal ones; null without runs."""
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), stronger)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = strongest_run(F.col("runs"))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *(r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
