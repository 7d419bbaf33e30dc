"""Packing documents into training sequences of a fixed length, in their order.

Documents form one stream of tokens per input partition.  Dynamic programming
chooses where sequences end: at document ends for free, at sentence ends or
inside sentences for a penalty, each unused token of a sequence costing one.
The best predecessor of a cut is the smallest ``cost + position`` within one
sequence length before it, which a monotone queue yields in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hyperplane.llm.pretokens import library_encoder
from hyperplane.llm.tables import map_rows, read_table, tokenizer_file

ID_FILE = "byte_bpe_50k.json"
END_ID = 1
# Cost of a cut, in tokens of padding: after a sentence, and inside one.
SENTENCE_CUT, INNER_CUT = 8, 64
# Cuts inside a sentence are only offered where none ends for an eighth of a sequence, in such steps.
LONG_SENTENCE, INNER_STEP = 8, 64
TOKENS_AT_ONCE = 1 << 20


@lru_cache(maxsize=2)
def _sentence_ends(path: str) -> np.ndarray:
    """For each id, whether a sentence or line may end with that token."""
    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        ends[number] = token.endswith((".", "!", "?", "Ċ"))  # Ċ stands for a line feed
    return ends


def cut_points(ids: np.ndarray, lengths: list[int], ends: np.ndarray,
               size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, ascending from 0, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1)
    sentences = np.flatnonzero(ends[ids]) + 1
    penalty[sentences] = SENTENCE_CUT
    penalty[np.cumsum([0, *lengths])] = 0
    known = np.flatnonzero(penalty >= 0)
    step = max(1, size // INNER_STEP)
    for i in np.flatnonzero(np.diff(known) > size // LONG_SENTENCE):
        penalty[known[i] + step:known[i + 1]:step] = INNER_CUT
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """Ends of the cheapest sequences, each at most ``size`` long, from position at[0] to at[-1]."""
    places, costs = at.tolist(), penalty.tolist()
    best, came = [0] * len(places), [0] * len(places)
    queue = deque([0])  # indexes with rising best + position; the first is the cheapest start
    for i in range(1, len(places)):
        here = places[i]
        while places[queue[0]] < here - size:
            queue.popleft()
        j = came[i] = queue[0]
        best[i] = best[j] + size - (here - places[j]) + costs[i]
        value = best[i] + here
        while queue and best[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = came[i]
    return cuts[::-1]


def pack_stream(docs: Iterator[tuple[object, np.ndarray]], ends: np.ndarray, size: int,
                first_sequence: int = 0) -> Iterator[tuple]:
    """(key, start, ids, doc_tokens, sequence, offset) of every piece of (key, ids) documents.

    About a million tokens are planned at once.  The last sequence of a plan
    stays open and opens the next plan, so only the stream's end is left short.
    """
    sequence, waiting, tokens = first_sequence, [], 0  # waiting: (key, start, ids, doc_tokens)

    def planned(last: bool) -> Iterator[tuple]:
        nonlocal sequence, waiting, tokens
        ids = np.concatenate([w[2] for w in waiting])
        cuts = best_cuts(*cut_points(ids, [len(w[2]) for w in waiting], ends, size), size)
        closed = cuts if last else cuts[:-1]
        begin, position, rest, cut = 0, 0, [], iter([*closed, len(ids) + 1])
        end = next(cut)
        for key, start, own, total in waiting:
            done = 0
            while done < len(own):
                if position == end:
                    begin, end, sequence = end, next(cut), sequence + 1
                part = own[done:done + end - position]
                piece = (key, start + done, part, total)
                if end > len(ids):
                    rest.append(piece)
                else:
                    yield key, start + done, part.tobytes(), total, sequence, position - begin
                done, position = done + len(part), position + len(part)
        waiting, tokens = rest, sum(len(r[2]) for r in rest)

    for key, ids in docs:
        waiting.append((key, 0, ids, len(ids)))
        tokens += len(ids)
        if tokens >= TOKENS_AT_ONCE:
            yield from planned(last=False)
    if waiting:
        yield from planned(last=True)


def pack_documents(docs: DataFrame, size: int = 2048, end_id: int = END_ID,
                   tokenizer_dir: str | None = None, id_file: str = ID_FILE,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, start, ids, doc_tokens, sequence_id, offset: one row per piece of a document.

    Each document is its ids and ``end_id``; an empty or missing text is the end
    id alone.  The pieces of a sequence lie one behind the other from offset 0.
    Documents keep the order they have in the input's partitions and nothing is
    shuffled; one sequence per partition may be left short.
    """
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        path = tokenizer_file(id_file, tokenizer_dir)
        encoder, end = library_encoder(path), end_id.to_bytes(4, "little")
        encoded = ((k, np.frombuffer(encoder.ids(value) + end, "<u4")) for k, value in rows)
        first = TaskContext.get().partitionId() << 33
        return pack_stream(encoded, _sentence_ends(path), size, first)

    return map_rows(docs.select(F.col(key).cast("long"), text), kernel,
                    "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with its ids' checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir)
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
