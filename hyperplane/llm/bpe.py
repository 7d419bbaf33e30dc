"""Byte-level BPE encoding and decoding from a file of token ranks.

Two tiers: a minimal perfect hash finds pre-tokens that are tokens themselves.
The others start as single bytes in a linked list, and a heap yields the
neighbours to merge next, lowest rank and then leftmost first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.llm.perfect_hash import PerfectHash
from hyperplane.llm.pretokens import PretokenEncoder
from hyperplane.llm.tables import map_rows, read_table, tokenizer_file

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


class ByteBpe:
    """Encoder and decoder over a mapping from token bytes to rank (which is the id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = PerfectHash.build(ranks)
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * self.words.size
        for token, rank in ranks.items():
            self.slots[self.words.slot(token)] = (token, rank)
        self.tokens = {rank: token for token, rank in ranks.items()}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, pretoken: str) -> list[int]:
        piece = pretoken.encode("utf-8", "replace")
        slot = self.words.slot(piece)
        if slot >= 0 and self.slots[slot][0] == piece:
            return [self.slots[slot][1]]
        return self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Ids after all merges.  ``stop[i]`` ends the part that starts at byte i (0: no part does)."""
        n, ranks = len(piece), self.ranks
        stop, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1)
                if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = stop[start]
            if not middle or middle >= end or stop[middle] != end:
                continue  # one of the two parts has changed since
            stop[start], stop[middle] = end, 0
            before[end] = start
            if end < n and (rank := ranks.get(piece[start:stop[end]])) is not None:
                heappush(heap, (rank, start, stop[end]))
            left = before[start]
            if left >= 0 and (rank := ranks.get(piece[left:end])) is not None:
                heappush(heap, (rank, left, end))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start:stop[start]]])
            start = stop[start]
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes behind little-endian unsigned 32-bit ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _bpe(path: str) -> tuple[ByteBpe, PretokenEncoder]:
    """One encoder for all tasks of a Python worker."""
    bpe = ByteBpe.from_file(path)
    return bpe, PretokenEncoder(bpe.encode)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, ids: each whole text as little-endian unsigned 32-bit token ids.

    Missing and empty texts have no ids.  Every input row gives one row, repeated
    rows and missing keys included; other columns are not read.
    """
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        _, encoder = _bpe(tokenizer_file(rank_file, tokenizer_dir))
        return ((k, encoder.ids(value)) for k, value in rows)

    return map_rows(docs.select(key, text), kernel,
                    f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE,
               key: str = "doc_id") -> DataFrame:
    """key, ids, decoded: the bytes that the ids stand for; they are the text's UTF-8 bytes."""
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        bpe, _ = _bpe(tokenizer_file(rank_file, tokenizer_dir))
        return ((k, ids, bpe.decode(ids)) for k, ids in rows)

    return map_rows(encoded.select(key, "ids"), kernel,
                    f"`{key}` {encoded.schema[key].dataType.simpleString()}, ids binary, decoded binary")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 of every document, encoded and decoded again."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return decode_ids(encoded, tokenizer_dir).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
