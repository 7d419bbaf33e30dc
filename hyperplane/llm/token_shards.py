"""Token ids in binary shard files with keyed access.

A shard file holds the raw ids of its documents back to back (16 bits each where
the vocabulary allows, else 32), then an Arrow table of entries, the length of
that table in eight bytes, and a line feed.  Entries lie in the slot order of a
minimal perfect hash over the document keys, whose bits the table's metadata
holds.  A fetch hashes the key to its slot, compares the stored fingerprint and
slices the payload: constant time, without a search.

Shards hold ascending key ranges, and documents ascend within each shard.  The
files are written and read by Spark itself, so they can be in any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hyperplane.llm.perfect_hash import PerfectHash
from hyperplane.llm.pretokens import library_encoder
from hyperplane.llm.tables import map_rows, read_table, staged, tokenizer_file
from hyperplane.session import work_path

ID_FILE = "byte_bpe_50k.json"
END_ID = 2
FINGERPRINT_SEED = 1 << 40  # far from the seeds of the hash levels


def _fingerprint(key: bytes) -> int:
    return xxh3_64_intdigest(key, FINGERPRINT_SEED) >> 32


def shard_bytes(rows: Iterator[tuple[int | None, bytes]]) -> bytes:
    """One shard file, without its line feed, from (key, ids) rows in ascending key order."""
    payload, keys, lengths, widest = [], [], [], 0
    for key, ids in rows:
        values = np.frombuffer(ids, "<u4")
        widest = max(widest, int(values.max(initial=0)))
        payload.append(values.astype("<u2") if widest < 1 << 16 else values)
        keys.append(key)
        lengths.append(len(values))
    width = "<u2" if widest < 1 << 16 else "<u4"
    starts = np.cumsum([0, *lengths])[:-1]
    names = [str(k).encode() for k in keys]
    index = PerfectHash.build(names)
    # Slots first; rows that repeat a key have no slot of their own and follow behind.
    first, repeats = [-1] * index.size, []
    for i, name in enumerate(names):
        slot = index.slot(name)
        if first[slot] < 0:
            first[slot] = i
        else:
            repeats.append(i)
    order = [*first, *repeats]
    entries = pa.table({
        "key": pa.array([keys[i] for i in order], pa.int64()),
        "fingerprint": pa.array([_fingerprint(names[i]) for i in order], pa.uint32()),
        "start": pa.array(starts[order] if order else [], pa.int64()),
        "length": pa.array([lengths[i] for i in order], pa.int64()),
    }).replace_schema_metadata(
        {"width": width, **{f"level{n}": b for n, b in enumerate(index.to_bytes())}}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, entries.schema) as writer:
        writer.write_table(entries)
    table = sink.getvalue().to_pybytes()
    return b"".join([*(v.astype(width).tobytes() for v in payload), table,
                     len(table).to_bytes(8, "little")])


class ShardReader:
    """Keyed access to the content of one shard file."""

    def __init__(self, content: bytes):
        size = int.from_bytes(content[-9:-1], "little")
        self.entries = pa.ipc.open_stream(pa.py_buffer(content)[-9 - size:-9]).read_all()
        meta = self.entries.schema.metadata
        levels = [meta[f"level{n}".encode()] for n in range(len(meta) - 1)]
        self.index = PerfectHash.from_bytes(levels)
        width = meta[b"width"].decode()
        self.ids = np.frombuffer(content, width, (len(content) - 9 - size) // int(width[-1]))
        self.prints, self.starts, self.lengths = (
            self.entries[c].to_numpy() for c in ("fingerprint", "start", "length"))

    def _slice(self, row: int) -> bytes:
        start = self.starts[row]
        return self.ids[start:start + self.lengths[row]].astype("<u4").tobytes()

    def get(self, key: int | None) -> bytes | None:
        """The ids of a document, or None where this shard does not have it."""
        name = str(key).encode()
        slot = self.index.slot(name)
        return self._slice(slot) if slot >= 0 and self.prints[slot] == _fingerprint(name) else None

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """(key, start in the shard, ids) of every document, each found through the index."""
        for row, key in enumerate(self.entries["key"].to_pylist()):
            ids = self.get(key) if row < self.index.size else self._slice(row)
            yield key, int(self.starts[row]), ids


def write_shards(docs: DataFrame, path: str, end_id: int = END_ID, shards: int | None = None,
                 tokenizer_dir: str | None = None, id_file: str = ID_FILE,
                 key: str = "doc_id", text: str = "text") -> None:
    """Write each whole text's ids and the end id to shard files of ascending key ranges.

    ``shards`` defaults to the session's shuffle partitions; a task holds one
    shard in memory, so choose it for shards of some tens of megabytes.  Rows
    without a key come first, rows that repeat one all stay, and missing or
    empty texts are an end id alone.  Texts are sorted before they are encoded:
    they are smaller than their ids, and the sort samples its input.
    """
    count = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = library_encoder(tokenizer_file(id_file, tokenizer_dir))
        end = end_id.to_bytes(4, "little")
        yield (shard_bytes((k, encoder.ids(value) + end) for k, value in rows),)

    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        count, "doc_id").sortWithinPartitions("doc_id", "text")
    map_rows(ordered, kernel, "value binary").select(F.col("value").cast("string")).write.text(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """shard (file), doc_id, shard_start, ids: every document of the shard files."""
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, content in rows:
            for key, start, ids in ShardReader(content).documents():
                yield name, key, start, ids

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_rows(files, kernel, "shard string, doc_id long, shard_start long, ids binary")


def fetch_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """doc_id, ids of a short list of documents, each by one probe of a shard's index."""
    def kernel(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (content,) in rows:
            reader = ShardReader(content)
            for key in keys:
                if (ids := reader.get(key)) is not None:
                    yield key, ids

    files = spark.read.format("binaryFile").load(path).select("content")
    return map_rows(files, kernel, "doc_id long, ids binary")


def document_offsets(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32, shard: each document's place in the whole id stream.

    Only lengths and checksums of the ids are kept on the way.  The running total
    over shards has one row per file.
    """
    sizes = staged(documents.select(
        "shard", "doc_id", "shard_start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token_offsets")
    totals = sizes.groupBy("shard").agg(F.min("doc_id").alias("_first"), F.sum("n_tokens").alias("_n"))
    before = Window.orderBy(F.col("_first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return sizes.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32",
        F.element_at(F.split("shard", "/"), -1).alias("shard"))


def token_shard_offsets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as shards, read them back and report what the files hold."""
    path = work_path(spark, "token_shards")
    write_shards(read_table(spark, data_dir, "documents"), path, tokenizer_dir=tokenizer_dir)
    return document_offsets(read_shards(spark, path))
