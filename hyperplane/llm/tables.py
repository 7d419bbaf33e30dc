"""Helpers that the text operators share: reading tables, staging, row kernels in tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hyperplane.session import table_path, work_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows turned into Python objects at once, and bytes of results gathered before they leave a task.
ROWS_AT_ONCE, BYTES_AT_ONCE = 256, 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    It is computed once, later steps start from the files, and a lost executor
    costs nothing that was written.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII text takes the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, also where ``use`` needs it in a lambda function."""
    return F.get(F.transform(F.array(value), use), 0)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, each with as many underscores in front as it takes for ``df`` to lack it."""
    taken = {name.lower() for name in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to this process's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_rows(df: DataFrame, kernel: Callable[[Iterator[tuple]], Iterable[tuple]],
             schema: str) -> DataFrame:
    """Run ``kernel`` over each partition: an iterator of row tuples in, row tuples out.

    Rows cross between the JVM and Python as Arrow batches; only a few hundred
    at a time are Python objects, so long texts do not add up in memory.  A kernel
    with very many narrow rows may give whole Arrow batches in place of tuples.
    """
    spark_schema = T.StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))

    def pack(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found)
        return pa.record_batch(
            [pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for row in kernel(rows(batches)):
            if isinstance(row, pa.RecordBatch):
                yield row
                continue
            found.append(row)
            size += 64 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
            if size >= BYTES_AT_ONCE:
                yield pack(found)
                found, size = [], 0
        if found:
            yield pack(found)

    return df.mapInArrow(run, spark_schema)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per key and its row count.

    A group may hold a large part of all rows.  Groups of more than one row in
    ``share`` are broadcast, and there are fewer than ``share`` of them; the
    others are small and meet their rows in a shuffle.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * share > total))
    rest = groups.where(F.col(size) * share <= total)
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(rest, key)
    )
