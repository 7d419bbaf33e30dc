"""Arrow batch helpers for the NumPy kernels that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows handled at a time by a kernel, bounding the temporary matrices it builds
# (rows x models or rows x terms) whatever batch size Spark hands over.
ROWS_PER_CHUNK = 8192


def row_chunks(batches, rows: int = ROWS_PER_CHUNK):
    """Non-empty slices of at most ``rows`` rows from an iterator of Arrow record batches."""
    for whole in batches:
        for start in range(0, whole.num_rows, rows):
            piece = whole.slice(start, rows)
            if piece.num_rows:
                yield piece


# Rows that are packed into one, few enough for small tables to be spread over several tasks.
ROWS_PER_PACK = 1000


def pack_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with many in one: ``n_rows``, and under each column's name all its values as bytes.

    Columns hold doubles, arrays of doubles or longs.  Tasks that read the rows
    again and again get whole NumPy arrays from :func:`packed_chunks`, where Spark
    would otherwise convert every single value each time.
    """
    def values(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
            column = column.flatten()
        return column.to_numpy(zero_copy_only=False).astype(np.int64 if pa.types.is_integer(column.type) else float)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = list(row_chunks([batch], ROWS_PER_PACK))
            yield pa.record_batch(
                [pa.array([piece.num_rows for piece in pieces], pa.int64()),
                 *(pa.array([values(piece.column(i)).tobytes() for piece in pieces], pa.binary())
                   for i in range(batch.num_columns))], names=["n_rows", *batch.schema.names])

    return rows.mapInArrow(pack, ", ".join(["n_rows long", *(f"`{name}` binary" for name in rows.columns)]))


def packed_chunks(batches, kinds: list[type], rows: int = ROWS_PER_CHUNK) -> Iterator[list[np.ndarray]]:
    """The columns of packed rows as arrays of ``kinds`` (float or int), at most ``rows`` rows at a time."""
    for batch in batches:
        n = sum(batch.column(0).to_pylist())
        if n:
            whole = [np.frombuffer(b"".join(value.as_buffer() for value in column), np.int64 if kind is int else float)
                     for column, kind in zip(batch.columns[1:], kinds, strict=True)]
            whole = [column if len(column) == n else column.reshape(n, -1) for column in whole]
            for start in range(0, n, rows):
                yield [column[start:start + rows] for column in whole]
