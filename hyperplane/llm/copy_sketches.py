"""Telling near copies apart by small sketches, where copies must not count twice as evidence.

A sketch is a byte for each value of the text's SuperMinHash signature, and the
keys of the signature's bands.  Texts that share a band are compared, byte by
byte, with the first text of that band; the share of equal bytes estimates how
many shingles they have in common, to a few percent.  No text is moved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperplane.llm.components import connected_components
from hyperplane.llm.near_dedup import band_keys
from hyperplane.llm.shingles import mix, shingle_set, superminhash
from hyperplane.llm.tables import staged

SLOTS = 140


def sketch_texts(texts: list[str | None], band_rows: int) -> list[tuple[bytes, list[int]]]:
    """The bytes and band keys of each text; a text without words has neither.

    ``band_rows`` signature values make a band: the fewer, the less alike texts
    can be that still share one (7 for 80 percent, 3 for 50).
    """
    sets = [shingle_set(text) for text in texts]
    signatures = superminhash(sets, SLOTS)
    bands = SLOTS // band_rows
    keys = band_keys(np.ascontiguousarray(signatures[:, :bands * band_rows]), bands)
    marks = (mix(signatures.view(np.uint64)) & np.uint64(255)).astype(np.uint8)
    return [(mark.tobytes(), key.tolist()) if len(own) else (b"", []) for own, mark, key in zip(sets, marks, keys)]


def _percent_alike(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([100 * np.mean(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) for x, y in zip(a, b)],
                     dtype=float)


def copy_groups(texts: DataFrame, percent: int) -> DataFrame:
    """text_key, copy_group: texts with ``percent`` of their shingles in common, or joined by such texts, share a group.

    ``texts`` has text_key, marks and bands; rows that repeat a text_key are one text.
    """
    texts = staged(texts.groupBy("text_key").agg(F.first("marks").alias("marks"), F.first("bands").alias("bands")), "copy_sketches")
    banded = texts.select("text_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("text_key").alias("hub"), F.max("text_key").alias("last")).where("hub < last")
    pairs = banded.join(hubs, "band").where("text_key != hub").select("text_key", "hub").distinct()
    marks = texts.select("text_key", "marks")
    percent_alike = F.pandas_udf(_percent_alike, "double")
    alike = pairs.join(marks, "text_key").join(marks.toDF("hub", "hub_marks"), "hub").where(
        percent_alike("marks", "hub_marks") >= percent)
    groups = connected_components(alike.select(F.col("text_key").alias("a"), F.col("hub").alias("b")))
    return texts.select("text_key").join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", F.coalesce("component", "text_key").alias("copy_group"))
