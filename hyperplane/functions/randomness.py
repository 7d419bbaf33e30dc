"""Keyed pseudo-random draws that do not depend on partitioning or row order.

Each draw is a function of (seed, stream name, key): the first 13 hex digits of
``md5('seed:stream:key')`` give a 52-bit integer m, and the uniform value is
``(m + 0.5) / 2^52`` in (0, 1).  Normals use the Box-Muller transform over two
uniform streams.  The same formula is easy to state in SQL, so results can be
checked by another engine.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2**52)


def uniform(seed: int, stream: str, key: Column) -> Column:
    """Uniform draw in (0, 1) for each key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(stream), key.cast("string"))
    m = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (m + F.lit(0.5)) / F.lit(TWO_52)


def normal(seed: int, stream: str, key: Column) -> Column:
    """Standard normal draw for each key (Box-Muller over streams '<stream>:u1' and ':u2')."""
    u1 = uniform(seed, f"{stream}:u1", key)
    u2 = uniform(seed, f"{stream}:u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_value(seed: int, stream: str, key) -> float:
    """The same uniform draw computed in plain Python (for small tables built on the Spark driver)."""
    digest = hashlib.md5(f"{seed}:{stream}:{key}".encode()).hexdigest()
    return (int(digest[:13], 16) + 0.5) / TWO_52


def normal_value(seed: int, stream: str, key) -> float:
    """The same normal draw computed in plain Python."""
    u1 = uniform_value(seed, f"{stream}:u1", key)
    u2 = uniform_value(seed, f"{stream}:u2", key)
    return math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2)
