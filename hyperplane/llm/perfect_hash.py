"""A minimal perfect hash over byte strings: n known keys get the slots 0..n-1."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Levels of bit arrays; a key's slot is the rank of the first set bit it meets.

    Every level hashes the keys still without a slot into an array twice as long
    as their number.  Keys alone at their position are settled there, the others
    go on to the next level.  A lookup takes under two probes on average.  A key
    that was not in the set may get any slot, so callers keep a fingerprint (or
    the key) per slot and compare.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels, base = [], 0
        for bits in levels:
            slots = np.cumsum(bits, dtype=np.int64) + base - 1
            base += int(bits.sum())
            self.levels.append((len(bits), np.where(bits, slots, -1).astype(np.int32)))
        self.size = base

    @classmethod
    def build(cls, keys: Iterable[bytes]) -> PerfectHash:
        left, levels = list(set(keys)), []
        while left:
            size = 2 * len(left) + 1
            at = np.fromiter((xxh3_64_intdigest(k, len(levels)) % size for k in left),
                             np.int64, len(left))
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = [k for k, settled in zip(left, alone[at]) if not settled]
        return cls(levels)

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 where no level knows it."""
        for level, (size, slots) in enumerate(self.levels):
            found = slots[xxh3_64_intdigest(key, level) % size]
            if found >= 0:
                return int(found)
        return -1

    def to_bytes(self) -> list[bytes]:
        """One packed bit array per level, its length in the first eight bytes."""
        return [size.to_bytes(8, "little") + np.packbits(slots >= 0).tobytes()
                for size, slots in self.levels]

    @classmethod
    def from_bytes(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, np.uint8, offset=8),
                                  count=int.from_bytes(b[:8], "little")).astype(bool)
                    for b in levels])
