"""Word shingles of texts, and their SuperMinHash signatures.

Words are maximal runs of anything but ASCII white space, with A-Z in lower
case.  A shingle is a run of five words, held as a 64-bit hash; a shorter text is
one shingle, a text without words has none.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MIX, STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
MIX_2, S30, S27, S31 = np.uint64(0x94D049BB133111EB), np.uint64(30), np.uint64(27), np.uint64(31)


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads 64-bit values evenly."""
    x = (x ^ (x >> S30)) * MIX
    x = (x ^ (x >> S27)) * MIX_2
    return x ^ (x >> S31)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = mix(shingles + STEP + words[i:len(words) - width + 1 + i])
    return np.unique(shingles)


def superminhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; sets agree in a slot with their Jaccard similarity.

    An element enters slot p_j with the value j + r_j for j = 0, 1, ..., where p
    is a random permutation of the slots and r_j a fraction, both drawn from the
    element; a slot keeps its smallest value.  All elements take step j together.
    Once no slot of a set exceeds j + 1 later steps cannot change it and it
    stops, for long texts after a step or two.
    """
    signature = np.full((len(sets), slots), np.inf)
    active = np.arange(len(sets))
    owner = np.repeat(active, [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    swaps: list[np.ndarray] = []
    for j in range(slots):
        draw = mix(elements + np.uint64((j + 1) * int(STEP) % 2**64))
        # Step j of a Fisher-Yates shuffle swaps position j with this one.
        position = j + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots - j)).astype(np.int64)
        slot = position.copy()
        for i in range(j - 1, -1, -1):
            slot[slot == swaps[i]] = i  # what that swap moved here stood at i before
        np.minimum.at(signature, (owner, slot), j + (draw >> np.uint64(32)) / 2.0**32)
        open_sets = signature.max(axis=1) > j + 1
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            owner, elements = owner[going], elements[going]
            swaps = [s[going] for s in swaps]
            position = position[going]
        swaps.append(position)
    return signature
