"""Splitting text into pre-tokens, and encoding each distinct pre-token once.

Byte-level BPE never merges across pre-tokens, so the ids of a text are the ids
of its pre-tokens in a row.  Natural text repeats its words, and a dictionary
from pre-token to encoded ids does most of the work of a tokenizer.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Characters with the Unicode property White_Space, as a character class.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def _category(letter: str, last: int) -> str:
    """All characters of a general category up to ``last``, as ranges of a character class."""
    points = np.array([unicodedata.category(chr(i))[0] == letter for i in range(last + 1)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], points, [False]]).astype(np.int8)))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


@lru_cache(maxsize=2)
def pretoken_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Contractions, words, numbers, punctuation runs and white space, each with one space before.

    The pattern is right for texts without characters beyond ``last``.
    """
    letter, number = _category("L", last), _category("N", last)
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


def split_pretokens(text: str) -> list[str]:
    """The pre-tokens of a text; Latin-1 texts take a pattern with short classes, several times faster."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return pretoken_pattern().findall(text)
    return pretoken_pattern(0xFF).findall(text)


def byte_alphabet() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: b for b in visible} | {b: 0x100 + i for i, b in enumerate(hidden)}


class PretokenEncoder(dict):
    """Pre-token -> its ids as little-endian unsigned 32-bit integers.

    ``encode`` gives the ids of one pre-token.  The dictionary starts anew at
    ``limit`` entries and keeps no very long ones, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], limit: int = 1_000_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece), "<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; a missing text has none."""
        return b"".join(map(self.__getitem__, split_pretokens(text or "")))


@lru_cache(maxsize=2)
def library_encoder(path: str) -> PretokenEncoder:
    """Ids as the tokenizers library gives them for a byte-level BPE file.

    One encoder serves all tasks of a Python worker.  Pre-tokens go straight to
    the library's BPE model, so special tokens are neither added nor recognised:
    their names in a text are ordinary text.
    """
    model, alphabet = Tokenizer.from_file(path).model, byte_alphabet()

    def encode(piece: str) -> list[int]:
        letters = piece.encode("utf-8", "replace").decode("latin-1").translate(alphabet)
        return [token.id for token in model.tokenize(letters)]

    return PretokenEncoder(encode)
