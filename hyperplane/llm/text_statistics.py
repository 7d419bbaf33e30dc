"""Counts over the words and lines of one text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from hyperplane.llm.shingles import mix

ASCII_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"


class TextCounts(NamedTuple):
    n_words: int  # words are runs of anything but ASCII white space
    word_chars: int
    n_symbols: int
    n_dup_lines: int  # lines with a word that equal an earlier line
    n_repeat_words: int  # words in 3-word windows that the text has twice or more


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """How many words lie in windows of ``width`` words that occur more than once."""
    if len(words) <= width:
        return 0
    windows = words[:len(words) - width + 1]
    for i in range(1, width):
        windows = mix(windows) + words[i:len(words) - width + 1 + i]
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    for i in range(width):
        inside[i:len(words) - width + 1 + i] |= count[which] > 1
    return int(inside.sum())


def count_text(text: str, lines: list[list[bytes]]) -> TextCounts:
    """``lines`` has the words of each line of ``text``."""
    words = [w for line in lines for w in line]
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    filled = [line for line, own in zip(text.split("\n"), lines) if own]
    return TextCounts(
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated_words(hashes),
    )


def line_words(text: str) -> list[list[bytes]]:
    return [line.split() for line in text.encode("utf-8", "replace").split(b"\n")]
