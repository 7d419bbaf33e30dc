"""Text folding used to read labels and categories typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts; the last one is U+3000.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

_NON_ASCII = "[^\\x00-\\x7F]"


def nfkc(col: Column) -> Column:
    """Unicode NFKC normal form, computed on the JVM with the ICU library Spark ships.

    ASCII text is already in NFKC form, so only strings with other characters
    pay for the normaliser call.  Null stays null.
    """
    normalised = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(True)
    )
    return F.when(col.rlike(_NON_ASCII), normalised).otherwise(col)


def strip_whitespace(col: Column) -> Column:
    """Remove surrounding white space of every kind (tabs, newlines, carriage returns...)."""
    return F.trim(col, F.lit(WHITESPACE))


def fold(col: Column) -> Column:
    """NFKC-fold, strip surrounding white space and lower-case."""
    return F.lower(strip_whitespace(nfkc(col)))
