"""Polynomial terms of two features in the library's fixed order.

Term order: for i = 0..p and j = 0..i, the monomial x1^(i-j) * x2^j.  Term 0 is
the constant 1 (0^0 counts as 1), so power p has (p+1)(p+2)/2 terms; for
(2, 3) at power 2 the terms are [1, 2, 3, 4, 6, 9].  A stored polynomial model
keeps the constant's coefficient as its intercept and the other terms' as
``weights``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def n_terms(power: int) -> int:
    """Number of terms including the constant."""
    return (power + 1) * (power + 2) // 2


def exponents(power: int) -> list[tuple[int, int]]:
    """(power of x1, power of x2) for each term, in order."""
    return [(i - j, j) for i in range(power + 1) for j in range(i + 1)]


def terms_expr(x1: Column, x2: Column, power: int) -> Column:
    """Array of all terms, constant first, as one JVM higher-order expression."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(power)),
            lambda i: F.transform(
                F.sequence(F.lit(0), i),
                lambda j: F.pow(x1, i - j) * F.pow(x2, j),
            ),
        )
    )


def terms_matrix(x1: np.ndarray, x2: np.ndarray, power: int) -> np.ndarray:
    """The same terms for a batch of rows, as an (n, terms) float64 matrix."""
    steps = np.arange(power + 1, dtype=float)
    p1 = np.power(x1[:, None], steps)
    p2 = np.power(x2[:, None], steps)
    exps = exponents(power)
    a = np.array([e[0] for e in exps])
    b = np.array([e[1] for e in exps])
    return p1[:, a] * p2[:, b]
