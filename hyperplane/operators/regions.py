"""Rows of the plane in nested boxes, so that many models are judged by few of them.

Rows are halved again and again across the longer side of their box.  Models go
down from the box of all rows, and only to the boxes that still matter to them:
a count of errors needs the rows near the model's line, and a sum of losses needs
boxes small enough for the loss to be smooth in them.  What a model costs grows
with the square root of the number of rows in the first case, and hardly at all
in the second.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

import numpy as np

from hyperplane.functions.polynomial import exponents, terms_matrix

# At most this many rows share a smallest box; their count has to fit into 8 bits.
LEAF_ROWS = 64
# Points along a side that stand for the rows of a box, and rows that are worth it.
SIDE, WORTH_POINTS = 12, 288
# Boxes of fewer rows are summed up from their rows, others from their halves.
SUMMED_ROWS = 1 << 11
# A score beyond this has a loss of zero or the score itself, but for 1e-13.
FAR = 30.0
# The loss is smooth between SIDE points if the score stays within STEADY of the middle's, or
# on one side of zero, in a box REACH times as large.
REACH, STEADY = 4.0, 3.0
# Few enough scores to stay in a processor's cache.
_SCORES_AT_ONCE = 1 << 14
_NODES = np.cos(np.pi * (np.arange(SIDE) + 0.5) / SIDE)
_AT_NODES = np.cos(np.arange(SIDE)[:, None] * np.arccos(_NODES)) * np.where(np.arange(SIDE) == 0, 1, 2)[:, None] / SIDE


class Regions:
    """Nested boxes of rows; boxes ``2 * i`` and ``2 * i + 1`` of a level make up box ``i`` of the one above."""

    def __init__(self, x1: np.ndarray, x2: np.ndarray, label: np.ndarray):
        n = len(label)
        self.depth = max(0, int(np.ceil(np.log2(n / LEAF_ROWS))))
        fill = -n % (1 << self.depth)
        x1, x2 = (np.append(x, np.repeat(x[-1:], fill))[None] for x in (x1, x2))
        label = np.append(label, np.full(fill, -1)).astype(np.int8)[None]  # -1 counts for nothing
        self.bounds = []
        for level in range(self.depth + 1):
            low1, high1, low2, high2 = box = x1.min(1), x1.max(1), x2.min(1), x2.max(1)
            self.bounds.append(np.stack(box, axis=1))
            if level == self.depth:
                order = np.argsort(-label, axis=1, kind="stable")
            else:
                across = np.where((high1 / 2 - low1 / 2 >= high2 / 2 - low2 / 2)[:, None], x1, x2)
                order = np.argpartition(across, x1.shape[1] // 2, axis=1)
            x1, x2, label = (np.take_along_axis(v, order, 1) for v in (x1, x2, label))
            if level < self.depth:
                x1, x2, label = (v.reshape(len(v) * 2, -1) for v in (x1, x2, label))
        self.x1, self.x2, self.label = x1.ravel(), x2.ravel(), label.ravel()
        counts = [np.stack([(label == 0).sum(1), (label == 1).sum(1)], axis=1)]
        while len(counts) <= self.depth:
            counts.append(counts[-1].reshape(-1, 2, 2).sum(1))
        self.counts = counts[::-1]  # per level and box: rows of label 0 and of label 1
        self._points, self._sums = {}, {}

    def rows(self, level: int, box: int) -> slice:
        size = len(self.label) >> level
        return slice(box * size, (box + 1) * size)

    def labelled(self, level: int, box: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """x1, x2 and the weights (for label 0 and label 1) of a box's rows."""
        own = self.rows(level, box)
        return self.x1[own], self.x2[own], np.stack([self.label[own] == 0, self.label[own] == 1]).astype(float)

    def points(self, level: int, box: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weighted points on which any smooth function has the same sum as on the box's rows."""
        if (level, box) not in self._points:
            if len(self.label) >> level < SUMMED_ROWS or level == self.depth:
                x1, x2, weight = self.labelled(level, box)
            else:
                halves = [self.points(level + 1, 2 * box + side) for side in (0, 1)]
                x1, x2, weight = (np.concatenate(v, axis=-1) for v in zip(*halves))
            low1, high1, low2, high2 = self.bounds[level][box]
            nodes1, share1 = _interpolation(x1, low1, high1)
            nodes2, share2 = _interpolation(x2, low2, high2)
            spread = np.stack([(share1 * w) @ share2.T for w in weight])
            self._points[level, box] = np.repeat(nodes1, SIDE), np.tile(nodes2, SIDE), spread.reshape(2, -1)
        return self._points[level, box]

    def term_sums(self, level: int, box: int, power: int | None) -> np.ndarray:
        """Sums of the terms over the box's rows of label 0 and of label 1."""
        if (level, box) not in self._sums:
            if len(self.label) >> level < SUMMED_ROWS or level == self.depth:
                x1, x2, weight = self.labelled(level, box)
                self._sums[level, box] = weight @ terms(x1, x2, power)
            else:
                self._sums[level, box] = sum(self.term_sums(level + 1, 2 * box + side, power) for side in (0, 1))
        return self._sums[level, box]

    def descend(self, n_models: int, settle: Callable) -> None:
        """Call ``settle(level, box, models)`` from the largest box down, with the models that it returned above."""
        waiting = [(0, 0, np.arange(n_models))]
        while waiting:
            level, box, models = waiting.pop()
            left = settle(level, box, models)
            if len(left) and level < self.depth:
                waiting += [(level + 1, 2 * box, left), (level + 1, 2 * box + 1, left)]


def terms(x1: np.ndarray, x2: np.ndarray, power: int | None) -> np.ndarray:
    """What a model's weights are multiplied with: the features, or their terms up to a power without the constant."""
    return np.stack([x1, x2], axis=1) if power is None else terms_matrix(x1, x2, power)[:, 1:]


def _recentred(power: int) -> Callable:
    """A function of a point that gives the matrix which turns weights into those of terms counted from there."""
    i, j = np.array(exponents(power)[1:]).T
    ways = np.array([[comb(n, k) for k in range(power + 1)] for n in range(power + 1)], dtype=float)
    ways = ways[i[:, None], i] * ways[j[:, None], j]
    up1, up2 = np.maximum(i[:, None] - i, 0), np.maximum(j[:, None] - j, 0)
    return lambda c1, c2: ways * (c1 ** np.arange(power + 1.0))[up1] * (c2 ** np.arange(power + 1.0))[up2]


def _interpolation(x: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Chebyshev nodes from ``low`` to ``high``, and the share that each has in a value at each ``x``."""
    middle, half = low / 2 + high / 2, high / 2 - low / 2
    t = np.clip((x - middle) / half, -1, 1) if half > 0 else np.zeros(len(x))
    before, now = np.ones(len(t)), t
    powers = np.empty((SIDE, len(t)))
    for k in range(SIDE):
        powers[k] = before
        before, now = now, 2 * t * now - before
    return middle + half * _NODES, _AT_NODES.T @ powers


def sign_errors(x1: np.ndarray, x2: np.ndarray, y: np.ndarray, intercepts: np.ndarray,
                weights: np.ndarray) -> np.ndarray:
    """How many rows each model gets wrong under the sign rule.

    A score, as it is rounded, never falls when w1*x1 or w2*x2 rises, so the
    corners of a box bound the scores of its rows.  Where a model's line passes a
    box by, the box's label counts say all; only rows of the smallest boxes that
    the line crosses are scored.
    """
    regions = Regions(x1, x2, y)
    errors = np.zeros(len(intercepts), np.int64)
    weights1, weights2 = np.ascontiguousarray(weights.T)

    def settle(level: int, box: int, models: np.ndarray) -> np.ndarray:
        b, w1, w2 = intercepts[models], weights1[models], weights2[models]
        low1, high1, low2, high2 = regions.bounds[level][box]
        zeros, ones = regions.counts[level][box]
        # z = (intercept + w1*x1) + w2*x2, summed in the same order as the SQL form
        a, c, d, e = w1 * low1, w1 * high1, w2 * low2, w2 * high2
        negative = np.maximum(a, c) + b + np.maximum(d, e) <= 0
        positive = np.minimum(a, c) + b + np.minimum(d, e) > 0
        errors[models] += negative * ones + positive * zeros
        crossing = ~(negative | positive)
        if level == regions.depth:
            own = regions.rows(level, box)
            a1, a2 = regions.x1[own, None][:ones + zeros], regions.x2[own, None][:ones + zeros]
            some = np.flatnonzero(crossing)
            for start in range(0, len(some), _SCORES_AT_ONCE // LEAF_ROWS):
                k = some[start:start + _SCORES_AT_ONCE // LEAF_ROWS]
                z = a1 * w1[k] + b[k] + a2 * w2[k]
                wrong = np.concatenate([z[:ones] <= 0, z[ones:] > 0])
                errors[models[k]] += wrong.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return models[crossing]

    with np.errstate(over="ignore", invalid="ignore"):
        regions.descend(len(intercepts), settle)
    return errors


def _weighted_loss(t: np.ndarray, weight: np.ndarray, intercepts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed loss on points with terms ``t``, which count ``weight[0]`` times with label 0 and ``weight[1]`` times with 1."""
    found = np.empty(len(intercepts))
    both = weight.sum(axis=0)
    for start in range(0, len(intercepts), _SCORES_AT_ONCE // len(t)):
        some = slice(start, start + _SCORES_AT_ONCE // len(t))
        z = t @ weights[some].T
        z += intercepts[some]
        # ln(1 + e^z) = max(z, 0) + ln(1 + e^-|z|), and ln(1 + e^-z) is smaller by z
        above = np.maximum(z, 0)
        found[some] = weight[0] @ above
        found[some] += weight[1] @ np.subtract(above, z, out=above)
        np.negative(np.abs(z, out=z), out=z)
        found[some] += both @ np.log1p(np.exp(z, out=z), out=z)
    return found


def logistic_losses(x1: np.ndarray, x2: np.ndarray, y: np.ndarray, intercepts: np.ndarray,
                    weights: np.ndarray, power: int | None = None) -> np.ndarray:
    """Summed logistic loss ln(1 + e^z) - y*z of each model, all of the same ``power``.

    Where all scores of a box are far from zero, the loss is linear in the terms,
    and their sums give it.  Where the score changes little across a box, a few
    weighted points stand for its rows.  Only the rest is scored row by row.
    """
    regions = Regions(x1, x2, y)
    losses = np.zeros(len(intercepts))
    recentred = None if power is None else _recentred(power)

    def settle(level: int, box: int, models: np.ndarray) -> np.ndarray:
        n_rows = len(regions.label) >> level
        b, w = intercepts[models], weights[models]
        if level < regions.depth or n_rows * len(models) > _SCORES_AT_ONCE:
            low1, high1, low2, high2 = regions.bounds[level][box]
            middle, half = (low1 / 2 + high1 / 2, low2 / 2 + high2 / 2), np.array([high1 / 2 - low1 / 2, high2 / 2 - low2 / 2])
            z = w @ terms(*np.array(middle)[:, None], power)[0] + b
            # How far scores can get from the middle's within the box, and in one REACH times as large.
            near, wide = terms(*np.outer(half, [1, REACH]), power) @ np.abs(w if power is None else w @ recentred(*middle)).T
            far = np.abs(z) - near > FAR
            if far.any():
                zeros, ones = regions.term_sums(level, box, power)
                n_zeros, n_ones = regions.counts[level][box]
                losses[models[far]] += np.where(z[far] > 0, w[far] @ zeros + b[far] * n_zeros,
                                                -(w[far] @ ones + b[far] * n_ones))
            smooth = ~far & (wide < np.maximum(STEADY, np.abs(z))) & (n_rows >= WORTH_POINTS)
            if smooth.any():
                p1, p2, weight = regions.points(level, box)
                losses[models[smooth]] += _weighted_loss(terms(p1, p2, power), weight, b[smooth], w[smooth])
            left = ~(far | smooth)
            models, b, w = models[left], b[left], w[left]
        if level == regions.depth and len(models):
            r1, r2, weight = regions.labelled(level, box)
            losses[models] += _weighted_loss(terms(r1, r2, power), weight, b, w)
        return models

    with np.errstate(over="ignore", invalid="ignore"):
        regions.descend(len(intercepts), settle)
    return losses
