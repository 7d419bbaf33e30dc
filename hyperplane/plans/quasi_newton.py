"""Minimising a smooth cost with many coefficients (limited-memory BFGS).

Newton's method sends a matrix of terms x terms numbers per task; here a pass
returns the gradient alone, and the curvature is learnt from the last few steps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from hyperplane.functions.polynomial import n_terms
from hyperplane.plans.descent import gradient_pass
from hyperplane.plans.logistic import prepared_input


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, tol: float = 1e-9,
             max_passes: int = 1000, memory: int = 20, curvature: np.ndarray | None = None,
             ) -> tuple[np.ndarray, float, np.ndarray]:
    """The minimum of a convex function, its cost and gradient there.

    ``evaluate`` returns cost and gradient at a point and is called once per step,
    more often only where a step is too long.  ``curvature`` estimates the second
    derivative of each coefficient, which helps where they differ much.  Stops
    when no entry of the gradient exceeds ``tol``, or when rounding hides any
    further descent.
    """
    theta, history = np.array(start, dtype=float), deque(maxlen=memory)
    (cost, gradient), passes = evaluate(theta), 1
    while np.max(np.abs(gradient)) > tol and passes < max_passes:
        direction, used = -gradient, []
        for moved, change in reversed(history):
            share = moved @ direction / (moved @ change)
            direction = direction - share * change
            used.append(share)
        if curvature is not None:
            direction = direction / curvature
        elif history:
            moved, change = history[-1]
            direction = direction * (moved @ change) / (change @ change)
        for (moved, change), share in zip(history, reversed(used)):
            direction = direction + moved * (share - change @ direction / (moved @ change))
        slope = gradient @ direction
        length = 1.0 if history or curvature is not None else min(1.0, 1.0 / np.linalg.norm(gradient))
        while True:
            there = theta + length * direction
            new_cost, new_gradient = evaluate(there)
            passes += 1
            # Near the minimum, differences in cost drown in rounding; a smaller gradient shows progress then.
            close = abs(new_cost - cost) <= 1e-13 * abs(cost) and np.linalg.norm(new_gradient) < np.linalg.norm(gradient)
            if new_cost <= cost + 1e-4 * length * slope or close:
                break
            if length < 1e-10 or passes >= max_passes:
                return theta, cost, gradient
            excess = new_cost - cost - length * slope
            length *= min(0.5, max(0.1, -slope * length / (2 * excess)))
        moved, change = there - theta, new_gradient - gradient
        if moved @ change > 1e-12 * np.linalg.norm(moved) * np.linalg.norm(change):
            history.append((moved, change))
        theta, cost, gradient = there, new_cost, new_gradient
    return theta, cost, gradient


def fit_quasi_newton_l2(rows: DataFrame, lam: float, power: int | None = None, features: str | None = None,
                        tol: float = 1e-9, max_passes: int = 1000) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise mean logistic loss + lam * (sum of squared non-constant coefficients) / n.

    ``rows`` has label and x1 and x2, or a ``features`` array of any width.
    Returns coefficients, cost and gradient.
    """
    data = prepared_input(rows, features=features)
    try:
        d = len(rows.select(features).first()[0]) + 1 if features else 3 if power is None else n_terms(power)
        free, partitions = np.arange(d) > 0, data.rdd.getNumPartitions()

        def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray]:
            gradient, loss, n, _ = gradient_pass(data, theta[None, :], power, partitions=partitions)
            penalised = theta * free
            return (float(loss[0] + lam * penalised @ penalised) / n[0], (gradient[0] + 2 * lam * penalised) / n[0])

        return minimise(evaluate, np.zeros(d), tol, max_passes)
    finally:
        data.unpersist()
