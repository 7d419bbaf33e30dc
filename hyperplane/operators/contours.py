"""Contour lines of polynomial models as line segments.

The model is scored on a grid.  Within a cell the contour runs between the sides
that it crosses, at the places where the score, interpolated along the side,
equals the level.  Models are spread over tasks; each returns only its segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hyperplane.functions.polynomial import terms_matrix

_SCHEMA = ("model_id long, level double, i int, j int, side_a int, side_b int, "
           "x1_a double, x2_a double, x1_b double, x2_b double")
# The corners of a cell, as steps along x1 and x2, and the corners where each side starts and ends.
# Side 0 has the lower x1, 1 the lower x2, 2 the upper x1, 3 the upper x2.
CORNERS = ((0, 0), (1, 0), (1, 1), (0, 1))
SIDES = ((0, 3), (0, 1), (1, 2), (3, 2))
# The two sides that meet in each corner.
AT_CORNER = ((0, 1), (1, 2), (2, 3), (0, 3))


def cell_segments(z: np.ndarray, grid1: np.ndarray, grid2: np.ndarray, level: float) -> pd.DataFrame:
    """i, j, side_a, side_b and both end points of the contour of ``z`` (x1 down, x2 across) in each cell.

    A corner is high when its score is at least ``level``.  Where all four sides
    are crossed, two segments cut off the low corners if the mean of the corners
    is high, else the high ones.
    """
    rows, columns = z.shape[0] - 1, z.shape[1] - 1
    i, j = (v.ravel() for v in np.indices((rows, columns)))
    corner = np.stack([z[i + a, j + b] for a, b in CORNERS])
    x1, x2 = (np.stack([g[k + step[axis]] for step in CORNERS]) for axis, (g, k) in enumerate(((grid1, i), (grid2, j))))
    high = corner >= level
    crossed = np.stack([high[a] != high[b] for a, b in SIDES])
    with np.errstate(divide="ignore", invalid="ignore"):
        along = np.stack([(level - corner[a]) / (corner[b] - corner[a]) for a, b in SIDES])
        at1, at2 = (np.stack([x[a] + t * (x[b] - x[a]) for t, (a, b) in zip(along, SIDES)]) for x in (x1, x2))
    times, saddle_high = crossed.sum(axis=0), corner.mean(axis=0) >= level
    found = []

    def add(cells: np.ndarray, a: int, b: int) -> None:
        found.append(pd.DataFrame({"i": i[cells], "j": j[cells], "side_a": a, "side_b": b, "x1_a": at1[a][cells],
                                   "x2_a": at2[a][cells], "x1_b": at1[b][cells], "x2_b": at2[b][cells]}))

    for a in range(4):
        for b in range(a + 1, 4):
            add((times == 2) & crossed[a] & crossed[b], a, b)
    for k, (a, b) in enumerate(AT_CORNER):
        add((times == 4) & (high[k] != saddle_high), a, b)
    return pd.concat(found)


def contour_segments(models: DataFrame, bounds: list[tuple[float, float]], levels=(0.0, 0.01),
                     resolution: int = 50) -> DataFrame:
    """The segments of every model's contour at every level, over a grid spanning ``bounds``.

    ``models`` has model_id, power, intercept and weights in the library's term order.
    """
    grid1, grid2 = (np.linspace(lo, hi, resolution) for lo, hi in bounds)
    names = [field.split()[0] for field in _SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        power, terms = None, None
        for batch in batches:
            for model in batch.sort_values("power").itertuples():
                if model.power != power:
                    power = model.power
                    terms = terms_matrix(np.repeat(grid1, resolution), np.tile(grid2, resolution), int(power))
                z = (terms @ np.append(model.intercept, model.weights)).reshape(resolution, resolution)
                for level in levels:
                    yield cell_segments(z, grid1, grid2, level).assign(model_id=model.model_id, level=float(level))[names]

    spread = models.select("model_id", "power", "intercept", "weights").repartition(
        models.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, _SCHEMA)
