"""Cutting a series where its level changes for good."""

from __future__ import annotations

import numpy as np


def level_cuts(levels: np.ndarray, shortest: int = 5) -> tuple[int, ...]:
    """Where new segments start in the cheapest cutting of a series.

    A cutting costs the squared deviations from each segment's mean, and for
    every cut 2 v ln(n), v being half the mean squared step between neighbours,
    which estimates the noise whatever the level.  Ties go to fewer cuts, then
    to earlier ones.  Segments hold ``shortest`` values at least.
    """
    n = len(levels)
    if n < 2 * shortest:
        return ()
    x = levels - levels.mean()
    price = np.mean(np.diff(x) ** 2) * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    slack = 1e-9 * squares[-1]
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    for stop in range(shortest, n + 1):
        start = np.arange(0, stop - shortest + 1)
        within = squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start)
        total = cost[start] + within + np.where(start > 0, price, 0.0)
        tied = np.flatnonzero(total <= total.min() + slack)
        cuts[stop] = min(((*cuts[s], int(s)) if s else () for s in tied), key=lambda c: (len(c), c))
        cost[stop] = total.min()
    return cuts[n]
