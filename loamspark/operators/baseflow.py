"""Recursive digital filter for baseflow separation (Lyne and Hollick).

One pass over a series ``x`` is::

    b[1] = x[1]
    b[i] = min(x[i], a * b[i-1] + (1 - a) / 2 * (x[i] + x[i-1]))

Passes alternate direction (forward, backward, forward, ...), each running
on the previous pass's result; baseflow is the last pass and quickflow is
flow minus baseflow.  The clamp makes each step depend on the previous
result, so the filter is evaluated per series inside a grouped pandas
function: Spark shuffles the rows of one series to one task and runs the
series in day order with NumPy.  A daily series holds one row per calendar
day, so a group is bounded by the length of the record, not by data volume.
"""

from __future__ import annotations

import numpy as np

DEFAULT_ALPHA = 0.925
DEFAULT_PASSES = 3


def filter_pass(x: np.ndarray, alpha: float) -> np.ndarray:
    """One forward pass of the clamped recursive filter."""
    n = len(x)
    b = np.empty(n, dtype="float64")
    if n == 0:
        return b
    half = (1.0 - alpha) / 2.0
    b[0] = x[0]
    prev_b = x[0]
    prev_x = x[0]
    for i in range(1, n):
        xi = x[i]
        cand = alpha * prev_b + half * (xi + prev_x)
        prev_b = xi if xi < cand else cand
        b[i] = prev_b
        prev_x = xi
    return b


def baseflow(x: np.ndarray, alpha: float = DEFAULT_ALPHA, passes: int = DEFAULT_PASSES) -> np.ndarray:
    """Baseflow after ``passes`` alternating passes over the day-ordered series ``x``."""
    b = np.asarray(x, dtype="float64")
    for k in range(passes):
        if k % 2 == 0:
            b = filter_pass(b, alpha)
        else:
            b = filter_pass(b[::-1], alpha)[::-1]
    return b
