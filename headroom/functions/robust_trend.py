"""A trend line that single extreme values don't move: the median of the slopes between all pairs of points."""

from __future__ import annotations

import numpy as np

CONFIDENCE = 1.96         # standard deviations of the pairs' rank statistic, for a 95 % range
LONGEST = 3650            # days ahead that are looked at


def slopes(days: np.ndarray, values: np.ndarray) -> tuple[float, float, float]:
    """The median slope per day, and the lowest and highest plausible one, for at least two points on different days."""
    n = len(values)
    first, second = np.triu_indices(n, 1)
    every = np.sort((values[second] - values[first]) / (days[second] - days[first]))
    spread = CONFIDENCE * np.sqrt(n * (n - 1) * (2 * n + 5) / 18)
    rank = max(1, int(np.floor((len(every) - spread) / 2)))
    return float(np.median(every)), float(every[rank - 1]), float(every[-rank])


def days_until(days: np.ndarray, values: np.ndarray, slope: float, limit: float) -> int | None:
    """Days after the last one until the line of this slope is above ``limit``; None beyond ``LONGEST`` days."""
    level = np.median(values + slope * (days[-1] - days))
    above = level + slope * np.arange(1, LONGEST + 1) > limit
    return int(above.argmax()) + 1 if above.any() else None
