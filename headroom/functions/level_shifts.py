"""Exact search for the points where a series moves to a new level."""

from __future__ import annotations

import numpy as np

SHORTEST = 14             # points of a run at least
PENALTY = 3.0             # price of a cut, times the log of the length and the noise
TIE_TOLERANCE = 1e-9      # relative cost difference treated as a tie


def cuts(z: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """First positions of all runs but the first, at the smallest cost.

    The cost is the squared distance of all points to their run's mean, plus the
    penalty per cut.  Of equally good solutions one with fewer cuts wins, then the
    one whose first different cut is earlier.  Short and constant series have none.
    """
    n = len(z)
    if n < 2 * shortest or not np.any(np.diff(z)):
        return []
    price = penalty * np.log(n) * np.mean(np.diff(z) ** 2) / 2
    z = z - z.mean()
    sums, squares = np.append(0.0, np.cumsum(z)), np.append(0.0, np.cumsum(z * z))
    # Best cost of what follows each position, its number of cuts, and the next cut (n: none).
    cost, number, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    for s in range(n - shortest, -1, -1):
        ends = np.append(np.arange(s + shortest, n - shortest + 1), n)
        runs = np.maximum(squares[ends] - squares[s] - (sums[ends] - sums[s]) ** 2 / (ends - s), 0)
        total = runs + np.append(cost[ends[:-1]] + price, 0.0)
        count = np.append(number[ends[:-1]] + 1, 0)
        tied = np.flatnonzero(total <= total.min() * (1 + TIE_TOLERANCE))
        best = tied[np.argmin(count[tied])]
        cost[s], number[s], following[s] = total[best], count[best], ends[best]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found
