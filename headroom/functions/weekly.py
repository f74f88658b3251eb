"""Exponential smoothing of daily series with a weekly pattern.

A point's expected value is the level plus its weekday's effect.  Its error ``e``
then moves the level by ``a * e`` and that effect by ``g * e``.
"""

from __future__ import annotations

import numpy as np

# Tried pairs of a and g in steps of 0.02, preferred ones first: larger a, then smaller g.
RATES = np.array([(a, g) for a in range(50, 0, -1) for g in range(0, 51 - a)]) / 50
BATCH = 16                # series fitted together
TIE_TOLERANCE = 1e-9      # relative difference of squared errors treated as a tie
EXACT_FIT = 1e-20         # errors below this share of the values' squares are zero but for rounding


def smooth(series: list[np.ndarray], weekdays: list[np.ndarray], a: np.ndarray, g: np.ndarray,
           ends: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Run series, ordered from the longest to the shortest, with rates ``a`` and ``g`` (series x rates).

    Returns the last levels, the last effects (weekday x series x rates) and for
    every array in ``ends`` the sums of squared errors before these positions.
    """
    lengths = np.array([len(y) for y in series])
    values, days = np.zeros((2, len(series), lengths[0]))
    for row, day, y, w in zip(values, days, series, weekdays):
        row[:len(y)], day[:len(y)] = y, w
    days = days.astype(int)
    level = np.repeat(values[:, :1], a.shape[1], axis=1)
    effects, total = np.zeros((7, *level.shape)), np.zeros_like(level)
    sums = [np.zeros_like(level) for _ in ends]
    for t in range(lengths[0]):
        for found, end in zip(sums, ends):
            found[end == t] = total[end == t]
        n = int(np.sum(lengths > t))
        rows = np.arange(n)
        effect = effects[days[:n, t], rows]
        e = values[:n, t, None] - level[:n] - effect
        total[:n] += e * e
        level[:n] += a[:n] * e
        effects[days[:n, t], rows] = effect + g[:n] * e
    for found, end in zip(sums, ends):
        found[end == lengths[0]] = total[end == lengths[0]]
    return level, effects, sums


def forecast_many(series: list[np.ndarray], weekdays: list[np.ndarray], train: np.ndarray, horizon: int) -> tuple[list, list]:
    """Forecasts of every series, and the root mean squared error after its first ``train`` points.

    ``weekdays`` are 0 to 6.  Rates are chosen by the smallest sum of squared
    errors over the whole series for the forecast, and over its first ``train``
    points for the error, which is None without a point before or after them.
    """
    forecasts: list = [None] * len(series)
    errors: list = [None] * len(series)
    order = sorted(range(len(series)), key=lambda i: -len(series[i]))
    for start in range(0, len(order), BATCH):
        part = order[start:start + BATCH]
        ys, ws = [series[i] for i in part], [weekdays[i] for i in part]
        ends = [np.array([len(y) for y in ys]), train[part]]
        grid = np.broadcast_to(RATES.T[:, None, :], (2, len(part), len(RATES)))
        squares = np.array([np.sum(y ** 2) for y in ys])[:, None]
        best = []
        for sums in smooth(ys, ws, *grid, ends)[2]:
            tied = sums <= sums.min(axis=1, keepdims=True) * (1 + TIE_TOLERANCE) + EXACT_FIT * squares
            best.append(RATES[tied.argmax(axis=1)])
        rates = np.stack(best, axis=1)   # series x (forecast, back-test) x (a, g)
        level, effects, (whole, before) = smooth(ys, ws, rates[:, :, 0], rates[:, :, 1], ends)
        for row, i in enumerate(part):
            days = (ws[row][-1] + 1 + np.arange(horizon)) % 7
            forecasts[i] = level[row, 0] + effects[days, row, 0]
            rest = len(ys[row]) - train[i]
            if train[i] > 0 and rest > 0:
                errors[i] = float(np.sqrt(max(whole[row, 1] - before[row, 1], 0.0) / rest))
    return forecasts, errors
