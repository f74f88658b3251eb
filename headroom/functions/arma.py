"""ARIMA(1,0,1) by conditional sum of squares, for the daily series of a task.

Model: ``fit[0] = y[0]``, ``e[0] = 0``,
``fit[t] = c + phi*y[t-1] + theta*e[t-1]``, ``e[t] = y[t] - fit[t]``.
For a fixed ``theta`` the residuals are linear in ``c`` and ``phi``: passing
``1``, ``y[t-1]`` and ``y[t]``, less the series' mean, through the filter ``g[t] = x[t] - theta*g[t-1]``
(``g[0] = 0``) turns the fit into an ordinary 2x2 least-squares problem.  The
filter runs for every ``theta`` on the grid and a batch of series at the same time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# theta grid: -0.99 .. 0.99 in steps of 0.01
THETA_GRID = np.arange(-99, 100) / 100.0
MIN_POINTS = 5
BATCH = 32                # series fitted together; their sums fit in a core's cache
TIE_TOLERANCE = 1e-9      # relative css difference treated as a tie
EXACT_FIT = 1e-20         # a css below this share of the sum of squares about the mean is zero but for rounding
SINGULAR_TOLERANCE = 1e-10
WELL_POSED = 1e-4         # a system this far from singular keeps its digits when its sums are shifted
SUM_TOLERANCE = 1e-10     # rounding of a css taken from sums, as a share of the sum of squares


class Fit(NamedTuple):
    c: float
    phi: float
    theta: float
    css: float
    status: str
    last_error: float = 0.0     # e[N-1], from which a forecast starts


def mean_model(y: np.ndarray) -> Fit:
    c = float(np.mean(y)) if len(y) else float("nan")
    css = float(np.sum((y - c) ** 2)) if len(y) else float("nan")
    return Fit(c, 0.0, 0.0, css, "mean")


def fit_many(series: list[np.ndarray]) -> list[Fit]:
    """Fit every series, ``BATCH`` of about the same length at a time.

    Fewer than 5 points, non-finite values or a singular system give the mean
    model (``status 'mean'``).  Among grid points the lowest css wins; css
    values within a relative 1e-9 of the best tie, as do all exact fits, and ties
    go to the smaller ``|theta|``, then to the positive one.  Fitting values less
    their mean keeps the digits of a nearly flat series.
    """
    series = [np.asarray(y, dtype=float) for y in series]
    fits = [mean_model(y) for y in series]
    fittable = [i for i, y in enumerate(series) if len(y) >= MIN_POINTS and np.all(np.isfinite(y))]
    fittable.sort(key=lambda i: -len(series[i]))
    for start in range(0, len(fittable), BATCH):
        rows = fittable[start:start + BATCH]
        for i, fit in zip(rows, _fit_batch([series[i] for i in rows])):
            fits[i] = fit or fits[i]
    return fits


def _fit_batch(series: list[np.ndarray]) -> list[Fit | None]:
    """Fit series ordered from the longest to the shortest; None where the system is singular."""
    th = THETA_GRID
    lengths = np.array([len(y) for y in series])
    means = np.array([y.mean() for y in series])
    z = np.zeros((len(series), lengths[0], 1))
    for row, y, mean in zip(z, series, means):
        row[:len(y), 0] = y - mean
    steps = range(1, lengths[0])
    longer = [int(np.sum(lengths > t)) for t in range(lengths[0])]   # the series that have a point t come first

    # the constant, the lagged value and the current value, filtered together
    filtered = np.zeros((3, len(series), th.size))
    s11, s1l, sll, s1y, sly = sums = np.zeros((5, len(series), th.size))
    for t in steps:
        n = longer[t]
        one, lag, now = g = filtered[:, :n]
        g *= -th
        one += 1.0
        lag += z[:n, t - 1]
        now += z[:n, t]
        for total, a, b in zip(sums, (one, one, lag, one, lag), (one, lag, lag, now, now)):
            total[:n] += a * b
    det = s11 * sll - s1l * s1l
    ok = det > SINGULAR_TOLERANCE * s11 * sll
    safe = np.where(ok, det, 1.0)
    c = (sll * s1y - s1l * sly) / safe
    phi = (s11 * sly - s1l * s1y) / safe

    error, css = np.zeros((2, len(series), th.size))
    for t in steps:
        n = longer[t]
        e = error[:n]
        e *= -th
        e += z[:n, t] - c[:n] - phi[:n] * z[:n, t - 1]
        css[:n] += e * e
    css = np.where(ok & np.isfinite(css), css, np.inf)
    preferred = np.lexsort((-th, np.abs(th)))   # smallest |theta| first, then the positive one
    fits: list[Fit | None] = []
    for i, row in enumerate(css):
        best = row.min()
        if not np.isfinite(best):
            fits.append(None)
            continue
        tied = row <= best + TIE_TOLERANCE * best + EXACT_FIT * float(np.sum(z[i] ** 2))
        k = preferred[np.argmax(tied[preferred])]
        fits.append(Fit(float(c[i, k] + means[i] * (1 - phi[i, k])), float(phi[i, k]), float(th[k]), float(row[k]), "ok",
                        float(error[i, k])))
    return fits


def fit_beginnings(series: list[np.ndarray], ends: list[np.ndarray]) -> list[list[Fit]]:
    """For each series, the fits of :func:`fit_many` to its first ``end`` points, for each of its ``ends``.

    The sums of a beginning are those of a shorter one and some more, so each series
    is filtered once, however many of its beginnings are fitted.  Where these sums
    leave the best ``theta`` in doubt, as for exact fits, the beginning is fitted by itself.
    """
    series = [np.asarray(y, dtype=float) for y in series]
    fits: list[list[Fit | None]] = [[None] * len(e) for e in ends]
    smooth = [i for i, y in enumerate(series) if np.all(np.isfinite(y))]
    smooth.sort(key=lambda i: -len(series[i]))
    for start in range(0, len(smooth), BATCH):
        rows = smooth[start:start + BATCH]
        places = [(i, j) for i in rows for j in range(len(ends[i]))]
        for (i, j), fit in zip(places, _fit_beginnings([series[i] for i in rows], [ends[i] for i in rows])):
            fits[i][j] = fit
    unsure = [(i, j) for i, of_series in enumerate(fits) for j, fit in enumerate(of_series) if fit is None]
    for (i, j), fit in zip(unsure, fit_many([series[i][:ends[i][j]] for i, j in unsure])):
        fits[i][j] = fit
    return fits


def _fit_beginnings(series: list[np.ndarray], ends: list[np.ndarray]) -> list[Fit | None]:
    """Fit the beginnings of series ordered from the longest to the shortest; None where the sums leave doubt."""
    of = np.repeat(np.arange(len(series)), [len(e) for e in ends])
    end = np.concatenate([np.asarray(e, dtype=int) for e in ends])
    if not len(end):
        return []
    lengths = np.array([len(y) for y in series])
    z = np.zeros((len(series), lengths[0], 1))
    for row, y in zip(z, series):
        row[:len(y), 0] = y - y.mean()
    by_end = np.argsort(end, kind="stable")
    due = np.searchsorted(end[by_end], np.arange(lengths[0] + 2))

    filtered = np.zeros((3, len(series), THETA_GRID.size))
    sums = np.zeros((6, len(series), THETA_GRID.size))
    at_end = np.zeros((6, len(end), THETA_GRID.size))
    for t in range(1, lengths[0]):
        n = int(np.sum(lengths > t))
        one, lag, now = g = filtered[:, :n]
        g *= -THETA_GRID
        one += 1.0
        lag += z[:n, t - 1]
        now += z[:n, t]
        for total, a, b in zip(sums, (one, one, lag, one, lag, now), (one, lag, lag, now, now, now)):
            total[:n] += a * b
        ending = by_end[due[t + 1]:due[t + 2]]
        at_end[:, ending] = sums[:, of[ending]]

    # less the mean of the beginning instead of the series'
    beginnings = [series[i][:e] for i, e in zip(of, end)]
    means = np.array([y.mean() if len(y) else 0.0 for y in beginnings])
    d = (means - np.array([y.mean() for y in series])[of])[:, None]
    s11, s1l, sll, s1y, sly, syy = at_end
    about = d * d * s11
    l1, y1 = s1l - d * s11, s1y - d * s11
    ll, ly, yy = sll - 2 * d * s1l + about, sly - d * (s1l + s1y) + about, syy - 2 * d * s1y + about
    det = s11 * ll - l1 * l1
    sure = (end >= MIN_POINTS) & np.all((det > WELL_POSED * s11 * ll) & (ll > WELL_POSED * sll), axis=1)
    safe = np.where(sure[:, None], det, 1.0)
    c, phi = (ll * y1 - l1 * ly) / safe, (s11 * ly - l1 * y1) / safe
    css = yy - c * y1 - phi * ly
    best = css.min(axis=1, keepdims=True)
    sure &= np.sum(css <= best + TIE_TOLERANCE * np.abs(best) + SUM_TOLERANCE * syy, axis=1) == 1

    found = np.flatnonzero(sure)
    k = css.argmin(axis=1)[found]
    c, phi, theta = c[found, k], phi[found, k], THETA_GRID[k]
    starts = np.concatenate([[0], np.cumsum(end[found])])
    values = np.concatenate([np.zeros(0), *[beginnings[i] - means[i] for i in found]])
    errors = residuals_many(values, starts, c, phi, theta)
    fits: list[Fit | None] = [None] * len(end)
    for n, i in enumerate(found):
        e = errors[starts[n]:starts[n + 1]]
        fits[i] = Fit(float(c[n] + means[i] * (1 - phi[n])), float(phi[n]), float(theta[n]), float(e @ e), "ok", float(e[-1]))
    return fits


def fit_css(y: np.ndarray) -> tuple[float, float, float, float, str]:
    """``(c, phi, theta, css, status)`` of one series; see :func:`fit_many`."""
    return fit_many([y])[0][:5]


def residuals(y: np.ndarray, c: float, phi: float, theta: float) -> tuple[np.ndarray, np.ndarray]:
    """In-sample ``fit`` and residual ``e`` for fixed coefficients."""
    y = np.asarray(y, dtype=float)
    e = [0.0][:len(y)]
    for without_last_error in (y[1:] - c - phi * y[:-1]).tolist():
        e.append(without_last_error - theta * e[-1])
    return y - np.array(e), np.array(e)


def residuals_many(values: np.ndarray, starts: np.ndarray, c: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Residuals of many series for fixed coefficients, one of each per series.

    Series ``i`` is ``values[starts[i]:starts[i + 1]]``; the result is laid out the
    same.  All series take each step of the recursion together.
    """
    lengths = np.diff(starts)
    e = np.zeros(len(values))
    order = np.argsort(-lengths, kind="stable")
    for t in range(1, lengths.max(initial=0)):
        i = order[:np.searchsorted(-lengths[order], -t)]   # the series that have a point t
        at = starts[i] + t
        e[at] = values[at] - c[i] - phi[i] * values[at - 1] - theta[i] * e[at - 1]
    return e


def forecast(y_last: float, e_last: float, c: float, phi: float, theta: float, h: int) -> np.ndarray:
    """``f[1] = c + phi*y[N-1] + theta*e[N-1]``, ``f[k] = c + phi*f[k-1]``."""
    out = np.empty(max(h, 0))
    prev = None
    for k in range(max(h, 0)):
        prev = c + phi * y_last + theta * e_last if k == 0 else c + phi * prev
        out[k] = prev
    return out


def forecast_fit(y: np.ndarray, fit: Fit, h: int) -> np.ndarray:
    """Forecast ``h`` steps past the last point of the series that ``fit`` was fitted to."""
    if len(y) == 0:
        return np.full(max(h, 0), np.nan)
    return forecast(y[-1], fit.last_error, fit.c, fit.phi, fit.theta, h)


def forecast_deviation(fit: Fit, n: int, h: int) -> np.ndarray:
    """Standard deviation of each forecast step, for independent normal errors of variance ``css / (n - 1)``."""
    weights = np.append(1.0, (fit.phi + fit.theta) * fit.phi ** np.arange(h - 1.0))
    return np.sqrt(fit.css / (n - 1) * np.cumsum(weights ** 2))


def backtest(y: np.ndarray, train: int, fit: Fit) -> np.ndarray:
    """One-step errors ``e[t]`` for ``t >= train`` of a fit to ``y[:train]``, fed with actual values."""
    y = np.asarray(y, dtype=float)
    e_prev = fit.last_error
    errs = np.empty(len(y) - train)
    for i, t in enumerate(range(train, len(y))):
        e_prev = y[t] - (fit.c + fit.phi * y[t - 1] + fit.theta * e_prev)
        errs[i] = e_prev
    return errs
