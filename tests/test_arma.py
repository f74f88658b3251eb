"""The ARIMA(1,0,1) kernel against fixed examples and a brute-force search."""

import numpy as np
import pytest

from headroom.functions import arma


def brute_force_css(y):
    """Direct recursion for every grid theta, (c, phi) by least squares on the filtered inputs,
    on values less their mean, then the lowest css, ties (1e-9 relative) to the smaller |theta|, then the positive one."""
    found, mean = [], np.mean(y)
    y = y - mean
    for theta in arma.THETA_GRID:
        n = len(y)
        g = np.zeros((n, 3))
        for t in range(1, n):
            g[t] = np.array([1.0, y[t - 1], y[t]]) - theta * g[t - 1]
        (c, phi), *_ = np.linalg.lstsq(g[1:, :2], g[1:, 2], rcond=None)
        e = np.zeros(n)
        for t in range(1, n):
            e[t] = y[t] - (c + phi * y[t - 1] + theta * e[t - 1])
        found.append((float(np.sum(e ** 2)), c, phi, theta))
    best = min(f[0] for f in found)
    tied = [f for f in found if f[0] <= best + 1e-9 * abs(best)]
    css, c, phi, theta = min(tied, key=lambda f: (abs(f[3]), -f[3]))
    return c + mean * (1 - phi), phi, theta, css


def test_fixed_coefficients():
    y = np.array([10.0, 12, 14, 10])
    fit, e = arma.residuals(y, 5, 0.5, 0.25)
    assert np.allclose(fit, [10, 10, 11.5, 12.625])
    assert np.allclose(e, [0, 2, 2.5, -2.625])
    assert np.allclose(arma.forecast(y[-1], e[-1], 5, 0.5, 0.25, 2), [9.34375, 9.671875])


def test_matches_brute_force():
    rng = np.random.default_rng(7)
    for n in (6, 30, 90):
        y = 50 + np.cumsum(rng.normal(size=n)) + rng.normal(size=n)
        c, phi, theta, css, status = arma.fit_css(y)
        bc, bphi, btheta, bcss = brute_force_css(y)
        assert status == "ok"
        assert abs(theta - btheta) < 1e-9
        assert np.isclose(css, bcss, rtol=1e-7)
        assert np.isclose(c, bc, rtol=1e-6, atol=1e-6) and np.isclose(phi, bphi, rtol=1e-6, atol=1e-8)


def test_recovers_known_parameters():
    for seed in range(3):
        rng = np.random.default_rng(seed)
        eps = rng.normal(size=2000)
        y = np.empty(2000)
        y[0] = 5 / (1 - 0.6)
        for t in range(1, 2000):
            y[t] = 5 + 0.6 * y[t - 1] + 0.3 * eps[t - 1] + eps[t]
        c, phi, theta, _, status = arma.fit_css(y)
        assert status == "ok"
        assert abs(c - 5) < 1.0 and abs(phi - 0.6) < 0.1 and abs(theta - 0.3) < 0.12


def test_short_spiky_example_is_finite():
    y = np.array([333, 444, 555, 66, 44, 33, 44, 55, 66, 66], dtype=float)
    fit = arma.fit_many([y])[0]
    f = arma.forecast_fit(y, fit, 2)
    assert np.all(np.isfinite(fit[:4])) and np.all(np.isfinite(f)) and len(f) == 2


def test_exact_fit_ties_go_to_zero_theta():
    y = np.arange(1.0, 11.0)          # y[t] = 1 + y[t-1]: every theta fits exactly
    c, phi, theta, css, status = arma.fit_css(y)
    assert status == "ok" and theta == 0.0 and np.isclose(c, 1) and np.isclose(phi, 1) and css < 1e-9


def test_degenerate_series_fall_back_to_the_mean():
    assert arma.fit_css(np.array([3.0, 4.0]))[4] == "mean"
    c, phi, theta, css, status = arma.fit_css(np.full(10, 7.0))
    assert (c, phi, theta, css, status) == (7.0, 0.0, 0.0, 0.0, "mean")
    assert arma.fit_css(np.array([1.0, np.nan, 2, 3, 4, 5]))[4] == "mean"


def test_backtest_continues_the_recursion():
    y = np.array([10.0, 12, 14, 10, 11, 13, 12, 15, 11, 12])
    fit = arma.fit_many([y[:6]])[0]
    c, phi, theta, _, status, _ = fit
    errs = arma.backtest(y, 6, fit)
    _, e = arma.residuals(y[:6], c, phi, theta)
    prev = e[-1] if status == "ok" else 0.0
    want = []
    for t in range(6, 10):
        p = c + phi * y[t - 1] + theta * prev
        prev = y[t] - p
        want.append(prev)
    assert np.allclose(errs, want)


def test_nearly_flat_series_keep_their_coefficients():
    rng = np.random.default_rng(11)
    noise = rng.normal(size=120)
    for scale in (0.1, 0.01, 0.003):
        y = 1000 + scale * noise
        c, phi, theta, css, status = arma.fit_css(y)
        bc, bphi, btheta, bcss = brute_force_css(y)
        assert (status, theta) == ("ok", btheta)
        assert np.isclose(phi, bphi, atol=1e-6) and np.isclose(c, bc, rtol=1e-6) and np.isclose(css, bcss, rtol=1e-6)


def test_series_fitted_together_get_the_fits_they_get_alone():
    rng = np.random.default_rng(3)
    series = [rng.normal(50, 5, size=n) for n in (7, 40, 3, 0, 90, 5)] + [np.full(12, 4.0)] + [rng.normal(size=20)] * 40
    for together, y in zip(arma.fit_many(series), series):
        alone = arma.fit_many([y])[0]
        assert together.status == alone.status
        assert np.allclose(together[:4], alone[:4], equal_nan=True) and np.isclose(together.last_error, alone.last_error)


def test_forecast_deviation_adds_up_the_errors_of_all_steps():
    fit = arma.Fit(1.0, 0.5, 0.25, 9.0, "ok")
    assert np.allclose(arma.forecast_deviation(fit, 10, 3) ** 2, [1, 1 + 0.75 ** 2, 1 + 0.75 ** 2 + 0.375 ** 2])


def test_series_scored_together_get_the_residuals_they_get_alone():
    rng = np.random.default_rng(6)
    series = [rng.normal(50, 9, n) for n in (1, 7, 0, 120, 7, 2)]
    c, phi, theta = rng.normal(size=(3, len(series)))
    starts = np.cumsum([0] + [len(y) for y in series])
    got = arma.residuals_many(np.concatenate(series), starts, c, phi, theta)
    for i, y in enumerate(series):
        np.testing.assert_allclose(got[starts[i]:starts[i + 1]], arma.residuals(y, c[i], phi[i], theta[i])[1], rtol=1e-12)


def test_beginnings_are_fitted_in_one_pass(monkeypatch):
    """As fitting each beginning by itself; only those whose sums leave doubt are."""
    rng = np.random.default_rng(11)
    walk = 50 + np.cumsum(rng.normal(0, 1, 300))
    series = [walk, rng.normal(20, 3, 90), np.arange(60.0), np.append(np.full(40, 7.0), rng.normal(900, 5, 40)), np.array([1.0, np.inf] * 5), np.array([3.0])]
    ends = [np.arange(30, 301, 30), np.array([2, 31, 90]), np.array([31, 60]), np.array([40, 45, 80]), np.array([1, 10]), np.array([1])]
    expected = [arma.fit_many([y[:end] for end in at]) for y, at in zip(series, ends)]
    alone, fit_many = [], arma.fit_many
    monkeypatch.setattr(arma, "fit_many", lambda ys: alone.extend(ys) or fit_many(ys))
    for found, fits in zip(arma.fit_beginnings(series, ends), expected):
        for one, other in zip(found, fits, strict=True):
            assert one.status == other.status and one[:4] == pytest.approx(other[:4], rel=1e-6, abs=1e-9, nan_ok=True)
            assert one.last_error == pytest.approx(other.last_error, rel=1e-6, abs=1e-9)
    assert not any(len(y) > 80 for y in alone)
