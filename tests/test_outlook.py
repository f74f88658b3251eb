"""Patterns, levels, trends, outages and hub totals against brute-force versions, on series made up for the tests."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from headroom.functions import level_shifts, robust_trend, weekly
from headroom.operators import hubs, outages, patterns, quality
from headroom.plans import outlook
from headroom.sources import sinks
from tests.helpers import KEY, telemetry
from tests.oracle import assert_same

DAY = dt.date(2018, 1, 1)
DAILY = "phub string, cmts string, macdomain string, day date, value double, capacity double"


def daily(spark, series, capacity=20.0):
    """``series`` maps a key to its values by day number."""
    return spark.createDataFrame([(*key, DAY + dt.timedelta(days=d), float(v), capacity) for key, values in series.items()
                                  for d, v in values.items()], DAILY)


def smoothed(y, days, a, g):
    """Errors, last level and last effects, point by point."""
    level, effects, errors = y[0], [0.0] * 7, []
    for value, day in zip(y, days):
        e = value - (level + effects[day % 7])
        level, effects[day % 7] = level + a * e, effects[day % 7] + g * e
        errors.append(e)
    return errors, level, effects


def test_weekly_patterns_match_brute_force():
    rng = np.random.default_rng(3)
    series = [np.array([50.0]), np.full(20, 7.0), rng.normal(50, 5, 9), 40 + 9 * np.sin(np.arange(60) * 2 * np.pi / 7) + rng.normal(0, 1, 60)]
    days = [np.cumsum(rng.integers(1, 4, len(y))) for y in series]
    train = np.array([len(y) * 67 // 100 for y in series])
    forecasts, errors = weekly.forecast_many(series, [d % 7 for d in days], train, 20)
    for y, d, n, forecast, error in zip(series, days, train, forecasts, errors):
        def best(end):
            costs = {(a, g): sum(e * e for e in smoothed(y, d, a / 50, g / 50)[0][:end]) for a in range(50, 0, -1) for g in range(51 - a)}
            least = min(costs.values())
            return next((a / 50, g / 50) for (a, g), c in costs.items() if c <= least * (1 + 1e-9) + 1e-20)
        _, level, effects = smoothed(y, d, *best(len(y)))
        np.testing.assert_allclose(forecast, [level + effects[(d[-1] + k) % 7] for k in range(1, 21)])
        if len(y) == 1:
            assert error is None
        else:
            rest = smoothed(y, d, *best(n))[0][n:]
            assert error == pytest.approx(np.sqrt(np.mean(np.square(rest))), abs=1e-9)


def test_level_shifts_match_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(30):
        z = np.repeat(rng.normal(0, 1.5, 4), 5) + rng.normal(0, 0.4, 20)
        price = 3 * np.log(len(z)) * np.mean(np.diff(z) ** 2) / 2
        def cost(cuts):
            return sum(((r - r.mean()) ** 2).sum() for r in np.split(z, cuts)) + price * len(cuts)
        every = [c for n in range(5) for c in combinations(range(4, 17), n) if all(b - a >= 4 for a, b in zip(c, c[1:]))]
        assert level_shifts.cuts(z, shortest=4) == list(min(every, key=cost))


def test_level_shift_rows(spark):
    values = {KEY: {i: 100 if i < 20 else 200 for i in range(40)}, ("a", "b", "flat"): dict.fromkeys(range(40), 5), ("a", "b", "short"): {1: 1, 2: 9}}
    (row,) = patterns.traffic_level_shifts(daily(spark, values)).collect()
    assert row.day == DAY + dt.timedelta(days=20) and (row.n_before, row.n_after) == (20, 20)
    assert row.level_before == pytest.approx(100) and row.level_after == pytest.approx(200)


def test_capacity_dates(spark):
    growing = {i: 10 + 2 * i for i in range(3)}
    (row,) = patterns.capacity_exhaustion(daily(spark, {KEY: growing, ("a", "b", "one"): {0: 1}})).collect()
    assert {row.breach_date, row.earliest_date, row.latest_date} == {DAY + dt.timedelta(days=6)} and row.slope == 2
    days, values = np.arange(90), 10 + 0.1 * np.arange(90)
    spiky = np.where(days % 9 == 4, values * 50, values)
    assert abs(robust_trend.slopes(days, spiky)[0] - 0.1) < 0.03   # readings of 50 times normal don't turn the trend
    no_limit = patterns.capacity_exhaustion(daily(spark, {KEY: growing}, capacity=None)).first()
    assert no_limit.breach_date is None and no_limit.slope == 2


def test_joint_outages_of_one_hub(spark):
    gap = lambda hub, name, a, b: (hub, "c", name, DAY + dt.timedelta(days=a), DAY + dt.timedelta(days=b), b - a + 1)
    rows = [gap("h", "x", 1, 10), gap("h", "y", 4, 13), gap("h", "z", 1, 3), gap("g", "w", 1, 10), gap("h", "v", 11, 40)]
    gaps = spark.createDataFrame(rows, "phub string, cmts string, macdomain string, gap_start date, gap_end date, gap_days int")
    got = outages.joint_outages(gaps).collect()
    assert [(r.macdomain_a, r.macdomain_b, r.n_a, r.n_b, r.n_common) for r in got] == [("x", "y", 10, 10, 7)]
    assert got[0].similarity == pytest.approx(7 / 13) and outages.joint_outages(gaps.limit(0)).count() == 0


def test_joint_outages_shuffle_no_pairs(spark, monkeypatch):
    """Whatever the number of blocks, pairs are the same, and none of them is shuffled."""
    rng = np.random.default_rng(5)
    dark = {f"dom {i}": {int(d) for s in rng.integers(0, 60, 2) for d in range(s, s + 8)} for i in range(40)}
    observed = [("hub", "cm", name, DAY + dt.timedelta(days=d)) for name, days in dark.items() for d in {-1, 70} | set(range(70)) - days]
    gaps = quality.series_gaps(spark.createDataFrame(observed, "phub string, cmts string, macdomain string, day date"))
    monkeypatch.setattr(outages, "CHUNK", 7)
    expected = {(*sorted((a, b)), len(dark[a] & dark[b])) for a, b in combinations(dark, 2) if 2 * len(dark[a] & dark[b]) >= len(dark[a] | dark[b])}
    for block in (4096, 9):
        pairs = outages.joint_outages(gaps, block=block)
        assert {(r.macdomain_a, r.macdomain_b, r.n_common) for r in pairs.collect()} == expected and pairs.count() == len(expected) > 20
        plan = pairs._jdf.queryExecution().optimizedPlan().toString()
        assert "macdomain_a" not in plan[plan.index("Repartition"):]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_joint_outages_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(outlook.run_joint_outages(spark, root), root, outlook.JOINT_OUTAGES_SQL)


def test_hub_forecasts_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(7)
    members = [("h", "a", "1"), ("h", "a", "2"), ("h", "b", "1"), ("h", "c", "1"), ("h", "c", "2"), ("h", "c", "3")]
    rows = [("series", *m) for m in members] + [("cmts", "h", c, None) for c in "abc"] + [("phub", "h", None, None)]
    base = rng.normal(50, 20, len(rows))
    sums = np.array([[all(v is None or v == w for v, w in zip(row[1:], m)) for m in members] for row in rows], dtype=float)
    want = sums @ np.linalg.lstsq(sums, base, rcond=None)[0]
    data = [(*row, 1, float(b)) for row, b in zip(rows, base)]
    got = hubs.reconcile(spark.createDataFrame(data, "level string, phub string, cmts string, macdomain string, step int, base_forecast double"))
    found = {tuple(r[:4]): r.forecast for r in got.collect()}
    np.testing.assert_allclose([found[row] for row in rows], want)


def test_missing_days_hold_the_latest_value(spark):
    values = {("h", "a", "1"): {0: 1, 3: 5}, ("h", "a", "2"): {2: 10, 4: 20}, ("h", "b", "old"): {-40: 7}}
    got = {(r.level, r.macdomain, (r.day - DAY).days): r.value for r in hubs.member_values(daily(spark, values)).drop("capacity").collect()}
    assert [got["series", "1", d] for d in range(5)] == [1, 1, 1, 5, 5]
    assert [got["phub", None, d] for d in range(5)] == [1, 1, 11, 15, 25] == [got["cmts", None, d] for d in range(5)]
    assert len(got) == 5 + 3 + 5 + 5


def test_written_forecasts(spark, sf0001, tmp_path):
    out = f"{tmp_path}/weekly"
    steps = outlook.run_weekly_pattern_forecast(spark, sf0001, out)
    assert steps.columns == ["phub", "cmts", "macdomain", "step", "date", "forecast", "capacity", "rmse", "arima_rmse"]
    assert sinks.read_dated_values(spark, f"{out}/predict").count() == steps.count() > 0
    with pytest.raises(Exception, match="(?i)exist"):
        outlook.run_weekly_pattern_forecast(spark, sf0001, out)
    rows = outlook.run_reconciled_hub_forecast(spark, sf0001, f"{tmp_path}/hubs")
    assert sinks.read_dated_values(spark, f"{tmp_path}/hubs", hubs.MEMBER).count() == rows.count() > 0


def test_capacity_changes_across_runs_of_a_long_series(spark, monkeypatch):
    monkeypatch.setattr(quality, "COMPARED", 3)
    capacities = [1, 1, 2, 3, 3, 3, 4, 4, 4, 5, None, 5, 6]
    rows = [(i, KEY, i, 0, c and float(c), 1.0) for i, c in enumerate(capacities)]
    got = quality.capacity_changes(telemetry(spark, rows)).collect()
    assert sorted((r.sample_id, r.old_capacity, r.new_capacity) for r in got) == [(2, 1, 2), (3, 2, 3), (6, 3, 4), (9, 4, 5), (12, 5, 6)]
