"""Breach probabilities and the record of past breach forecasts, on hand-worked series made up for the test."""

import datetime as dt
import tempfile

import pytest

from headroom.operators import models, quality, rollup
from headroom.plans import breaches
from headroom.sources import csv_lines
from tests.helpers import KEY, series_rows, telemetry


def test_chance_above():
    assert breaches.chance_above(100, 90, 10) == pytest.approx(0.158655, abs=1e-6)
    assert breaches.chance_above(100, 100, 0) == 0 and breaches.chance_above(100, 101, 0) == 1


def test_breach_probability_needs_two_points_and_a_capacity(spark):
    other, short = ("QX42", *KEY[1:]), ("QX43", *KEY[1:])
    rows = series_rows([10.0, 12.0]) + series_rows([10.0, 12.0], other, 50, None) + series_rows([1.0], short, 90)
    found = breaches.breach_probability(telemetry(spark, rows)).orderBy("phub", "step").collect()
    assert len(found) == 40
    # too few points to fit: forecasts are the mean, 11, with a sum of squares of 2 over 1
    assert all(r.forecast == 11 and r.sd == pytest.approx(2 ** 0.5) for r in found)
    assert all((r.probability is None) == (r.capacity is None) for r in found)
    assert found[0].probability == pytest.approx(0.0, abs=1e-9)


def test_past_forecasts_are_scored_on_what_happened_next(spark):
    # rises by one a day, so every fit is exact; capacity 35 is first exceeded on day 35 (February 5th)
    tel = telemetry(spark, series_rows([float(i) for i in range(41)], capacity=35.0))
    scored = breaches.replay_forecasts(rollup.daily_values_with_capacity(tel))
    rows = scored.orderBy("origin", "step").collect()
    assert {r.origin for r in rows} == {dt.date(2018, 1, 31)} and [r.step for r in rows] == list(range(1, 11))
    assert [r.forecast for r in rows] == pytest.approx([r.actual for r in rows], abs=1e-6)
    # day 35 itself equals the capacity, where rounding decides on the forecast
    found = {r.step: r for r in breaches.forecast_accuracy(scored).collect()}
    assert len(found) == 20 and (found[4].n_scored, found[4].n_actual, found[4].precision) == (1, 0, None)
    assert all((r.n_predicted, r.n_actual, r.n_hit, r.precision, r.recall) == (1, 1, 1, 1.0, 1.0)
               for step, r in found.items() if 6 <= step <= 10)
    assert found[11].n_scored == 0 and found[11].recall is None


def test_a_past_forecast_sees_nothing_later(spark):
    early = series_rows([10.0 + i % 4 for i in range(31)], capacity=20.0)
    late = series_rows([90.0] * 5, start_id=100, capacity=500.0)
    late = [(sid, key, day + 31, hour, cap, v) for sid, key, day, hour, cap, v in late]
    rows = breaches.replay_forecasts(rollup.daily_values_with_capacity(telemetry(spark, early + late))).collect()
    assert {(r.capacity, r.predicted_breach, r.actual_breach) for r in rows} == {(20.0, False, True)} and len(rows) == 5


def test_models_are_refitted_for_the_first_reason_that_holds(spark):
    day = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(days=n)
    row = lambda i, hub, phi, fitted: (i, hub, *KEY[1:], "arima", "peak", 1.0, phi, 0.1, None, None, None, None, 9, fitted)
    schema = ("model_id bigint, phub string, cmts string, macdomain string, kind string, base string, c double, phi double, "
              "theta double, lo double, hi double, look_back int, weights array<double>, n_obs int, fitted_at timestamp")
    registered = spark.createDataFrame(
        [row(1, "A", 0.5, day(50)), row(2, "B", None, day(50)), row(3, "C", 1.0, day(2)), row(4, "D", 0.5, day(2)),
         row(5, "E", None, day(50)), row(6, "A", None, day(40))], schema)
    registered = registered.withColumn("fitted_at", registered.fitted_at.cast("timestamp_ntz"))
    rows = [r for i, hub in enumerate("ABCD") for r in series_rows([5, 7, 6, 8, 5, 7, 9, 6], (hub, *KEY[1:]), 100 * i)]
    refitted = models.refit_models(registered, rollup.daily_values_by_base(telemetry(spark, rows)))
    assert {(r.old_model_id, r.reason, r.n_obs) for r in refitted.collect()} == {
        (2, "missing_coefficient", 8), (3, "nonstationary", 8), (4, "outdated", 8)}
    every = models.register_models(registered, refitted).collect()
    assert len({r.model_id for r in every}) == len(every) == 6 + refitted.where("accepted").count()


def test_key_repair_uses_the_spelling_with_most_samples(spark):
    variant = (KEY[0].lower(), KEY[1], KEY[2] + " ")
    rows = series_rows([1, 2, 3]) + series_rows([4, 5], variant, 50) + series_rows([4], variant, 50)
    samples = telemetry(spark, rows)
    repaired = quality.repair_keys(samples, quality.replaced_keys(samples))
    found = {r.sample_id: (r.phub, r.cmts, r.macdomain, r.repaired) for r in repaired.collect()}
    assert found == {**{i: (*KEY, False) for i in (1, 2, 3)}, **{i: (*KEY, True) for i in (50, 51)}}
    assert quality.replaced_keys(repaired.drop("repaired")).count() == 0


def test_spikes_are_judged_by_the_28_points_before(spark):
    values = [10.0 + i % 2 for i in range(28)] + [14.0, 10.0, 30.0]
    found = quality.spike_days(rollup.daily_values(telemetry(spark, series_rows(values)))).orderBy("day").collect()
    # median 10.5 and spread 1.4826 * 0.5, so 14 and 30 are too far off
    assert [(r.value, r.expected) for r in found] == [(14.0, 10.5), (30.0, 10.5)]
    assert found[0].spread == pytest.approx(0.7413)


def test_strict_loading_refuses_a_file_with_one_bad_line(spark):
    good, bad = "a,b,c,d,3/1/2018 9:05,400,7,0.5", "a,b,c,d,2/30/2018 9:05,400,7,0.5"
    lines = [("x.csv", 1, good), ("x.csv", 2, ""), ("x.csv", 3, good), ("y.csv", 1, good), ("y.csv", 4, bad), ("y.csv", 7, bad)]
    out = tempfile.mkdtemp(prefix="headroom-strict-")
    report = csv_lines.load_strict(spark.createDataFrame(lines, "file_name string, line_no int, value string"), out)
    assert {tuple(r) for r in report.collect()} == {("x.csv", "loaded", 3, 1, 0, None, 2), ("y.csv", "refused", 3, 0, 2, 4, 0)}
    assert {(r.file_name, r.line_no) for r in spark.read.parquet(f"{out}/telemetry").collect()} == {("x.csv", 1), ("x.csv", 3)}
