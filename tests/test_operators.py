"""Operators on small tables built in the tests, including odd rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from headroom.functions import arma
from headroom.operators import arima, lstm, rollup, series, trend
from headroom.operators.evaluate import capacity_breach, error_metrics
from headroom.plans.forecast import breach_report, top_at_risk
from tests.helpers import KEY, series_rows, telemetry

K = ["phub", "cmts", "macdomain"]
OTHER = ("QZ15", "cm30.orvn", "DOM 31")


def daily(spark, values, key=KEY, start=dt.date(2018, 1, 1)):
    rows = [(*key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "phub string, cmts string, macdomain string, day date, value double")


def test_rollups_count_each_sample_once_and_skip_missing_traffic(spark):
    rows = [
        (1, KEY, 0, 0, 100.0, 10.0), (2, KEY, 0, 12, 100.0, 30.0),
        (2, KEY, 0, 12, 100.0, 30.0),                  # re-delivered copy
        (3, KEY, 1, 0, 120.0, None), (4, KEY, 1, 6, None, float("nan")),
        (5, KEY, 1, 9, 100.0, 50.0), (6, KEY, 2, 0, 100.0, -5.0),
        (7, OTHER, 4, 0, 200.0, 80.0),
    ]
    tel = telemetry(spark, rows)
    avg = {(r.day.day, r.macdomain): (r.average, r.n) for r in rollup.daily_average(tel).collect()}
    assert avg[(1, KEY[2])] == (20.0, 2) and avg[(2, KEY[2])] == (50.0, 1) and avg[(3, KEY[2])] == (-5.0, 1)
    peak = {(r.day.day, r.macdomain): r.peak for r in rollup.daily_peak(tel).collect()}
    assert peak[(3, KEY[2])] == 0.0 and peak[(1, KEY[2])] == 30.0
    cap = {r.macdomain: r.capacity for r in rollup.series_capacity(tel).collect()}
    assert cap[KEY[2]] == 120.0 and cap[OTHER[2]] == 200.0
    last = {r.macdomain: (r.last_day, r.n_days) for r in rollup.last_observed_day(tel).collect()}
    assert last[KEY[2]] == (dt.date(2018, 1, 3), 3)


def test_raw_series_numbers_samples_across_days(spark):
    rows = [(10, KEY, 1, 5, 1.0, 3.0), (11, KEY, 0, 7, 1.0, 2.0), (12, KEY, 0, 7, 1.0, 1.0),
            (13, KEY, 2, 0, 1.0, 9.0), (14, OTHER, 0, 0, 1.0, 4.0)]
    got = {(r.macdomain, r.idx): r.sample_id for r in rollup.raw_series(telemetry(spark, rows)).collect()}
    assert [got[(KEY[2], i)] for i in range(4)] == [12, 11, 10, 13]
    assert got[(OTHER[2], 0)] == 14


def test_trim_recent_scale_and_lags(spark):
    d = daily(spark, range(1, 11))
    kept = [r.value for r in series.trimmed(d, 1, 3).orderBy("idx").collect()]
    assert kept == [2, 3, 4, 5, 6, 7]
    recent = series.recent_history(daily(spark, range(1, 131))).orderBy("idx").collect()
    assert [r.value for r in recent] == list(range(11, 131)) and recent[0].idx == 0
    sc = series.scaled_series(daily(spark, [10.7, 20, 50])).orderBy("idx").collect()
    assert [r.value for r in sc] == [10, 20, 50] and np.allclose([r.scaled for r in sc], [0, 0.25, 1])
    const = series.scaled_series(daily(spark, [7, 7, 7])).collect()
    assert all(r.scaled == 0 for r in const)
    split = series.train_backtest_split(daily(spark, range(120))).groupBy("segment").count().collect()
    assert {r.segment: r["count"] for r in split} == {"train": 80, "backtest": 40}
    lags = series.lag_samples(daily(spark, range(120))).groupBy("segment").count().collect()
    assert {r.segment: r["count"] for r in lags} == {"train": 78, "backtest": 38}


def test_lag_pairs_drop_the_last_pair(spark):
    w = daily(spark, [1, 2, 3, 4, 5]).withColumn("segment", F.lit("train")).withColumn(
        "pos", F.datediff("day", F.lit("2018-01-01")).cast("int"))
    pairs = series.lag_pairs(w, feature="value").orderBy("pos").collect()
    assert [(r.features, r.label) for r in pairs] == [([1.0], 2.0), ([2.0], 3.0), ([3.0], 4.0)]
    keep = series.lag_pairs(w, feature="value", drop_last=False).count()
    assert keep == 4
    two = series.lag_pairs(w, feature="value", look_back=2).orderBy("pos").collect()
    assert [(r.features, r.label) for r in two] == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]


def test_extremes_take_the_first_occurrence(spark):
    ex = series.series_extremes(daily(spark, [5, 9, 9, 5])).collect()[0]
    assert (ex.lo_idx, ex.hi_idx, ex.n_points) == (0, 1, 4)


def ramp_of(spark, lo_day, hi_day, lo=10.0, hi=100.0, span="days30"):
    rows = [(*KEY, lo_day, lo), (*KEY, hi_day, hi)]
    d = spark.createDataFrame(rows, "phub string, cmts string, macdomain string, day date, value double")
    return trend.trend_ramp(d, span=span).orderBy("j").collect()


def test_trend_ramps(spark):
    r = ramp_of(spark, dt.date(2018, 1, 28), dt.date(2018, 2, 4))
    assert [x.value for x in r] == [10, 20, 30, 40, 50, 100]
    assert r[0].date == dt.date(2018, 1, 29) and r[-1].date == dt.date(2018, 2, 3)
    over = ramp_of(spark, dt.date(2018, 1, 28), dt.date(2018, 2, 4), lo=90.0)
    assert [x.value for x in over] == [90, 100, 110, 120, 130, 100]
    one = ramp_of(spark, dt.date(2018, 1, 30), dt.date(2018, 2, 1))
    assert [(x.value, x.date) for x in one] == [(100.0, dt.date(2018, 1, 31))]
    assert ramp_of(spark, dt.date(2018, 1, 31), dt.date(2018, 2, 1)) == []
    assert len(ramp_of(spark, dt.date(2018, 3, 5), dt.date(2018, 3, 10))) == 35
    assert len(ramp_of(spark, dt.date(2018, 1, 10), dt.date(2018, 3, 10))) == 90
    back = ramp_of(spark, dt.date(2018, 3, 10), dt.date(2018, 1, 10))
    assert len(back) == 30 and np.isclose(back[1].value - back[0].value, 100 / 34)
    assert ramp_of(spark, dt.date(2018, 3, 10), dt.date(2018, 1, 10), span="calendar") == []


def test_future_dates_use_the_real_calendar(spark):
    anchors = spark.createDataFrame([(dt.date(2018, 2, 27),), (dt.date(2018, 12, 31),)], "last_day date")
    got = {(r.last_day, r.step): r.date for r in series.future_dates(anchors, 2).collect()}
    assert got[(dt.date(2018, 2, 27), 2)] == dt.date(2018, 3, 1)
    assert got[(dt.date(2018, 12, 31), 1)] == dt.date(2019, 1, 1)
    assert series.future_dates(anchors, 0).count() == 0


def test_arima_on_spark_matches_the_kernel_and_partitioning(spark):
    rng = np.random.default_rng(11)
    frames = []
    want = {}
    for k in range(6):
        values = 40 + np.cumsum(rng.normal(size=20 + 7 * k))
        key = ("P", f"c{k}", "m")
        frames.append(daily(spark, values, key=key))
        want[f"c{k}"] = arma.fit_css(values)
    frames.append(daily(spark, [3.0, 4.0], key=("P", "short", "m")))
    d = frames[0]
    for f in frames[1:]:
        d = d.unionByName(f)
    for parts in (1, 5):
        got = {r.cmts: r for r in arima.arima_fit(d.repartition(parts)).collect()}
        for k, (c, phi, theta, css, status) in want.items():
            r = got[k]
            assert r.status == status and np.isclose(r.c, c) and np.isclose(r.phi, phi) and r.theta == theta
        assert got["short"].status == "mean" and got["short"].c == 3.5


def test_registered_arima_scoring_example(spark):
    d = daily(spark, [10, 12, 14, 10]).withColumn("base", F.lit("peak"))
    models = spark.createDataFrame([(1, *KEY, "peak", 5.0, 0.5, 0.25)],
                                   "model_id bigint, phub string, cmts string, macdomain string, base string, "
                                   "c double, phi double, theta double")
    from headroom.operators.arrays import series_arrays
    out = arima.score_models(models, series_arrays(d, K + ["base"]), horizon=2).orderBy("idx").collect()
    assert [r.kind for r in out] == ["fit"] * 4 + ["forecast"] * 2
    assert np.allclose([r.value for r in out], [10, 10, 11.5, 12.625, 9.34375, 9.671875])
    assert out[4].day == dt.date(2018, 1, 5) and out[4].residual is None


def test_breach_and_error_examples(spark):
    fc = spark.createDataFrame(
        [(1, dt.date(2018, 1, i + 1), float(v), 100.0) for i, v in enumerate([90, 100, 110, 95])]
        + [(2, dt.date(2018, 1, i + 1), float(v), 120.0) for i, v in enumerate([90, 100, 110, 95])]
        + [(3, dt.date(2018, 1, 1), 500.0, None)],
        "id int, date date, forecast double, capacity double")
    got = {r.id: r for r in capacity_breach(fc, ["id"]).collect()}
    assert got[1].will_breach and got[1].first_breach_date == dt.date(2018, 1, 3) and got[1].headroom == -10
    assert not got[2].will_breach and got[2].first_breach_date is None and got[2].headroom == 10
    assert not got[3].will_breach and got[3].headroom is None
    p = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 4.0), (1, 3.0, 1.0)], "id int, label double, prediction double")
    e = error_metrics(p, ["id"]).collect()[0]
    assert np.isclose(e.mse, 8 / 3) and np.isclose(e.rmse, 1.632993, atol=1e-6)


def test_breach_report_and_ranking(spark):
    rows = series_rows([50 + (i % 5) for i in range(40)], capacity=53.0) + series_rows(
        [10 + (i % 3) for i in range(40)], key=OTHER, start_id=100, capacity=500.0)
    report = breach_report(telemetry(spark, rows)).collect()
    assert len(report) == 2
    top = top_at_risk(breach_report(telemetry(spark, rows))).collect()
    assert [r.rank for r in top] == [1, 2] and top[0].macdomain == KEY[2]


def test_lstm_forecast_is_repeatable_under_any_partitioning(spark):
    rng = np.random.default_rng(5)
    d = daily(spark, 100 + 50 * np.sin(np.arange(130) / 5) + rng.normal(size=130))
    d = d.unionByName(daily(spark, [1.0, 2.0], key=OTHER))
    a = {(r.macdomain, r.step): r.forecast for r in lstm.lstm_forecast(d.repartition(1), seed=3).collect()}
    b = {(r.macdomain, r.step): r.forecast for r in lstm.lstm_forecast(d.repartition(7), seed=3).collect()}
    assert a == b and len(a) == 40
    st = {r.macdomain: r.status for r in lstm.lstm_forecast(d, seed=3).collect()}
    assert st == {KEY[2]: "ok", OTHER[2]: "last_value"}
    assert a[(OTHER[2], 5)] == 2.0
    fit = {r.macdomain: r for r in lstm.lstm_fit(d, seed=3).collect()}
    assert fit[KEY[2]].n_obs == 78 and len(fit[KEY[2]].weights) == 36 and fit[OTHER[2]].status == "no_data"


def test_registered_lstm_row_counts(spark):
    d = daily(spark, range(120)).withColumn("base", F.lit("peak"))
    w = [0.0] * 36
    w[5] = 1.0
    w[30] = 1.0
    models = spark.createDataFrame([(1, *KEY, "lstm", "peak", 0.0, 119.0, w)],
                                   "model_id bigint, phub string, cmts string, macdomain string, kind string, "
                                   "base string, lo double, hi double, weights array<double>")
    assert lstm.model_forecast(models, d, horizon=100).count() == 100
    assert lstm.model_replay_forecast(models, d, horizon=100).count() == 98
    pred = lstm.model_predictions(models, d).collect()
    x = 0.0
    first = [r for r in pred if r.segment == "train" and r.day == dt.date(2018, 1, 2)][0]
    assert np.isclose(first.prediction, (0.5 * np.tanh(0.5 * np.tanh(x))) * 119)


def test_window_options(spark):
    d = daily(spark, [1.5, 2.5, 3.5, 10.5])
    plain = series.model_window(d, truncate=False).orderBy("idx").collect()
    assert [r.value for r in plain] == [1.5, 2.5, 3.5, 10.5]
    train_only = series.model_window(d, fit_on="train").orderBy("idx").collect()
    # floor(0.67 * 4) = 2 training points: bounds 1 and 2, so 10 scales far above 1
    assert (train_only[0].lo, train_only[0].hi) == (1.0, 2.0) and train_only[3].scaled == 9.0
    v, lo, hi, s, x, y = lstm.window_arrays(np.array([1.5, 2.5, 3.5, 10.5]), fit_on="train")
    assert (lo, hi) == (1.0, 2.0) and s[-1] == 9.0


def test_accuracy_by_hub_counts_each_compared_series_once(spark):
    from headroom.operators.selection import accuracy_by_hub, model_comparison
    rng = np.random.default_rng(8)
    frames = [daily(spark, 50 + 10 * np.sin(np.arange(60) / 4) + rng.normal(size=60), key=(hub, f"c{k}", "m"))
              for hub in ("H1", "H2") for k in range(3)]
    frames.append(daily(spark, [1.0, 2.0, 3.0], key=("H1", "short", "m")))
    d = frames[0]
    for f in frames[1:]:
        d = d.unionByName(f)
    per_series = model_comparison(d, horizon=0).collect()
    assert {r.cmts for r in per_series if r.lstm_rmse is None} == {"short"}
    hubs = {r.phub: r for r in accuracy_by_hub(d).collect()}
    assert hubs["H1"].n_series == 3 and hubs["H2"].n_series == 3
    assert all(h.arima_wins + h.lstm_wins == h.n_series for h in hubs.values())


def test_cluster_settings_scale_with_cores():
    from headroom.session import cluster_settings
    conf = cluster_settings(1000)
    assert conf["spark.sql.shuffle.partitions"] == "4000" and conf["spark.headroom.modelPartitions"] == "2000"
    assert conf["spark.sql.adaptive.enabled"] == "true"


def test_selection_forecasts_with_the_same_models(spark):
    from headroom.operators.selection import forecast_model_selection
    rng = np.random.default_rng(9)
    d = daily(spark, 100 + 40 * np.sin(np.arange(150) / 3) + rng.normal(size=150))
    sel = {r.step: r for r in forecast_model_selection(d, seed=5).collect()}
    model = sel[1].model
    if model == "lstm":
        other = {r.step: r.forecast for r in lstm.lstm_forecast(d, seed=5).collect()}
    else:
        other = {r.step: r.forecast for r in arima.arima_forecast(d).collect()}
    assert all(sel[k].forecast == other[k] for k in range(1, 21))


def test_forecast_can_keep_business_units_apart(spark):
    from headroom.plans.forecast import forecast_capacity
    rows = series_rows([50 + (i % 5) for i in range(30)])
    tel = telemetry(spark, rows)
    other_unit = tel.where(F.col("sample_id") <= 10).withColumn("cbu", F.lit("NE2")).withColumn(
        "sample_id", F.col("sample_id") + 1000)   # made-up samples of a second business unit
    both = tel.unionByName(other_unit)
    by_series = forecast_capacity(both, horizon=3).breaches.count()
    by_unit = forecast_capacity(both, horizon=3, keys=["cbu", "phub", "cmts", "macdomain"]).breaches
    assert by_series == 1 and sorted(r.cbu for r in by_unit.collect()) == ["NB1", "NE2"]
