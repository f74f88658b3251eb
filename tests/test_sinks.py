"""Per-series outputs: written, read back, and never silently overwritten."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from headroom.plans import forecast
from headroom.sources import sinks
from tests.helpers import KEY, series_rows, telemetry

# series keys made up for the test: a name longer than a directory name may be, with a slash; and one with
# outer spaces, a comma and a quote
LONG = ("QX42", "cmts05.brgn", "CATV-MAC 26 " + "rf-leg/" * 50)
ODD = ("QX43", "cmts06.brgn", ' CATV, "MAC" 7 ')


def new_dir():
    return os.path.join(tempfile.mkdtemp(prefix="headroom-out-"), "run")


def stored(spark, tmp, rows):
    """The rows as a telemetry table in a new folder."""
    telemetry(spark, rows).write.parquet(f"{tmp}/telemetry.parquet")
    return tmp


def test_forecast_outputs_round_trip(spark):
    rows = series_rows([50 + (i % 7) for i in range(30)]) + series_rows(
        [5 + (i % 4) for i in range(12)], key=LONG, start_id=500, capacity=40.0) + series_rows(
        [3.5], key=ODD, start_id=600, capacity=None)
    run = forecast.forecast_capacity(telemetry(spark, rows), "peak", "arima", horizon=5)
    out = new_dir()
    run.write(out)
    got = {(r.macdomain, r.date): r.value for r in sinks.read_dated_values(spark, f"{out}/actual").collect()}
    assert got[(KEY[2], dt.date(2018, 1, 1))] == 50.0 and got[(ODD[2], dt.date(2018, 1, 1))] == 3.5 and len(got) == 43
    pred = sinks.read_dated_values(spark, f"{out}/predict")
    assert pred.where(F.col("macdomain") == LONG[2]).count() == 5
    with pytest.raises(Exception, match="(?i)exists"):
        run.write(out)
    run.write(out, overwrite=True)
    capacity = {r.macdomain: r.value for r in sinks.read_capacity(spark, f"{out}/capacity").collect()}
    assert capacity == {KEY[2]: 100.0, LONG[2]: 40.0, ODD[2]: None}


def test_dates_are_written_in_the_pattern_asked_for(spark):
    out = new_dir()
    df = spark.createDataFrame([("a", "b", "c", dt.date(2018, 2, 3), 1.5)], "phub string, cmts string, macdomain string, date date, value double")
    sinks.write_dated_values(df, out, date_format="MM/dd/yyyy")
    assert [r.value for r in spark.read.text(out).collect()] == ["a,b,c,02/03/2018,1.5"]


FORECASTS = {"arima_capacity": (forecast.run_arima_capacity_forecast, 40), "lstm_capacity": (forecast.run_lstm_capacity_forecast, 40),
             "arima_average": (forecast.run_arima_average_capacity_forecast, 40),
             "arima_trend": (forecast.run_arima_trend_capacity_forecast, 59), "lstm_trend": (forecast.run_lstm_trend_capacity_forecast, 59)}


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_jobs_write_what_they_return(spark, name):
    job, n_actual = FORECASTS[name]
    # lowest on January 1st, highest on January 30th: by the ramp's rule 30 - 1 + 30 points
    rows = series_rows([10] + [20 + i % 5 for i in range(28)] + [90] + [30] * 10)
    root = stored(spark, tempfile.mkdtemp(prefix="headroom-in-"), rows)
    out = new_dir()
    found = job(spark, root, out_dir=out)
    rows = found.orderBy("step").collect()
    last = dt.date(2018, 1, 1) + dt.timedelta(days=39 if n_actual == 40 else 59)
    assert [r.date for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 21)]
    assert {r.capacity for r in rows} == {100.0} and {r.status for r in rows} == {"ok"}
    predicted = {r.date: r.value for r in sinks.read_dated_values(spark, f"{out}/predict").collect()}
    assert predicted == pytest.approx({r.date: r.forecast for r in rows})
    assert sinks.read_dated_values(spark, f"{out}/actual").count() == n_actual
    assert sinks.read_capacity(spark, f"{out}/capacity").first().value == 100.0
    with pytest.raises(Exception, match="(?i)exists"):
        job(spark, root, out_dir=out)


@pytest.mark.parametrize("job,n", [(forecast.run_lstm_input_export, 4), (forecast.run_lstm_trend_input_export, 33)])
def test_exports_write_actuals_and_capacity(spark, job, n):
    root = stored(spark, tempfile.mkdtemp(prefix="headroom-in-"), series_rows([1, 2, 3, 4]))
    out = new_dir()
    assert job(spark, root, out_dir=out).count() == n
    assert sinks.read_dated_values(spark, f"{out}/actual").count() == n
    assert sinks.read_capacity(spark, f"{out}/capacity").first().value == 100.0
    with pytest.raises(Exception, match="(?i)exists"):
        job(spark, root, out_dir=out)


def test_export_forecast_sees_repeated_lines_as_points(spark):
    root = tempfile.mkdtemp(prefix="headroom-in-")
    path = "exports/peak/NB1/QX41/cm12.wexl/DOM 8/_actual/part-00000"
    lines = [(path, i, "01/02/2018,7.9") for i in range(3)] + [(path, 3, "01/01/2018,5"), (path, 4, "no comma")]
    spark.createDataFrame(lines, "path string, line_no int, value string").write.parquet(f"{root}/actual_exports.parquet")
    out = new_dir()
    rows = forecast.run_lstm_export_forecast(spark, root, out_dir=out).orderBy("step").collect()
    # 4 points give 2 training points and so no training pair: the last value, truncated, is repeated
    assert [(r.status, r.forecast) for r in rows] == [("last_value", 7.0)] * 20 and rows[0].date == dt.date(2018, 1, 3)
    assert sinks.read_dated_values(spark, f"{out}/predict").count() == 20


def test_replayed_trend_counts_outputs_from_the_ramp_length(spark):
    # minimum on day 0 and maximum on day 1: a ramp of 30 - 1 + 2 = 31 points over 40 points of data
    values = [1.0, 90.0] + [40.0 + i % 3 for i in range(38)]
    root = stored(spark, tempfile.mkdtemp(prefix="headroom-in-"), series_rows(values))
    out = new_dir()
    rows = forecast.run_arima_trend_replay_forecast(spark, root, out_dir=out).orderBy("step").collect()
    assert [r.position for r in rows] == list(range(31, 51))
    assert rows[0].date == dt.date(2018, 1, 2)
    plain = forecast.forecast_capacity(telemetry(spark, series_rows(values))).forecast.orderBy("step").collect()
    assert [r.forecast for r in rows[9:]] == pytest.approx([r.forecast for r in plain[:11]])   # position 40 is the first forecast
    assert sinks.read_dated_values(spark, f"{out}/actual").count() == 31
