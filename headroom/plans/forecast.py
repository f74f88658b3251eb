"""Capacity forecasting jobs: fit per-series models and report future breaches.

:func:`forecast_capacity` is the one entry point for the four forecast modes
(ARIMA or LSTM, on the daily series or on its synthetic trend ramp) over
every series at once.  It returns the actuals, the dated forecast
and the capacity of each series; :meth:`ForecastRun.write` stores them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators import arima, rollup, trend
from headroom.operators.arrays import series_arrays
from headroom.operators.evaluate import breach_of_forecast_array
from headroom.operators.series import HISTORY, HORIZON
from headroom.plans.rollups import telemetry
from headroom.session import new_output, written
from headroom.sources import sinks

K = list(SERIES_KEYS)

MODELS = ("arima", "lstm")


@dataclass
class ForecastRun:
    """A forecast of every series.

    ``fits`` holds one row per series: its key, ``last_day``, ``capacity``,
    ``status`` and the ``forecast`` array.  ``actuals`` is the fitted series
    (``K, date, value``).  :attr:`forecast`, :attr:`capacity` and
    :attr:`breaches` are views of ``fits``.
    """

    actuals: DataFrame
    fits: DataFrame
    keys: tuple[str, ...] = SERIES_KEYS

    @property
    def forecast(self) -> DataFrame:
        """``K, step, date, forecast, capacity, status``."""
        return arima.explode_forecast(self.fits, list(self.keys), ("capacity", "status"))

    @property
    def capacity(self) -> DataFrame:
        """``K, capacity`` of every forecast series."""
        return self.fits.select(*self.keys, "capacity")

    @property
    def breaches(self) -> DataFrame:
        """``K, capacity, last_day, will_breach, first_breach_date, headroom, status``."""
        return breach_of_forecast_array(self.fits).select(
            *self.keys, "capacity", "last_day", "will_breach", "first_breach_date", "headroom", "status")

    def write(self, out_dir: str, overwrite: bool = False) -> ForecastRun:
        """Write ``actual/``, ``predict/`` and ``capacity/`` below ``out_dir``.

        The fits are first kept as a table in the shared folder, so the models run
        once for all outputs; the returned run reads that table.
        """
        out, keys = out_dir.rstrip("/"), list(self.keys)
        run = replace(self, fits=written(self.fits, "forecasts"))
        sinks.write_dated_values(run.actuals, f"{out}/actual", keys=keys, overwrite=overwrite)
        sinks.write_dated_values(run.forecast, f"{out}/predict", "forecast", keys=keys, overwrite=overwrite)
        sinks.write_capacity(run.capacity, f"{out}/capacity", keys=keys, overwrite=overwrite)
        return run


def model_input(tel: DataFrame, base: str = "peak", use_trend: bool = False,
                span: str = "days30", keys: list[str] | None = None) -> DataFrame:
    """``K, day, value, capacity``: the daily series (or its trend ramp) and the capacity.

    Without ``use_trend`` days without a counted sample carry a null value (they
    only contribute capacity); the ramp carries the series' capacity on every
    point.
    """
    keys = list(keys or K)
    daily = rollup.daily_values_with_capacity(tel, base, keys)
    if use_trend:
        ramp = trend.trend_ramp(daily, span=span, keys=keys, carry_max=("capacity",))
        return trend.ramp_as_daily(ramp, carry=("capacity",), keys=keys)
    return daily


def forecast_capacity(tel: DataFrame, base: str = "peak", model: str = "arima", use_trend: bool = False,
                      horizon: int = HORIZON, seed: int = 0, span: str = "days30",
                      keys: list[str] | None = None) -> ForecastRun:
    """Roll up, optionally replace by the trend ramp, fit, and forecast ``horizon`` days.

    ``base`` is ``'peak'`` or ``'average'``; ``model`` is ``'arima'`` or
    ``'lstm'``.  The forecast continues from the last day of the fitted series
    (the ramp's end in trend mode).  Capacity is the largest non-null capacity
    of all the series' rows.  ``keys`` defaults to ``(phub, cmts, macdomain)``;
    add ``cbu`` to keep business units apart.  The plan reads telemetry once:
    capacity rides along in the daily aggregation and in the per-series arrays.
    """
    keys = list(keys or K)
    return forecast_series(model_input(tel, base, use_trend, span, keys), model, horizon, seed, keys)


def forecast_series(series_in: DataFrame, model: str = "arima", horizon: int = HORIZON, seed: int = 0,
                    keys: list[str] | None = None) -> ForecastRun:
    """Fit and forecast series given as :func:`model_input` returns them."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")
    keys = list(keys or K)
    arrays = series_arrays(series_in, keys, carry_max=("capacity",))
    if model == "arima":
        fits = arima.fit_arrays(arrays, horizon=horizon)
    else:
        from headroom.operators import lstm
        fits = lstm.train_arrays(arrays, keys, seed=seed, horizon=horizon).withColumn(
            "status", F.when(F.col("status") == "ok", F.lit("ok")).otherwise(F.lit("last_value")))
    actuals = series_in.where(F.col("value").isNotNull()).select(*keys, F.col("day").alias("date"), "value")
    return ForecastRun(actuals, fits, tuple(keys))


def write_capacity_forecast(spark: SparkSession, root: str, name: str, out_dir: str | None, base: str = "peak",
                            model: str = "arima", use_trend: bool = False, seed: int = 0) -> DataFrame:
    """Forecast every series, write actuals, forecast and capacity, and return the dated forecast.

    Outputs go to ``out_dir``, which must not hold any yet, or to a new folder
    ``headroom-outputs/{name}-…`` in the shared folder.  Telemetry is read once.
    """
    series_in = written(model_input(telemetry(spark, root), base, use_trend), "daily-series")
    return forecast_series(series_in, model, seed=seed).write(out_dir or new_output(spark, name)).forecast


def run_arima_fit(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA(1,0,1) coefficients and fit status of every series' daily peaks."""
    return arima.arima_fit(rollup.daily_values(telemetry(spark, root), "peak"))


def run_arima_capacity_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """20-day ARIMA forecast of daily peaks with each series' capacity, also written."""
    return write_capacity_forecast(spark, root, "arima-capacity", out_dir)


def run_arima_average_capacity_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """20-day ARIMA forecast of daily average traffic with each series' capacity, also written."""
    return write_capacity_forecast(spark, root, "arima-average-capacity", out_dir, base="average")


def run_arima_trend_capacity_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """20-day ARIMA forecast fitted to each series' min-to-max ramp, from the ramp's end; also written."""
    return write_capacity_forecast(spark, root, "arima-trend-capacity", out_dir, use_trend=True)


def replayed_trend(tel: DataFrame, horizon: int = HORIZON) -> ForecastRun:
    """Trend forecasts as an older job made them: outputs of a model of the daily peaks, counted from the ramp's length on.

    A model's outputs are its in-sample values, then its forecasts.  ``fits`` holds
    those at positions ``n .. n + horizon - 1`` (fewer where they end), ``n`` being the
    ramp's length, to be dated from the day after the minimum.  The actuals are the ramps.
    """
    daily = written(rollup.daily_values_with_capacity(tel), "daily-series")
    ramp = trend.trend_ramp(daily)
    points = series_arrays(daily, carry_max=("capacity",))
    first_day = lambda extreme: F.element_at("days", F.array_position("values", extreme("values")).cast("int"))
    points = points.withColumn("lo_day", first_day(F.array_min))
    points = points.withColumn("offset", trend.days30_span(F.col("lo_day"), first_day(F.array_max)))
    fits = arima.model_outputs(points.where("offset BETWEEN 1 AND n_obs + %d" % (horizon - 1)), horizon)
    fits = fits.select(*K, "capacity", "offset", F.col("lo_day").alias("last_day"),
                       F.slice("outputs", F.col("offset") + 1, F.lit(horizon)).alias("forecast"), "status")
    return ForecastRun(ramp, fits)


def run_arima_trend_replay_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Older trend forecast of every series, for comparison with outputs written before; also written."""
    run = replayed_trend(telemetry(spark, root)).write(out_dir or new_output(spark, "arima-trend-replay"))
    steps = arima.explode_forecast(run.fits, K, ("capacity", "offset"))
    return steps.select(*K, "step", (F.col("offset") + F.col("step") - 1).alias("position"), "date", "forecast", "capacity")


def run_arima_backtest_error(spark: SparkSession, root: str) -> DataFrame:
    """One-step ARIMA error on the last third of every series' daily peaks."""
    return arima.arima_backtest(rollup.daily_values(telemetry(spark, root), "peak"))


def breach_report(tel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per series: will the daily-peak ARIMA forecast exceed capacity, and when.

    ``K, capacity, last_day, will_breach, first_breach_date, headroom, status``.
    """
    return forecast_capacity(tel, "peak", "arima", horizon=horizon).breaches


def run_capacity_breach_report(spark: SparkSession, root: str) -> DataFrame:
    """Which series will exceed capacity within 20 days, and when (daily-peak ARIMA)."""
    return breach_report(telemetry(spark, root))


def hub_breach_summary(report: DataFrame) -> DataFrame:
    """Per ``phub``: series, breaching series, earliest breach and smallest headroom."""
    return report.groupBy("phub").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count(F.when(F.col("will_breach"), F.lit(1))).alias("n_breaching"),
        F.min("first_breach_date").alias("earliest_breach"),
        F.min("headroom").alias("min_headroom"),
    )


def run_hub_breach_summary(spark: SparkSession, root: str) -> DataFrame:
    """Forecast capacity breaches summarised per hub."""
    return hub_breach_summary(breach_report(telemetry(spark, root)))


def top_at_risk(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` series with the least headroom (ties by key), ranked 1..k.

    A distributed top-k: each task keeps its best ``k`` rows and only those
    meet in the final sort.
    """
    order = [F.col("headroom").asc(), F.col("phub").asc(), F.col("cmts").asc(), F.col("macdomain").asc()]
    top = report.where(F.col("headroom").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *K, "headroom", "will_breach", "first_breach_date",
    )


def run_top_at_risk_series(spark: SparkSession, root: str) -> DataFrame:
    """The 20 series with the least forecast headroom under capacity."""
    return top_at_risk(breach_report(telemetry(spark, root)))


def run_lstm_fit(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Train each series' LSTM on its scaled recent daily peaks; weights, loss and status."""
    from headroom.operators import lstm
    return lstm.lstm_fit(rollup.daily_values(telemetry(spark, root), "peak"), seed=seed)


def run_lstm_capacity_forecast(spark: SparkSession, root: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """20-day LSTM forecast of daily peaks with each series' capacity, also written."""
    return write_capacity_forecast(spark, root, "lstm-capacity", out_dir, model="lstm", seed=seed)


def run_lstm_trend_capacity_forecast(spark: SparkSession, root: str, seed: int = 0,
                                     out_dir: str | None = None) -> DataFrame:
    """20-day LSTM forecast trained on each series' min-to-max ramp, from the ramp's end; also written."""
    return write_capacity_forecast(spark, root, "lstm-trend-capacity", out_dir, model="lstm", use_trend=True, seed=seed)


def export_input(tel: DataFrame, use_trend: bool = False) -> DataFrame:
    """The actuals and capacity a later LSTM forecast reads: ``K, [j,] date, value, capacity``."""
    daily = rollup.daily_values_with_capacity(tel)
    if use_trend:
        return trend.trend_ramp(daily, carry_max=("capacity",))
    capacity = F.max("capacity").over(Window.partitionBy(*K))
    return daily.select(*K, F.col("day").alias("date"), "value", capacity.alias("capacity")).where("value IS NOT NULL")


def write_export(rows: DataFrame, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Write exported actuals under ``actual/`` and capacity under ``capacity/``; returns the rows as kept meanwhile."""
    out = out_dir.rstrip("/")
    rows = written(rows, "exported-series")
    sinks.write_dated_values(rows, f"{out}/actual", overwrite=overwrite)
    sinks.write_capacity(rows.select(*K, "capacity").distinct(), f"{out}/capacity", overwrite=overwrite)
    return rows


def run_lstm_input_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each series' daily peaks and capacity, exported for a later LSTM forecast."""
    return write_export(export_input(telemetry(spark, root)), out_dir or new_output(spark, "lstm-input"))


def run_lstm_trend_input_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each series' min-to-max ramp and capacity, exported for a later LSTM forecast."""
    return write_export(export_input(telemetry(spark, root), use_trend=True),
                        out_dir or new_output(spark, "lstm-trend-input"))


def run_forecast_model_selection(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Per series: ARIMA or LSTM by back-test error on the same days, and the winner's forecast."""
    from headroom.operators.selection import forecast_model_selection
    return forecast_model_selection(rollup.daily_values(telemetry(spark, root), "peak"), seed=seed)


EXPORT_ROOT = "exports/peak"


def exported_points(exports_df: DataFrame, export_root: str = EXPORT_ROOT) -> DataFrame:
    """``K, day, value``: every loaded line under one export root, as points of its series.

    Repeated lines stay as separate points; a series' points are ordered by
    ``(date, value)`` when they are collected into arrays.
    """
    from headroom.sources import exports as export_files
    prefix = export_root.rstrip("/") + "/"
    lines = exports_df.where(F.col("path").startswith(prefix))
    loaded = export_files.load(lines).where(F.col("root") == export_root.rstrip("/"))
    return loaded.select(*K, F.col("date").alias("day"), "value")


def run_lstm_export_forecast(spark: SparkSession, root: str, seed: int = 0, export_root: str = EXPORT_ROOT,
                             out_dir: str | None = None) -> DataFrame:
    """LSTM forecast of 20 days from exported daily series files (last 120 points), also written."""
    from headroom.operators import lstm
    from headroom.sources.tables import read_table
    points = exported_points(read_table(spark, root, "actual_exports"), export_root)
    # Repeated lines are points too, so a series may have any number; the network sees the last ones.
    latest = Window.partitionBy(*K).orderBy(F.desc("day"), F.desc("value"))
    points = points.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= HISTORY).drop("_n")
    found = written(lstm.lstm_forecast(points, seed=seed).select(*K, "step", "date", "forecast", "status"), "forecasts")
    out = out_dir or new_output(spark, "lstm-export")
    sinks.write_dated_values(found, f"{out.rstrip('/')}/predict", "forecast")
    return found
