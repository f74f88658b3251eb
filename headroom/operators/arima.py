"""ARIMA(1,0,1) per series: fit, forecast, score registered models, back-test.

Fitting runs the conditional-sum-of-squares kernel of
:mod:`headroom.functions.arma` inside Spark tasks, one daily series per row.
Everything around it (rollup, ordering, dating, joins) is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from headroom import SERIES_KEYS
from headroom.functions import arma
from headroom.operators.arrays import map_batches, series_arrays
from headroom.operators.series import HORIZON, train_size
from headroom.session import ship_package

K = list(SERIES_KEYS)

FIT_FIELDS = [
    StructField("c", DoubleType()),
    StructField("phi", DoubleType()),
    StructField("theta", DoubleType()),
    StructField("css", DoubleType()),
    StructField("status", StringType()),
    StructField("forecast", ArrayType(DoubleType())),
]


def fit_arrays(arrays: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fit every row of :func:`series_arrays` and forecast ``horizon`` steps."""

    def fit(pdf):
        series = [np.asarray(v, float) for v in pdf["values"]]
        fits = arma.fit_many(series)
        out = {name: [getattr(f, name) for f in fits] for name in ("c", "phi", "theta", "css", "status")}
        return out | {"forecast": [arma.forecast_fit(y, f, horizon) for y, f in zip(series, fits)]}

    return map_batches(arrays.drop("days"), fit, FIT_FIELDS)


def model_outputs(arrays: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fit every row of :func:`series_arrays`; ``outputs`` holds its in-sample values, then ``horizon`` forecasts."""

    def fit(pdf):
        series = [np.asarray(v, float) for v in pdf["values"]]
        fits = arma.fit_many(series)
        return {"status": [f.status for f in fits],
                "outputs": [np.append(arma.residuals(y, f.c, f.phi, f.theta)[0], arma.forecast_fit(y, f, horizon))
                            for y, f in zip(series, fits)]}

    return map_batches(arrays.drop("days"), fit, [StructField("status", StringType()),
                                                  StructField("outputs", ArrayType(DoubleType()))])


def arima_fit(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``K, c, phi, theta, css, n_obs, status`` for every series with a point."""
    keys = keys or K
    fits = fit_arrays(series_arrays(daily, keys), horizon=0)
    return fits.select(*keys, "c", "phi", "theta", "css", "n_obs", "status")


def arima_series_forecast(daily: DataFrame, horizon: int = HORIZON, keys: list[str] | None = None,
                          carry_max: tuple[str, ...] = ()) -> DataFrame:
    """One row per series: the fit, ``last_day`` and the ``forecast`` array of ``horizon`` steps."""
    keys = keys or K
    return fit_arrays(series_arrays(daily, keys, carry_max=carry_max), horizon=horizon)


def explode_forecast(fits: DataFrame, keys: list[str] | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """``K, step, date, forecast, …extra`` from per-series rows with a ``forecast`` array."""
    keys = keys or K
    out = fits.select(*keys, "last_day", *extra, F.posexplode("forecast").alias("pos", "forecast"))
    return out.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("last_day", (F.col("pos") + 1).cast("int")).alias("date"),
        "forecast", *extra,
    )


def arima_forecast(daily: DataFrame, horizon: int = HORIZON, keys: list[str] | None = None) -> DataFrame:
    """``K, step, date, forecast, status, last_day`` continuing each series past its last day."""
    keys = keys or K
    return explode_forecast(arima_series_forecast(daily, horizon, keys), keys, ("status", "last_day"))


def scored(models: DataFrame, arrays: DataFrame, horizon: int, keys: list[str]) -> DataFrame:
    """``models`` joined with their series' rows in ``arrays``, with arrays ``residual`` and ``forecast``.

    The models of an Arrow batch are scored together; columns that scoring
    doesn't need pass through as they are.
    """
    joined = models.select("model_id", *keys, "base", "c", "phi", "theta").join(arrays, keys + ["base"])
    ship_package(models.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = batch.column("values")
            starts = np.asarray(series.offsets, dtype=np.int64)
            y, starts = np.asarray(series.flatten()), starts - starts[0]
            c, phi, theta = (np.asarray(batch.column(name)) for name in ("c", "phi", "theta"))
            e = arma.residuals_many(y, starts, c, phi, theta)
            steps = np.empty((batch.num_rows, horizon))
            last = starts[1:] - 1
            for k in range(horizon):
                steps[:, k] = c + phi * (steps[:, k - 1] if k else y[last]) + (0 if k else theta * e[last])
            lists = [pa.ListArray.from_arrays(pa.array(starts, type=pa.int32()), pa.array(e)),
                     pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * horizon, type=pa.int32()), pa.array(steps.ravel()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "residual", "forecast"])

    fields = [StructField(name, ArrayType(DoubleType())) for name in ("residual", "forecast")]
    return joined.mapInArrow(score, StructType(joined.schema.fields + fields))


def score_models(models: DataFrame, arrays: DataFrame, horizon: int = HORIZON,
                 keys: list[str] | None = None) -> DataFrame:
    """Score fixed coefficients: in-sample fits and residuals, then ``horizon`` forecasts.

    ``models`` carries ``model_id, keys…, base, c, phi, theta``; ``arrays`` is
    :func:`series_arrays` keyed by ``keys + ['base']``.  Output rows follow the
    registered-model layout ``model_id, idx, day, kind, value, residual``.
    """
    # fit rows and forecast rows come out of one explode, so the scoring runs once
    fit_rows = F.transform(
        F.arrays_zip("days", "values", "residual"),
        lambda z, i: F.struct(i.cast("int").alias("idx"), z["days"].alias("day"), F.lit("fit").alias("kind"),
                              (z["values"] - z["residual"]).alias("value"), z["residual"].alias("residual")))
    forecast_rows = F.transform(
        "forecast",
        lambda f, i: F.struct((F.col("n_obs") + i).cast("int").alias("idx"),
                              F.date_add(F.col("last_day"), (i + 1).cast("int")).alias("day"),
                              F.lit("forecast").alias("kind"), f.alias("value"),
                              F.lit(None).cast("double").alias("residual")))
    rows = scored(models, arrays, horizon, keys or K).select("model_id", F.explode(F.concat(fit_rows, forecast_rows)).alias("r"))
    return rows.select("model_id", "r.idx", "r.day", "r.kind", "r.value", "r.residual")


def forecast_models(models: DataFrame, arrays: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each model's ``forecast`` array with the columns of its series' row in ``arrays``, keyed by ``K`` and ``base``."""
    return scored(models, arrays.drop("days"), horizon, K).drop("values", "residual")


BACKTEST_FIELDS = [
    StructField("n", LongType()),
    StructField("mse", DoubleType()),
    StructField("status", StringType()),
]


def arima_backtest(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fit on the first ``floor(0.67 N)`` points and score one-step errors on the rest.

    ``K, n, mse, rmse, status`` for every series with a training point and a
    back-test point.
    """
    keys = keys or K
    arrays = series_arrays(daily, keys)
    arrays = arrays.withColumn("train", train_size(F.col("n_obs"))).where(
        (F.col("train") >= 1) & (F.col("n_obs") - F.col("train") >= 1))

    def score(pdf):
        series = [np.asarray(v, float) for v in pdf["values"]]
        fits = arma.fit_many([y[:t] for y, t in zip(series, pdf["train"])])
        errors = [arma.backtest(y, t, f) for y, t, f in zip(series, pdf["train"], fits)]
        return {"n": [len(e) for e in errors], "mse": [np.mean(e ** 2) for e in errors], "status": [f.status for f in fits]}

    out = map_batches(arrays.drop("days"), score, BACKTEST_FIELDS)
    return out.select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "status")
