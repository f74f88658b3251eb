"""Per-series LSTM: train, forecast, and score registered models.

Training runs the NumPy trainer of :mod:`headroom.functions.lstm_net` inside
tasks on one row per series (its daily values, bounded by the calendar).
Scoring registered models is pure Spark: the network is a column expression
and the recursive forecast an ``aggregate`` over the steps.

The window is the last 120 points, truncated toward zero, min-max scaled over
the window; the first ``floor(0.67 N)`` points train and the rest back-test;
within a segment point ``s`` is paired with label ``s+1`` and the last pair is
dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField

from headroom import SERIES_KEYS
from headroom.functions import lstm_net
from headroom.operators.arrays import map_batches, series_arrays
from headroom.operators.series import HISTORY, HORIZON, TRAIN_PERCENT, lag_pairs, model_window, scale, unscale

K = list(SERIES_KEYS)

REPLAY_HORIZON = 100


def window_arrays(values: np.ndarray, n: int = HISTORY, truncate: bool = True, fit_on: str = "window"):
    """Window values, bounds, scaled values and the training pairs of one series.

    The window is the last ``n`` values, truncated toward zero unless
    ``truncate=False``; the bounds come from the whole window, or from its
    training part with ``fit_on='train'``.
    """
    v = np.asarray(values, float)[-n:]
    if truncate:
        v = np.trunc(v)
    t = (TRAIN_PERCENT * len(v)) // 100
    fitted = v if fit_on == "window" or t == 0 else v[:t]
    lo, hi = float(fitted.min()), float(fitted.max())
    rng = hi - lo if hi != lo else 1.0
    s = (v - lo) / rng
    x = s[0:max(t - 2, 0)]
    y = s[1:max(t - 1, 1)] if t >= 3 else s[0:0]
    return v, lo, hi, s, x, y


FIT_FIELDS = [
    StructField("weights", ArrayType(DoubleType())),
    StructField("lo", DoubleType()),
    StructField("hi", DoubleType()),
    StructField("loss", DoubleType()),
    StructField("n_obs", IntegerType()),
    StructField("status", StringType()),
    StructField("forecast", ArrayType(DoubleType())),
]


def train_arrays(arrays: DataFrame, keys: list[str], seed: int = 0, horizon: int = 0,
                 epochs: int = lstm_net.EPOCHS, truncate: bool = True, fit_on: str = "window") -> DataFrame:
    """Train one network per row of :func:`series_arrays` and forecast ``horizon`` steps.

    All series of an Arrow batch train together in NumPy (each with its own
    seed, shuffles and optimiser state, so results do not depend on the
    batching).  Rows without a training pair get status ``'no_data'`` (null
    weights) and a forecast that repeats the last window value.
    """
    key_names = list(keys)

    def run(pdf):
        windows = [window_arrays(v, truncate=truncate, fit_on=fit_on) for v in pdf["values"]]
        trained = [k for k, w in enumerate(windows) if len(w[4]) > 0]
        rngs = [lstm_net.key_seed(seed, tuple(pdf[c].iloc[k] for c in key_names)) for k in trained]
        theta, losses = lstm_net.train_many([windows[k][4] for k in trained], [windows[k][5] for k in trained],
                                            rngs, epochs=epochs)
        ahead = lstm_net.recursive_forecast_many(theta, np.array([windows[k][3][-1] for k in trained]), horizon)
        out = {name: [] for name in ("weights", "lo", "hi", "loss", "n_obs", "status", "forecast")}
        row_of = {k: j for j, k in enumerate(trained)}
        for k, (v, lo, hi, s, x, y) in enumerate(windows):
            out["lo"].append(lo)
            out["hi"].append(hi)
            if k in row_of:
                j = row_of[k]
                width = hi - lo if hi != lo else 1.0
                out["weights"].append([float(w) for w in theta[j]])
                out["loss"].append(float(losses[j]))
                out["n_obs"].append(int(len(x)))
                out["status"].append("ok")
                out["forecast"].append([float(p * width + lo) for p in ahead[j]])
            else:
                out["weights"].append(None)
                out["loss"].append(None)
                out["n_obs"].append(0)
                out["status"].append("no_data")
                out["forecast"].append([float(v[-1])] * horizon)
        return out

    return map_batches(arrays.drop("days", "n_obs"), run, FIT_FIELDS)


def lstm_fit(daily: DataFrame, seed: int = 0, keys: list[str] | None = None,
             epochs: int = lstm_net.EPOCHS, truncate: bool = True, fit_on: str = "window") -> DataFrame:
    """``K, weights, lo, hi, loss, n_obs, status`` for every series with a point."""
    keys = keys or K
    fits = train_arrays(series_arrays(daily, keys), keys, seed=seed, horizon=0, epochs=epochs,
                        truncate=truncate, fit_on=fit_on)
    return fits.select(*keys, "weights", "lo", "hi", "loss", "n_obs", "status")


def lstm_forecast(daily: DataFrame, horizon: int = HORIZON, seed: int = 0,
                  keys: list[str] | None = None, truncate: bool = True, fit_on: str = "window") -> DataFrame:
    """``K, step, date, forecast, status, last_day``: train, then forecast recursively.

    Status is ``'ok'``, or ``'last_value'`` when the series has no training
    pair (the forecast then repeats the last window value).
    """
    keys = keys or K
    fits = train_arrays(series_arrays(daily, keys), keys, seed=seed, horizon=horizon,
                        truncate=truncate, fit_on=fit_on)
    out = fits.select(
        *keys, "last_day",
        F.when(F.col("status") == "ok", F.lit("ok")).otherwise(F.lit("last_value")).alias("status"),
        F.posexplode("forecast").alias("pos", "forecast"))
    return out.select(
        *keys, (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("last_day", (F.col("pos") + 1).cast("int")).alias("date"),
        "forecast", "status", "last_day")


# ---- registered models -------------------------------------------------------------------

def usable_lstm_models(models: DataFrame) -> DataFrame:
    """LSTM models that can be scored: 36 weights and both scaling bounds."""
    return models.where(
        (F.col("kind") == "lstm") & F.col("weights").isNotNull()
        & (F.size("weights") == lstm_net.N_WEIGHTS) & F.col("lo").isNotNull() & F.col("hi").isNotNull())


def _model_scaled(v: Column) -> Column:
    return scale(v, F.col("lo"), F.col("hi"))


def _model_unscaled(p: Column) -> Column:
    return unscale(p, F.col("lo"), F.col("hi"))


def model_windows(models: DataFrame, daily_by_base: DataFrame) -> DataFrame:
    """Join usable LSTM models to the window of their series and base.

    ``model_id, weights, lo, hi`` plus the window columns ``idx, day, value
    (truncated), segment, pos, n_points, last_day`` (window bounds are
    dropped: models carry their own).
    """
    keys = K + ["base"]
    win = model_window(daily_by_base, keys=keys).drop("lo", "hi", "scaled")
    m = usable_lstm_models(models).select("model_id", *keys, "weights", "lo", "hi")
    return m.join(win, keys)


def model_predictions(models: DataFrame, daily_by_base: DataFrame) -> DataFrame:
    """``model_id, segment, day, label, prediction`` for every lag sample of every model window."""
    w = model_windows(models, daily_by_base)
    pairs = lag_pairs(w, feature="value", keys=["model_id"])
    x = _model_scaled(F.get("features", 0))
    return pairs.select(
        "model_id", "segment", F.col("label_day").alias("day"), F.col("label").alias("label"),
        _model_unscaled(lstm_net.net_column(x, F.col("weights"))).alias("prediction"))


def _recursive(x0: Column, weights: Column, h: int) -> Column:
    """Array of ``h`` scaled predictions, each fed back as the next input."""
    steps = F.sequence(F.lit(1), F.lit(h))
    chain = F.aggregate(
        steps, F.array(x0.cast("double")),
        lambda acc, _: F.concat(acc, F.array(lstm_net.net_column(F.element_at(acc, -1), weights))))
    return F.slice(chain, 2, h)


def model_forecast(models: DataFrame, daily_by_base: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``model_id, step, date, forecast``: recursive forecast from the last window value."""
    w = model_windows(models, daily_by_base)
    last = w.where(F.col("idx") == F.col("n_points") - 1)
    preds = last.select(
        "model_id", "lo", "hi", F.col("day").alias("last_day"),
        F.posexplode(_recursive(_model_scaled(F.col("value")), F.col("weights"), horizon)).alias("pos", "p"))
    return preds.select(
        "model_id", (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("last_day", (F.col("pos") + 1).cast("int")).alias("date"),
        _model_unscaled(F.col("p")).alias("forecast"))


def model_replay_forecast(models: DataFrame, daily_by_base: DataFrame,
                          horizon: int = REPLAY_HORIZON) -> DataFrame:
    """Replay forecast: re-score the window's first points and date them as future days.

    Takes the first ``min(N, h)`` window points; point ``s`` (``s <= min(N, h) - 3``)
    gives step ``s + 1``, dated the last window day plus ``s + 1``.
    """
    w = model_windows(models, daily_by_base)
    limit = F.least(F.col("n_points"), F.lit(horizon))
    kept = w.where(F.col("idx") <= limit - 3)
    x = _model_scaled(F.col("value"))
    return kept.select(
        "model_id", (F.col("idx") + 1).cast("int").alias("step"),
        F.date_add("last_day", (F.col("idx") + 1).cast("int")).alias("date"),
        _model_unscaled(lstm_net.net_column(x, F.col("weights"))).alias("forecast"))


def forecast_timeline(models: DataFrame, daily_by_base: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Actuals, train fit, back-test fit and forecast of each model on one dated axis.

    One pass over the model windows: a point's fit is the network applied to
    the previous point of its segment (points ``1 .. M-2`` of a segment are
    labels), and the last window point also emits the dated forecast rows.
    """
    w = model_windows(models, daily_by_base)
    seg = Window.partitionBy("model_id", "segment").orderBy("pos")
    m = F.count(F.lit(1)).over(Window.partitionBy("model_id", "segment"))
    prev = F.lag("value").over(seg)
    fit = F.when((F.col("pos") >= 1) & (F.col("pos") <= m - 2),
                 _model_unscaled(lstm_net.net_column(_model_scaled(prev), F.col("weights"))))
    w = w.withColumn("_fit", fit)
    null = F.lit(None).cast("double")
    point = F.array(F.struct(
        F.col("day").alias("date"), F.col("value").alias("actual"),
        F.when(F.col("segment") == "train", F.col("_fit")).alias("train_fit"),
        F.when(F.col("segment") == "backtest", F.col("_fit")).alias("backtest_fit"),
        null.alias("forecast")))
    ahead = _recursive(_model_scaled(F.col("value")), F.col("weights"), horizon)
    future = F.transform(ahead, lambda p, i: F.struct(
        F.date_add(F.col("last_day"), (i + 1).cast("int")).alias("date"), null.alias("actual"),
        null.alias("train_fit"), null.alias("backtest_fit"), _model_unscaled(p).alias("forecast")))
    rows = F.when(F.col("idx") == F.col("n_points") - 1, F.concat(point, future)).otherwise(point)
    return w.select("model_id", F.explode(rows).alias("r")).select(
        "model_id", "r.date", "r.actual", "r.train_fit", "r.backtest_fit", "r.forecast")
