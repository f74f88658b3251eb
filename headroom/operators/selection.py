"""Per-series model choice: ARIMA or LSTM, by back-test error on the same days.

Both models see the LSTM window (last 120 daily values, truncated toward zero)
split at ``floor(0.67 N)``.  The LSTM is trained on the training pairs and
predicts its back-test labels (positions ``T+1 .. N-2``); ARIMA(1,0,1) is
fitted to the training points and its one-step recursion, fed with actual
values, predicts the same positions.  The model with the lower RMSE on those
days wins (ARIMA on ties or when there is nothing to compare) and forecasts
the horizon from the full series.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from headroom import SERIES_KEYS
from headroom.functions import arma, lstm_net
from headroom.operators.arrays import map_batches, series_arrays
from headroom.operators.lstm import window_arrays
from headroom.operators.series import HORIZON, TRAIN_PERCENT

K = list(SERIES_KEYS)

SELECT_FIELDS = [
    StructField("model", StringType()),
    StructField("arima_rmse", DoubleType()),
    StructField("lstm_rmse", DoubleType()),
    StructField("n_compared", LongType()),
    StructField("forecast", ArrayType(DoubleType())),
]


def choose_batch(pdf, seed: int, horizon: int) -> dict:
    """Compare both models on the shared back-test days of every series in a batch.

    The LSTMs of all series are trained together (each with its own seed,
    exactly as for the LSTM forecast); the winner forecasts ``horizon`` days.
    """
    out = {f.name: [] for f in SELECT_FIELDS}
    windows = [window_arrays(np.asarray(v, float)) for v in pdf["values"]]
    trained = [k for k, w in enumerate(windows) if len(w[4]) > 0]
    rngs = [lstm_net.key_seed(seed, tuple(pdf[c].iloc[k] for c in K)) for k in trained]
    theta, _ = lstm_net.train_many([windows[k][4] for k in trained], [windows[k][5] for k in trained], rngs)
    ahead = lstm_net.recursive_forecast_many(theta, np.array([windows[k][3][-1] for k in trained]), horizon)
    row_of = {k: j for j, k in enumerate(trained)}
    past = arma.fit_many([w[0][:TRAIN_PERCENT * len(w[0]) // 100] for w in windows])
    series = [np.asarray(v, float) for v in pdf["values"]]
    full = arma.fit_many(series) if horizon else past
    for k, (v, lo, hi, s, x, lab) in enumerate(windows):
        n = len(v)
        t = TRAIN_PERCENT * n // 100
        width = hi - lo if hi != lo else 1.0
        days = np.arange(t + 1, n - 1)          # back-test label positions the LSTM scores
        arima_rmse = lstm_rmse = None
        if len(days) > 0 and t >= 1:
            errs = arma.backtest(v, t, past[k])
            arima_rmse = float(np.sqrt(np.mean(errs[days - t] ** 2)))
            if k in row_of:
                pred = lstm_net.predict(theta[row_of[k]], s[days - 1]) * width + lo
                lstm_rmse = float(np.sqrt(np.mean((pred - v[days]) ** 2)))
        use_lstm = arima_rmse is not None and lstm_rmse is not None and lstm_rmse < arima_rmse
        if use_lstm:
            fc = ahead[row_of[k]] * width + lo
        else:
            fc = arma.forecast_fit(series[k], full[k], horizon)
        out["model"].append("lstm" if use_lstm else "arima")
        out["arima_rmse"].append(arima_rmse)
        out["lstm_rmse"].append(lstm_rmse)
        out["n_compared"].append(int(len(days)))
        out["forecast"].append([float(f) for f in fc])
    return out


def model_comparison(daily: DataFrame, horizon: int = HORIZON, seed: int = 0) -> DataFrame:
    """One row per series: ``K, model, arima_rmse, lstm_rmse, n_compared, last_day, forecast``."""
    arrays = series_arrays(daily)
    return map_batches(arrays.drop("days"), lambda pdf: choose_batch(pdf, seed, horizon), SELECT_FIELDS)


def forecast_model_selection(daily: DataFrame, horizon: int = HORIZON, seed: int = 0) -> DataFrame:
    """``K, model, arima_rmse, lstm_rmse, n_compared, step, date, forecast``."""
    chosen = model_comparison(daily, horizon, seed)
    out = chosen.select(*K, "model", "arima_rmse", "lstm_rmse", "n_compared", "last_day",
                        F.posexplode("forecast").alias("pos", "forecast"))
    return out.select(*K, "model", "arima_rmse", "lstm_rmse", "n_compared",
                      (F.col("pos") + 1).cast("int").alias("step"),
                      F.date_add("last_day", (F.col("pos") + 1).cast("int")).alias("date"), "forecast")


def accuracy_by_hub(daily: DataFrame, seed: int = 0) -> DataFrame:
    """Per ``phub``: series compared, mean back-test RMSE of each model, and how often each wins.

    Only series where both models were scored on the same days count.
    """
    cmp = model_comparison(daily, horizon=0, seed=seed).where(
        F.col("arima_rmse").isNotNull() & F.col("lstm_rmse").isNotNull())
    return cmp.groupBy("phub").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("arima_rmse").alias("arima_mean_rmse"),
        F.avg("lstm_rmse").alias("lstm_mean_rmse"),
        F.count(F.when(F.col("model") == "arima", F.lit(1))).alias("arima_wins"),
        F.count(F.when(F.col("model") == "lstm", F.lit(1))).alias("lstm_wins"),
    )
