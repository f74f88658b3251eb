"""How far breach forecasts can be trusted: their probability, and how past ones turned out."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from headroom import SERIES_KEYS
from headroom.functions import arma
from headroom.operators import arima, rollup
from headroom.operators.arrays import map_batches, series_arrays
from headroom.operators.series import HORIZON
from headroom.plans.rollups import telemetry
from headroom.session import new_output, task_parallelism, written

K = list(SERIES_KEYS)


def chance_above(limit: float, mean: float, deviation: float) -> float:
    """Probability that a normal value exceeds ``limit``; without deviation, whether ``mean`` does."""
    if deviation == 0:
        return float(mean > limit)
    return 0.5 * math.erfc((limit - mean) / (deviation * math.sqrt(2)))


def breach_probability(tel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``K, step, date, forecast, sd, capacity, probability`` that the daily peak exceeds the series' capacity.

    Errors of the ARIMA model are taken as independent and normal.  Series with a
    single point have no error to judge by and are left out; without a capacity
    the probability is null.
    """
    arrays = series_arrays(rollup.daily_values_with_capacity(tel), carry_max=("capacity",)).where("n_obs >= 2")

    def outlook(pdf):
        series = [np.asarray(v, float) for v in pdf["values"]]
        fits = arma.fit_many(series)
        out = {"forecast": [arma.forecast_fit(y, f, horizon) for y, f in zip(series, fits)],
               "sd": [arma.forecast_deviation(f, len(y), horizon) for y, f in zip(series, fits)]}
        return out | {"probability": [None if np.isnan(limit) else [chance_above(limit, m, d) for m, d in zip(means, sds)]
                                      for limit, means, sds in zip(pdf["capacity"].astype(float), out["forecast"], out["sd"])]}

    fields = [StructField(name, ArrayType(DoubleType())) for name in ("forecast", "sd", "probability")]
    steps = arima.explode_forecast(map_batches(arrays.drop("days"), outlook, fields), K, ("capacity", "sd", "probability"))
    at_step = lambda name: F.get(name, F.col("step") - 1).alias(name)
    return steps.select(*K, "step", "date", "forecast", at_step("sd"), "capacity", at_step("probability"))


def run_breach_probability(spark: SparkSession, root: str) -> DataFrame:
    """How likely each series exceeds its capacity on each of the next 20 days."""
    return breach_probability(telemetry(spark, root))


def monthly_histories(daily: DataFrame) -> DataFrame:
    """Each series with what was known of it at its last day with data in each month.

    ``K, values, ends, last_days, capacities``: all its points and, for each of those
    days by which a capacity was known, the number of points up to then, the day as a
    number and the largest capacity seen.  ``daily`` is
    :func:`rollup.daily_values_with_capacity`.
    """
    so_far = Window.partitionBy(*K).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    spread = daily.repartition(task_parallelism(daily.sparkSession), *K)
    known = spread.withColumn("capacity", F.max("capacity").over(so_far)).where("value IS NOT NULL")
    points = known.groupBy(*K).agg(F.sort_array(F.collect_list(F.struct("day", "value", "capacity"))).alias("points"))
    point = lambda i: F.get("points", i)
    month = lambda i: F.trunc(point(i)["day"], "month")
    ends = F.filter(F.sequence(F.lit(1), F.size("points")),
                    lambda n: ~month(n - 1).eqNullSafe(month(n)) & point(n - 1)["capacity"].isNotNull())
    return points.withColumn("ends", ends).where(F.size("ends") > 0).select(
        *K, F.col("points.value").alias("values"), "ends",
        F.transform("ends", lambda n: F.unix_date(point(n - 1)["day"])).alias("last_days"),
        F.transform("ends", lambda n: point(n - 1)["capacity"]).alias("capacities"))


def replay_forecasts(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast from the end of every past month and set the result against what happened.

    ``K, origin, step, date, forecast, capacity, actual, predicted_breach,
    actual_breach`` for each forecast day that has data, where a capacity was known.
    """
    def replay(pdf):
        series = [np.asarray(v, float) for v in pdf["values"]]
        fits = arma.fit_beginnings(series, list(pdf["ends"]))
        return {"forecasts": [[arma.forecast_fit(y[:end], fit, horizon) for end, fit in zip(ends, of_series)]
                              for y, ends, of_series in zip(series, pdf["ends"], fits)]}

    replayed = map_batches(monthly_histories(daily), replay, [StructField("forecasts", ArrayType(ArrayType(DoubleType())))], ("values", "ends"))
    fits = replayed.select(*K, F.inline(F.arrays_zip("last_days", "capacities", "forecasts"))).select(
        *K, F.date_from_unix_date("last_days").alias("last_day"), F.col("capacities").alias("capacity"), F.col("forecasts").alias("forecast"))
    steps = arima.explode_forecast(fits.withColumn("origin", F.col("last_day")), K, ("capacity", "origin"))
    actual = daily.where("value IS NOT NULL").select(*K, F.col("day").alias("date"), F.col("value").alias("actual"))
    return steps.join(actual, K + ["date"]).select(
        *K, "origin", "step", "date", "forecast", "capacity", "actual",
        (F.col("forecast") > F.col("capacity")).alias("predicted_breach"),
        (F.col("actual") > F.col("capacity")).alias("actual_breach"))


def forecast_accuracy(scored: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per step ahead: predicted, actual and rightly predicted breaches, with precision and recall."""
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    counts = scored.groupBy("step").agg(
        F.count(F.lit(1)).alias("n_scored"), count(F.col("predicted_breach")).alias("n_predicted"),
        count(F.col("actual_breach")).alias("n_actual"),
        count(F.col("predicted_breach") & F.col("actual_breach")).alias("n_hit"))
    steps = scored.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
    return steps.join(counts, "step", "left").fillna(0).select(
        "step", "n_scored", "n_predicted", "n_actual", "n_hit",
        F.try_divide("n_hit", "n_predicted").alias("precision"), F.try_divide("n_hit", "n_actual").alias("recall"))


def run_breach_forecast_accuracy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How often breaches that past forecasts predicted came true, per day ahead; every scored forecast is written."""
    daily = written(rollup.daily_values_with_capacity(telemetry(spark, root)), "daily-series")
    out = out_dir or new_output(spark, "scored-forecasts")
    replay_forecasts(daily).write.parquet(out)
    return forecast_accuracy(spark.read.parquet(out))
