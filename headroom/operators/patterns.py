"""What a series' daily values follow in the long run: a weekly pattern, levels, and a trend towards capacity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField

from headroom import SERIES_KEYS
from headroom.functions import level_shifts, robust_trend, weekly
from headroom.operators.arrays import map_batches, series_arrays
from headroom.operators.series import HORIZON, train_size

K = list(SERIES_KEYS)


def _day_numbers(arrays: DataFrame) -> DataFrame:
    """Days as numbers, which are cheaper to hand to Python than dates."""
    return arrays.withColumn("days", F.transform("days", lambda d: F.unix_date(d)))


def weekly_fits(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``K, last_day, capacity, forecast, rmse, status``: a forecast with each series' weekly pattern.

    ``rmse`` is the one-step error on the last third of the points, with rates
    chosen on those before; it is null for a single point.  ``daily`` has ``K, day,
    value, capacity``.
    """

    def fit(pdf):
        series = [np.asarray(v, float) for v in pdf["values"]]
        forecasts, errors = weekly.forecast_many(series, [np.asarray(d) % 7 for d in pdf["days"]], pdf["train"].to_numpy(), horizon)
        return {"forecast": forecasts, "rmse": errors}

    arrays = _day_numbers(series_arrays(daily, carry_max=("capacity",))).withColumn("train", train_size(F.col("n_obs")))
    fields = [StructField("forecast", ArrayType(DoubleType())), StructField("rmse", DoubleType())]
    return map_batches(arrays, fit, fields, consumed=("values", "days")).select(
        *K, "last_day", "capacity", "forecast", "rmse", F.lit("ok").alias("status"))


def traffic_level_shifts(daily: DataFrame) -> DataFrame:
    """``K, day, level_before, level_after, n_before, n_after`` for each day on which a series moved to a lasting new level.

    Levels are means on a logarithmic scale, so that a doubling counts the same at
    any height and single spikes weigh less.
    """

    def find(pdf):
        out = {name: [] for name in ("cut", "level", "length")}
        for values in pdf["values"]:
            z = np.log1p(np.asarray(values, float))
            cuts = level_shifts.cuts(z)
            runs = np.split(z, cuts)
            out["cut"].append(cuts)
            out["level"].append([float(np.expm1(r.mean())) for r in runs])
            out["length"].append([len(r) for r in runs])
        return out

    fields = [StructField("cut", ArrayType(IntegerType())), StructField("level", ArrayType(DoubleType())),
              StructField("length", ArrayType(LongType()))]
    found = map_batches(_day_numbers(series_arrays(daily).where(F.col("n_obs") >= 2 * level_shifts.SHORTEST)), find, fields)
    cuts = found.select(*K, "days", "level", "length", F.posexplode("cut").alias("i", "cut"))
    return cuts.select(
        *K, F.date_from_unix_date(F.get("days", "cut")).alias("day"), F.get("level", "i").alias("level_before"),
        F.get("level", F.col("i") + 1).alias("level_after"), F.get("length", "i").alias("n_before"),
        F.get("length", F.col("i") + 1).alias("n_after"))


def capacity_exhaustion(daily: DataFrame) -> DataFrame:
    """When each series' long-term trend outgrows its capacity, with the earliest and latest plausible date.

    ``K, capacity, slope, slope_low, slope_high, breach_date, earliest_date,
    latest_date``; a date is null if that isn't within ten years or there is no
    capacity.  Series with a single point have no trend and are left out.
    """
    names = ("slope", "slope_low", "slope_high")

    def look_ahead(pdf):
        out = {name: [] for name in (*names, "ahead")}
        for days, values, capacity in zip(pdf["days"], pdf["values"], pdf["capacity"].astype(float)):
            days, values = np.asarray(days), np.asarray(values, float)
            found = robust_trend.slopes(days, values)
            for name, slope in zip(names, found):
                out[name].append(slope)
            out["ahead"].append([robust_trend.days_until(days, values, slope, capacity) for slope in found])
        return out

    arrays = _day_numbers(series_arrays(daily, carry_max=("capacity",)).where("n_obs >= 2"))
    fields = [StructField(name, DoubleType()) for name in names] + [StructField("ahead", ArrayType(IntegerType()))]
    found = map_batches(arrays, look_ahead, fields, consumed=("values", "days"))
    after = lambda i, name: F.date_add("last_day", F.get("ahead", F.lit(i))).alias(name)
    return found.select(*K, "capacity", *names, after(0, "breach_date"), after(2, "earliest_date"), after(1, "latest_date"))
