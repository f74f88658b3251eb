"""Forecast evaluation: capacity breaches and back-test error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def capacity_breach(forecast: DataFrame, keys: list[str], capacity_col: str = "capacity",
                    date_col: str = "date", value_col: str = "forecast") -> DataFrame:
    """Per group of ``keys``: does the forecast exceed capacity, when first, with what headroom.

    ``forecast`` carries ``keys…, date, forecast, capacity`` (capacity constant
    within a group).  A breach is strictly above capacity; with a null capacity
    there is no breach and the headroom is null.
    """
    over = F.col(value_col) > F.col(capacity_col)
    return forecast.groupBy(*keys).agg(
        F.max(capacity_col).alias("capacity"),
        F.coalesce(F.max(over), F.lit(False)).alias("will_breach"),
        F.min(F.when(over, F.col(date_col))).alias("first_breach_date"),
        F.min(F.col(capacity_col) - F.col(value_col)).alias("headroom"),
    )


def breach_of_forecast_array(fits: DataFrame, capacity_col: str = "capacity",
                             forecast_col: str = "forecast", anchor_col: str = "last_day") -> DataFrame:
    """The breach check on one row per series holding its forecast as an array.

    Adds ``will_breach``, ``first_breach_date`` (anchor plus the first step
    strictly above capacity) and ``headroom`` (smallest capacity minus
    forecast) with array functions on the row itself: no explode, no shuffle.
    """
    cap = F.col(capacity_col)
    over = F.transform(forecast_col, lambda f: f > cap)
    first = F.array_position(over, True)
    return (fits
            .withColumn("will_breach", F.coalesce(F.exists(forecast_col, lambda f: f > cap), F.lit(False)))
            .withColumn("first_breach_date",
                        F.when(first > 0, F.date_add(F.col(anchor_col), first.cast("int"))))
            .withColumn("headroom", F.array_min(F.transform(forecast_col, lambda f: cap - f))))


def error_metrics(pred: DataFrame, keys: list[str], prediction: str = "prediction",
                  label: str = "label") -> DataFrame:
    """``keys…, n, mse, rmse`` of predictions against labels."""
    sq = F.pow(F.col(prediction) - F.col(label), 2)
    return pred.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse")) \
        .withColumn("rmse", F.sqrt("mse"))
