"""Forecasts of series, CMTSs and hubs that add up.

Forecasts made separately for the parts and for the whole contradict each other.
Here they are moved as little as possible, by least squares, until every CMTS is
the sum of its series and every hub the sum of its CMTSs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators import arima
from headroom.operators.arrays import series_arrays
from headroom.operators.series import HORIZON
from headroom.session import written

K = list(SERIES_KEYS)
MEMBER = ["level", *K]

RECENT_DAYS = 30     # a series without data in its hub's last 30 days takes no part


def member_values(daily: DataFrame) -> DataFrame:
    """``level, K, day, value`` without gaps up to the hub's last day, for every series, CMTS and hub.

    A missing day has the latest earlier value.  ``daily`` has ``K, day, value``.
    """
    ends = daily.groupBy("phub").agg(F.max("day").alias("end"))
    by_day = Window.partitionBy(*K).orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "end")
    last = F.max("day").over(Window.partitionBy(*K))
    held = daily.join(ends, "phub").withColumn("until", until).withColumn("last", last).where(
        F.col("last") > F.date_sub("end", RECENT_DAYS))
    series = written(held.select(*K, F.explode(F.sequence("day", "until")).alias("day"), "value"), "held-values")
    nothing = F.lit(None).cast("string")
    cmts = series.groupBy("phub", "cmts", "day").agg(F.sum("value").alias("value"))
    hubs = series.groupBy("phub", "day").agg(F.sum("value").alias("value"))
    return (series.select(F.lit("series").alias("level"), *K, "day", "value")
            .unionByName(cmts.select(F.lit("cmts").alias("level"), "*", nothing.alias("macdomain")))
            .unionByName(hubs.select(F.lit("phub").alias("level"), "*", nothing.alias("cmts"), nothing.alias("macdomain"))))


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add ``forecast``, the nearest values to ``base_forecast`` that add up, to ``level, K, step, base_forecast``.

    With c and n the base forecast and the number of series of a CMTS, b the sum of
    its series' base forecasts and h the base forecast of its hub, the optimum has a
    closed form: the CMTS's total is (b + n c - n (T - h)) / (1 + n), where T, the
    hub's total, follows from adding these up.  Each of its series moves by
    (c - total) + (h - T).
    """
    at = lambda level: forecasts.where(F.col("level") == level)
    sums = at("series").groupBy("phub", "cmts", "step").agg(F.sum("base_forecast").alias("b"), F.count(F.lit(1)).alias("n"))
    cmts = at("cmts").select("phub", "cmts", "step", F.col("base_forecast").alias("c")).join(sums, ["phub", "cmts", "step"])
    totals = cmts.groupBy("phub", "step").agg(F.sum((F.col("b") + F.col("n") * F.col("c")) / (1 + F.col("n"))).alias("a"),
                                              F.sum(F.col("n") / (1 + F.col("n"))).alias("w"))
    hubs = at("phub").select("phub", "step", F.col("base_forecast").alias("h")).join(totals, ["phub", "step"])
    hubs = hubs.select("phub", "step", "h", ((F.col("a") + F.col("h") * F.col("w")) / (1 + F.col("w"))).alias("hub_total"))
    excess = F.col("hub_total") - F.col("h")
    cmts = cmts.join(hubs, ["phub", "step"]).select("phub", "cmts", "step", (
        (F.col("b") + F.col("n") * (F.col("c") - excess)) / (1 + F.col("n"))).alias("total"), "c", excess.alias("excess"))
    columns = forecasts.columns
    series = at("series").join(cmts, ["phub", "cmts", "step"]).withColumn(
        "forecast", F.col("base_forecast") + F.col("c") - F.col("total") - F.col("excess"))
    parts = [series, at("cmts").join(cmts.withColumnRenamed("total", "forecast"), ["phub", "cmts", "step"]),
             at("phub").join(hubs.withColumnRenamed("hub_total", "forecast"), ["phub", "step"])]
    return parts[0].select(*columns, "forecast").union(parts[1].select(*columns, "forecast")).union(parts[2].select(*columns, "forecast"))


def reconciled_forecast(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``level, K, step, date, base_forecast, forecast`` of every series, CMTS and hub after the hub's last day."""
    fits = arima.fit_arrays(series_arrays(member_values(daily), MEMBER), horizon)
    steps = arima.explode_forecast(fits, MEMBER).withColumnRenamed("forecast", "base_forecast")
    return reconcile(written(steps, "member-forecasts"))
