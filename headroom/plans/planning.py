"""Capacity-planning views built on the forecasts and the telemetry history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators import rollup
from headroom.plans.forecast import forecast_capacity
from headroom.plans.rollups import telemetry
from headroom.sources.telemetry import distinct_samples

K = list(SERIES_KEYS)

UPGRADE_WINDOW_DAYS = 30


def utilization_forecast(tel: DataFrame) -> DataFrame:
    """``K, step, date, forecast, capacity, utilization``: forecast daily peak as a share of capacity.

    Lets planners act at a threshold below capacity (say 80%) instead of at the
    breach itself.  Utilization is null when capacity is null or 0.
    """
    fc = forecast_capacity(tel, "peak", "arima").forecast
    cap = F.col("capacity")
    return fc.select(*K, "step", "date", "forecast", "capacity",
                     F.when(cap.isNull() | (cap == 0), F.lit(None).cast("double"))
                     .otherwise(F.col("forecast") / cap).alias("utilization"))


def run_utilization_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast daily peak utilization of every series for the next 20 days."""
    return utilization_forecast(telemetry(spark, root))


def upgrade_effect(tel: DataFrame, days: int = UPGRADE_WINDOW_DAYS) -> DataFrame:
    """Per capacity change: mean daily peak and utilization in the ``days`` before and after it.

    A change is a day whose largest capacity differs from the series' previous
    day with a capacity (the first such day of a series is not a change).  The
    before/after means use the daily peaks of the ``days`` calendar days on
    each side, against the old and the new capacity.
    """
    daily = rollup.daily_utilization(tel)
    caps = (distinct_samples(tel, K + ["sample_id", "ts", "capacity"])
            .where(F.col("capacity").isNotNull())
            .groupBy(*K, "day").agg(F.max("capacity").alias("day_capacity")))
    prev = F.lag("day_capacity").over(Window.partitionBy(*K).orderBy("day"))
    changes = (caps.withColumn("old_capacity", prev)
               .where(F.col("old_capacity").isNotNull() & (F.col("old_capacity") != F.col("day_capacity")))
               .select(*K, F.col("day").alias("change_day"), "old_capacity",
                       F.col("day_capacity").alias("new_capacity")))
    # each change expands into its own window of days: an equi-join with a fixed fan-out
    window_days = changes.withColumn(
        "day", F.explode(F.sequence(F.date_sub("change_day", days), F.date_add("change_day", days - 1))))
    joined = window_days.join(daily.select(*K, "day", "peak"), K + ["day"])
    before = F.col("day") < F.col("change_day")
    after = F.col("day") >= F.col("change_day")
    out = joined.groupBy(*K, "change_day", "old_capacity", "new_capacity").agg(
        F.avg(F.when(before, F.col("peak"))).alias("peak_before"),
        F.avg(F.when(after, F.col("peak"))).alias("peak_after"),
    )
    return out.select(
        *K, "change_day", "old_capacity", "new_capacity", "peak_before", "peak_after",
        F.try_divide("peak_before", "old_capacity").alias("utilization_before"),
        F.try_divide("peak_after", "new_capacity").alias("utilization_after"))


def run_upgrade_effect(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak and utilization before and after every capacity change."""
    return upgrade_effect(telemetry(spark, root))


UPGRADE_EFFECT_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM telemetry),
caps AS (SELECT phub, cmts, macdomain, CAST(ts AS DATE) AS day, max(capacity) AS day_capacity
         FROM d WHERE capacity IS NOT NULL GROUP BY ALL),
ch AS (SELECT * FROM (SELECT *, lag(day_capacity) OVER (PARTITION BY phub, cmts, macdomain ORDER BY day) AS old_capacity
                      FROM caps) WHERE old_capacity IS NOT NULL AND old_capacity <> day_capacity),
pk AS (SELECT phub, cmts, macdomain, CAST(ts AS DATE) AS day, greatest(max(traffic), 0.0) AS peak
       FROM d WHERE traffic IS NOT NULL AND NOT isnan(traffic) GROUP BY ALL),
j AS (SELECT ch.phub, ch.cmts, ch.macdomain, ch.day AS change_day, ch.old_capacity, ch.day_capacity AS new_capacity,
             pk.day, pk.peak
      FROM ch JOIN pk USING (phub, cmts, macdomain) WHERE pk.day - ch.day BETWEEN -30 AND 29)
SELECT phub, cmts, macdomain, change_day, old_capacity, new_capacity,
       avg(CASE WHEN day < change_day THEN peak END) AS peak_before,
       avg(CASE WHEN day >= change_day THEN peak END) AS peak_after,
       avg(CASE WHEN day < change_day THEN peak END) / nullif(old_capacity, 0) AS utilization_before,
       avg(CASE WHEN day >= change_day THEN peak END) / nullif(new_capacity, 0) AS utilization_after
FROM j GROUP BY phub, cmts, macdomain, change_day, old_capacity, new_capacity
"""


def run_forecast_accuracy_by_hub(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Back-test RMSE of ARIMA and LSTM per hub on the same days, and how often each wins."""
    from headroom.operators.selection import accuracy_by_hub
    return accuracy_by_hub(rollup.daily_values(telemetry(spark, root), "peak"), seed=seed)


UTILIZATION_THRESHOLD = 0.8
ROLLING_DAYS = 30


def headroom_trend(tel: DataFrame, threshold: float = UTILIZATION_THRESHOLD,
                   days: int = ROLLING_DAYS) -> DataFrame:
    """Per series: the first day its trailing ``days``-day mean utilization reached ``threshold``.

    Utilization is each day's peak over that day's capacity (days without a
    capacity are skipped); the trailing mean covers the observed days among
    the last ``days`` calendar days.  ``K, n_days, max_rolling_utilization,
    first_day_over, rolling_at_first``; the first day is null when the
    threshold was never reached.  The window is per series over daily rows, so
    it is bounded by the calendar.
    """
    util = rollup.daily_utilization(tel).where(F.col("utilization").isNotNull())
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01"))
    trailing = Window.partitionBy(*K).orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = util.withColumn("rolling", F.avg("utilization").over(trailing))
    over = F.col("rolling") >= threshold
    first = F.min(F.when(over, F.struct(F.col("day"), F.col("rolling"))))
    return rolled.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("rolling").alias("max_rolling_utilization"),
        first.alias("_first"),
    ).select(*K, "n_days", "max_rolling_utilization",
             F.col("_first.day").alias("first_day_over"), F.col("_first.rolling").alias("rolling_at_first"))


def run_series_headroom_trend(spark: SparkSession, root: str) -> DataFrame:
    """The first day each series' 30-day mean utilization reached 80%, from history."""
    return headroom_trend(telemetry(spark, root))


SERIES_HEADROOM_TREND_SQL = """
WITH c AS (
  SELECT DISTINCT sample_id, phub, cmts, macdomain, CAST(ts AS DATE) AS day, traffic, capacity
  FROM telemetry WHERE traffic IS NOT NULL AND NOT isnan(traffic)
),
u AS (
  SELECT phub, cmts, macdomain, day, greatest(max(traffic), 0.0) / max(capacity) AS utilization
  FROM c GROUP BY phub, cmts, macdomain, day
  HAVING max(capacity) IS NOT NULL AND max(capacity) <> 0
),
r AS (
  SELECT *, avg(utilization) OVER (PARTITION BY phub, cmts, macdomain ORDER BY day - DATE '1970-01-01'
                                   RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling
  FROM u
),
f AS (
  SELECT phub, cmts, macdomain, day AS first_day_over, rolling AS rolling_at_first FROM r WHERE rolling >= 0.8
  QUALIFY row_number() OVER (PARTITION BY phub, cmts, macdomain ORDER BY day) = 1
)
SELECT phub, cmts, macdomain, count(*) AS n_days, max(rolling) AS max_rolling_utilization,
       any_value(f.first_day_over) AS first_day_over, any_value(f.rolling_at_first) AS rolling_at_first
FROM r LEFT JOIN f USING (phub, cmts, macdomain)
GROUP BY phub, cmts, macdomain
"""
