"""Longer views of traffic: weekly patterns, lasting levels, capacity dates, hub totals and shared outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators import arima, hubs, outages, patterns, quality, rollup
from headroom.plans.forecast import ForecastRun
from headroom.plans.quality import SERIES_GAPS_SQL, run_series_gaps
from headroom.plans.rollups import telemetry
from headroom.session import new_output, written
from headroom.sources import sinks

K = list(SERIES_KEYS)


def run_weekly_pattern_forecast(spark: SparkSession, root: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """20-day forecast of daily peaks with each series' weekly pattern, next to ARIMA's error on the same days; also written."""
    daily = written(rollup.daily_values_with_capacity(telemetry(spark, root)), "daily-series")
    actuals = daily.where("value IS NOT NULL").select(*K, F.col("day").alias("date"), "value")
    run = ForecastRun(actuals, patterns.weekly_fits(daily)).write(out_dir or new_output(spark, "weekly-pattern"), overwrite)
    errors = arima.arima_backtest(daily.select(*K, "day", "value")).select(*K, F.col("rmse").alias("arima_rmse"))
    return arima.explode_forecast(run.fits, K, ("capacity", "rmse")).join(errors, K, "left")


def run_traffic_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a series' daily peaks moved to a lasting new level."""
    return patterns.traffic_level_shifts(rollup.daily_values(telemetry(spark, root), "peak"))


def run_capacity_exhaustion_date(spark: SparkSession, root: str) -> DataFrame:
    """When each series' long-term trend outgrows its capacity, with an earliest and a latest date."""
    return patterns.capacity_exhaustion(rollup.daily_values_with_capacity(telemetry(spark, root)))


def run_joint_outages(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a hub's series that were silent on largely the same days."""
    return outages.joint_outages(run_series_gaps(spark, root))


def run_reconciled_hub_forecast(spark: SparkSession, root: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """20-day forecasts of average traffic that add up from series to CMTS to hub; also written."""
    samples = telemetry(spark, root)
    whole = quality.repair_keys(samples, written(quality.replaced_keys(samples), "replaced-keys"))
    found = written(hubs.reconciled_forecast(rollup.daily_values(whole, "average")), "reconciled")
    sinks.write_dated_values(found, out_dir or new_output(spark, "reconciled-hubs"), "forecast", keys=hubs.MEMBER, overwrite=overwrite)
    return found


JOINT_OUTAGES_SQL = f"""WITH gaps AS ({SERIES_GAPS_SQL}), dark AS (
  SELECT phub, cmts, macdomain, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day FROM gaps WHERE gap_days >= 7),
n AS (SELECT phub, cmts, macdomain, count(*) AS n FROM dark GROUP BY ALL),
common AS (SELECT a.phub, a.cmts AS cmts_a, a.macdomain AS macdomain_a, b.cmts AS cmts_b, b.macdomain AS macdomain_b, count(*) AS n_common
  FROM dark a JOIN dark b ON a.phub = b.phub AND a.day = b.day AND (a.cmts, a.macdomain) < (b.cmts, b.macdomain) GROUP BY ALL)
SELECT c.phub, cmts_a, macdomain_a, cmts_b, macdomain_b, a.n AS n_a, b.n AS n_b, n_common, n_common / (a.n + b.n - n_common) AS similarity
FROM common c JOIN n a ON (c.phub, cmts_a, macdomain_a) = (a.phub, a.cmts, a.macdomain)
JOIN n b ON (c.phub, cmts_b, macdomain_b) = (b.phub, b.cmts, b.macdomain)
WHERE n_common >= 0.5 * (a.n + b.n - n_common)"""
