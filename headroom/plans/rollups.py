"""Daily rollup jobs over the telemetry table.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom import SERIES_KEYS
from headroom.operators import rollup
from headroom.sources.tables import read_table

K = list(SERIES_KEYS)

# Counted samples: one row per sample_id, traffic neither null nor NaN.
COUNTED_SAMPLES_CTE = """
counted AS (
  SELECT DISTINCT sample_id, phub, cmts, macdomain, ts, CAST(ts AS DATE) AS day, traffic, capacity
  FROM telemetry
  WHERE traffic IS NOT NULL AND NOT isnan(traffic)
)"""


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry")


def run_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    """Each series' daily peak traffic, floored at zero."""
    return rollup.daily_peak(telemetry(spark, root))


DAILY_PEAK_SQL = f"""
WITH {COUNTED_SAMPLES_CTE}
SELECT phub, cmts, macdomain, day, greatest(max(traffic), 0.0) AS peak
FROM counted GROUP BY phub, cmts, macdomain, day
"""


def run_daily_average(spark: SparkSession, root: str) -> DataFrame:
    """Each series' daily mean traffic and sample count."""
    return rollup.daily_average(telemetry(spark, root))


DAILY_AVERAGE_SQL = f"""
WITH {COUNTED_SAMPLES_CTE}
SELECT phub, cmts, macdomain, day, avg(traffic) AS average, count(*) AS n
FROM counted GROUP BY phub, cmts, macdomain, day
"""


def run_series_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Each series' capacity threshold: the all-time largest reported capacity."""
    return rollup.series_capacity(telemetry(spark, root))


SERIES_CAPACITY_SQL = """
SELECT phub, cmts, macdomain, max(capacity) AS capacity
FROM telemetry GROUP BY phub, cmts, macdomain
"""


def run_last_observed_day(spark: SparkSession, root: str) -> DataFrame:
    """Each series' latest day with data and its number of days with data."""
    return rollup.last_observed_day(telemetry(spark, root))


LAST_OBSERVED_DAY_SQL = f"""
WITH {COUNTED_SAMPLES_CTE}
SELECT phub, cmts, macdomain, max(day) AS last_day, count(DISTINCT day) AS n_days
FROM counted GROUP BY phub, cmts, macdomain
"""


def run_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Each series' daily peak as a share of that day's capacity."""
    return rollup.daily_utilization(telemetry(spark, root))


DAILY_UTILIZATION_SQL = f"""
WITH {COUNTED_SAMPLES_CTE},
d AS (
  SELECT phub, cmts, macdomain, day, greatest(max(traffic), 0.0) AS peak, max(capacity) AS capacity
  FROM counted GROUP BY phub, cmts, macdomain, day
)
SELECT phub, cmts, macdomain, day, peak, capacity,
       CASE WHEN capacity IS NULL OR capacity = 0 THEN NULL ELSE peak / capacity END AS utilization
FROM d
"""


def run_raw_series(spark: SparkSession, root: str) -> DataFrame:
    """Every counted sample of every series, numbered in time order."""
    return rollup.raw_series(telemetry(spark, root))


RAW_SERIES_SQL = f"""
WITH {COUNTED_SAMPLES_CTE}
SELECT phub, cmts, macdomain,
       CAST(row_number() OVER (PARTITION BY phub, cmts, macdomain
                               ORDER BY day, ts, traffic, sample_id) - 1 AS INTEGER) AS idx,
       sample_id, day, ts, traffic
FROM counted
"""

# The default series to extract: the busiest MAC domain of the sample data.
EXAMPLE_SERIES = {"phub": "PV07", "cmts": "cmts4417.hxbr", "macdomain": "CATV-MD 12"}


def run_series_extract(spark: SparkSession, root: str, phub: str = EXAMPLE_SERIES["phub"],
                       cmts: str = EXAMPLE_SERIES["cmts"],
                       macdomain: str = EXAMPLE_SERIES["macdomain"]) -> DataFrame:
    """All samples of one named series, keys matched exactly."""
    return rollup.series_extract(telemetry(spark, root), phub, cmts, macdomain)


SERIES_EXTRACT_SQL = """
SELECT DISTINCT ON (sample_id) sample_id, ts, traffic, capacity
FROM telemetry
WHERE phub = 'PV07' AND cmts = 'cmts4417.hxbr' AND macdomain = 'CATV-MD 12'
"""


def run_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak, average, sample count and capacity per series in one pass."""
    return rollup.daily_rollup(telemetry(spark, root))


DAILY_ROLLUP_SQL = f"""
WITH {COUNTED_SAMPLES_CTE}
SELECT phub, cmts, macdomain, day, greatest(max(traffic), 0.0) AS peak, avg(traffic) AS average,
       count(*) AS n_samples, max(capacity) AS capacity
FROM counted GROUP BY phub, cmts, macdomain, day
"""
