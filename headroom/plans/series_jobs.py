"""Jobs that shape each series' daily peaks into model input.

All of them start from the daily peak series ``y`` (greater of 0 and the day's
largest counted traffic, in day order, gaps closed up).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators import rollup, series, trend
from headroom.plans.rollups import COUNTED_SAMPLES_CTE, telemetry

K = list(SERIES_KEYS)


def daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """``K, day, value``: the daily peak series of every series."""
    return rollup.daily_values(telemetry(spark, root), "peak")


# Daily peak series with 0-based positions, as a CTE for the checks below.
PEAKS_CTE = f"""
{COUNTED_SAMPLES_CTE},
peaks AS (
  SELECT phub, cmts, macdomain, day, greatest(max(traffic), 0.0) AS value
  FROM counted GROUP BY phub, cmts, macdomain, day
),
pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY phub, cmts, macdomain ORDER BY day) - 1 AS INTEGER) AS idx,
         count(*) OVER (PARTITION BY phub, cmts, macdomain) AS n
  FROM peaks
),
win AS (
  SELECT phub, cmts, macdomain, day, value,
         CAST(idx - (n - least(n, 120)) AS INTEGER) AS idx, least(n, 120) AS n
  FROM pos WHERE idx >= n - 120
)"""


def run_series_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each series' daily peaks numbered by position in time."""
    return series.positions(daily_peaks(spark, root)).select(*K, "idx", "day", "value")


SERIES_POSITIONS_SQL = f"WITH {PEAKS_CTE} SELECT phub, cmts, macdomain, idx, day, value FROM pos"


def run_trimmed_series(spark: SparkSession, root: str, head: int = 1, tail: int = 3) -> DataFrame:
    """Daily peaks without the first ``head`` and the last ``tail`` points."""
    return series.trimmed(daily_peaks(spark, root), head, tail).select(*K, "idx", "day", "value")


TRIMMED_SERIES_SQL = f"""WITH {PEAKS_CTE}
SELECT phub, cmts, macdomain, idx, day, value FROM pos WHERE idx >= 1 AND idx < n - 3"""


def run_recent_history(spark: SparkSession, root: str, n: int = series.HISTORY) -> DataFrame:
    """The last 120 daily peaks of each series."""
    return series.recent_history(daily_peaks(spark, root), n).select(*K, "idx", "day", "value")


RECENT_HISTORY_SQL = f"WITH {PEAKS_CTE} SELECT phub, cmts, macdomain, idx, day, value FROM win"


def run_scaled_series(spark: SparkSession, root: str) -> DataFrame:
    """Truncated, min-max scaled last 120 daily peaks with their bounds."""
    return series.scaled_series(daily_peaks(spark, root))


SCALED_SERIES_SQL = f"""WITH {PEAKS_CTE},
t AS (SELECT phub, cmts, macdomain, idx, day, trunc(value) AS value FROM win),
b AS (SELECT *, min(value) OVER (PARTITION BY phub, cmts, macdomain) AS lo,
                max(value) OVER (PARTITION BY phub, cmts, macdomain) AS hi FROM t)
SELECT phub, cmts, macdomain, idx, day, value,
       CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS scaled, lo, hi
FROM b"""


def run_train_backtest_split(spark: SparkSession, root: str) -> DataFrame:
    """The last 120 daily peaks split into training and back-test parts."""
    return series.train_backtest_split(daily_peaks(spark, root))


TRAIN_BACKTEST_SPLIT_SQL = f"""WITH {PEAKS_CTE}
SELECT phub, cmts, macdomain, idx, day, value,
       CASE WHEN idx < (67 * n) // 100 THEN 'train' ELSE 'backtest' END AS segment
FROM win"""


def run_lag_samples(spark: SparkSession, root: str) -> DataFrame:
    """Look-back-1 supervised samples of each series' scaled window, per segment."""
    return series.lag_samples(daily_peaks(spark, root))


LAG_SAMPLES_SQL = f"""WITH {PEAKS_CTE},
t AS (SELECT phub, cmts, macdomain, idx, day, trunc(value) AS value, n FROM win),
b AS (SELECT *, min(value) OVER (PARTITION BY phub, cmts, macdomain) AS lo,
                max(value) OVER (PARTITION BY phub, cmts, macdomain) AS hi,
                CASE WHEN idx < (67 * n) // 100 THEN 'train' ELSE 'backtest' END AS segment FROM t),
s AS (SELECT *, CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS scaled FROM b),
p AS (SELECT *, row_number() OVER w - 1 AS s, count(*) OVER (PARTITION BY phub, cmts, macdomain, segment) AS m,
             lead(scaled) OVER w AS label, lead(day) OVER w AS label_day
      FROM s WINDOW w AS (PARTITION BY phub, cmts, macdomain, segment ORDER BY idx))
SELECT phub, cmts, macdomain, segment, label_day AS day, [scaled] AS features, label
FROM p WHERE s <= m - 3"""


def run_series_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Each series' smallest and largest daily peak with their days and positions."""
    return series.series_extremes(daily_peaks(spark, root))


EXTREMES_CTE = """
ex AS (
  SELECT l.phub, l.cmts, l.macdomain, l.value AS lo, l.day AS lo_day, l.idx AS lo_idx,
         h.value AS hi, h.day AS hi_day, h.idx AS hi_idx, l.n AS n_points
  FROM (SELECT * FROM pos QUALIFY row_number() OVER (PARTITION BY phub, cmts, macdomain ORDER BY value, idx) = 1) l
  JOIN (SELECT * FROM pos QUALIFY row_number() OVER (PARTITION BY phub, cmts, macdomain ORDER BY value DESC, idx) = 1) h
  USING (phub, cmts, macdomain)
)"""

SERIES_EXTREMES_SQL = f"""WITH {PEAKS_CTE}, {EXTREMES_CTE}
SELECT phub, cmts, macdomain, lo, lo_day, lo_idx, hi, hi_day, hi_idx, n_points FROM ex"""


def run_future_dates(spark: SparkSession, root: str, horizon: int = series.HORIZON) -> DataFrame:
    """The 20 calendar days after each series' last observed day."""
    anchors = rollup.last_observed_day(telemetry(spark, root))
    return series.future_dates(anchors, horizon).select(*K, F.col("step").cast("int"), "date")


FUTURE_DATES_SQL = f"""WITH {COUNTED_SAMPLES_CTE},
a AS (SELECT phub, cmts, macdomain, max(day) AS anchor FROM counted GROUP BY ALL)
SELECT phub, cmts, macdomain, CAST(s AS INTEGER) AS step, CAST(anchor + CAST(s AS INTEGER) AS DATE) AS date
FROM a, range(1, 21) r(s)"""


def run_trend_span(spark: SparkSession, root: str) -> DataFrame:
    """Each series' min-to-max ramp length by the 30-day-month rule and by the calendar."""
    return trend.trend_span(daily_peaks(spark, root))


RAMP_N_30 = ("(30 - day(lo_day) + day(hi_day) + CASE WHEN month(hi_day) - month(lo_day) >= 2 "
             "THEN 30 * (month(hi_day) - month(lo_day)) ELSE 0 END)")

TREND_SPAN_SQL = f"""WITH {PEAKS_CTE}, {EXTREMES_CTE}
SELECT phub, cmts, macdomain, lo_day, hi_day, CAST({RAMP_N_30} AS INTEGER) AS n_days30,
       CAST(hi_day - lo_day AS INTEGER) AS n_calendar
FROM ex"""


def run_trend_ramp(spark: SparkSession, root: str) -> DataFrame:
    """Each series' synthetic ramp from its minimum to its maximum daily peak."""
    return trend.trend_ramp(daily_peaks(spark, root), span="days30")


def _ramp_sql(n_expr: str) -> str:
    return f"""WITH {PEAKS_CTE}, {EXTREMES_CTE},
r AS (SELECT *, {n_expr} AS rn FROM ex)
SELECT phub, cmts, macdomain, CAST(j AS INTEGER) AS j, CAST(lo_day + CAST(j + 1 AS INTEGER) AS DATE) AS date,
       CASE WHEN j = rn - 1 THEN hi ELSE lo + j * hi / (rn + 4) END AS value
FROM r, unnest(range(CAST(rn AS BIGINT))) g(j) WHERE rn >= 1"""


TREND_RAMP_SQL = _ramp_sql(RAMP_N_30)


def run_trend_ramp_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each series' synthetic ramp with its length counted in calendar days."""
    return trend.trend_ramp(daily_peaks(spark, root), span="calendar")


TREND_RAMP_CALENDAR_SQL = _ramp_sql("(hi_day - lo_day)")


# Exported model input: daily peaks (or the ramp) with the series' all-time capacity.
LSTM_INPUT_EXPORT_SQL = f"""WITH {PEAKS_CTE},
cap AS (SELECT phub, cmts, macdomain, max(capacity) AS capacity FROM telemetry GROUP BY ALL)
SELECT p.phub, p.cmts, p.macdomain, p.day AS date, p.value, cap.capacity
FROM peaks p LEFT JOIN cap USING (phub, cmts, macdomain)"""

LSTM_TREND_INPUT_EXPORT_SQL = f"""WITH ramp AS ({TREND_RAMP_SQL}),
cap AS (SELECT phub, cmts, macdomain, max(capacity) AS capacity FROM telemetry GROUP BY ALL)
SELECT r.phub, r.cmts, r.macdomain, r.j, r.date, r.value, cap.capacity
FROM ramp r LEFT JOIN cap USING (phub, cmts, macdomain)"""
