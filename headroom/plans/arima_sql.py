"""SQL statements of the ARIMA(1,0,1) jobs, for checking them.

:func:`css_fit_sql` states the conditional-sum-of-squares fit for any series
given as a CTE of ``sid, idx, value`` rows: the filter ``g[t] = x[t] -
theta*g[t-1]`` runs as a recursive CTE over every theta of the grid, ``c`` and
``phi`` come from the 2x2 normal equations of the filtered sums (of values less their mean), and the lowest
css wins with ties (1e-9 relative) to the smaller ``|theta|``, then the
positive one.  Fewer than 5 points or a singular system give the mean model.
"""

from __future__ import annotations

from headroom.plans.rollups import COUNTED_SAMPLES_CTE
from headroom.plans.series_jobs import RAMP_N_30


def css_fit_sql(src: str, prefix: str) -> str:
    """CTEs ``{prefix}fit`` (``sid, c, phi, theta, css, n_obs, status, y_last, e_last, last_idx``)
    and ``{prefix}fc`` (``sid, step, f``) for the series in CTE ``src``."""
    p = prefix
    return f"""
{p}n AS (SELECT sid, count(*) AS n, avg(value) AS mean_y, var_pop(value) * count(*) AS sum_sq FROM {src} GROUP BY sid),
{p}ser AS (SELECT s.sid, s.idx, s.value - {p}n.mean_y AS value FROM {src} s JOIN {p}n USING (sid) WHERE {p}n.n >= 5),
{p}grid AS (SELECT CAST(k AS DOUBLE) / 100.0 AS theta FROM range(-99, 100) r(k)),
{p}g AS (
  WITH RECURSIVE r(sid, theta, idx, y, g1, gl, gy) AS (
    SELECT s.sid, grid.theta, s.idx, s.value, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE)
    FROM {p}ser s, {p}grid grid WHERE s.idx = 0
    UNION ALL
    SELECT r.sid, r.theta, s.idx, s.value, 1.0 - r.theta * r.g1, r.y - r.theta * r.gl, s.value - r.theta * r.gy
    FROM r JOIN {p}ser s ON s.sid = r.sid AND s.idx = r.idx + 1
  )
  SELECT * FROM r WHERE idx >= 1
),
{p}sums AS (
  SELECT sid, theta, sum(g1 * g1) AS s11, sum(g1 * gl) AS s1l, sum(gl * gl) AS sll,
         sum(g1 * gy) AS s1y, sum(gl * gy) AS sly
  FROM {p}g GROUP BY sid, theta
),
{p}cp AS (
  SELECT sid, theta, (sll * s1y - s1l * sly) / (s11 * sll - s1l * s1l) AS c,
         (s11 * sly - s1l * s1y) / (s11 * sll - s1l * s1l) AS phi
  FROM {p}sums WHERE s11 * sll - s1l * s1l > 1e-10 * s11 * sll
),
{p}css AS (
  SELECT g.sid, g.theta, cp.c, cp.phi, sum((g.gy - cp.c * g.g1 - cp.phi * g.gl) ^ 2) AS css
  FROM {p}g g JOIN {p}cp cp USING (sid, theta) GROUP BY g.sid, g.theta, cp.c, cp.phi
),
{p}best AS (SELECT c.sid, min(c.css) AS b, any_value(n.sum_sq) AS sum_sq
            FROM {p}css c JOIN {p}n n USING (sid) GROUP BY c.sid),
{p}pick AS (
  SELECT c.* FROM {p}css c JOIN {p}best USING (sid)
  WHERE c.css <= {p}best.b + 1e-9 * abs({p}best.b) + 1e-20 * {p}best.sum_sq
  QUALIFY row_number() OVER (PARTITION BY c.sid ORDER BY abs(c.theta), c.theta DESC) = 1
),
{p}last AS (
  SELECT s.sid, s.idx AS last_idx, s.value AS y_last FROM {src} s JOIN {p}n USING (sid) WHERE s.idx = {p}n.n - 1
),
{p}elast AS (
  SELECT g.sid, g.gy - k.c * g.g1 - k.phi * g.gl AS e_last
  FROM {p}g g JOIN {p}pick k ON k.sid = g.sid AND k.theta = g.theta JOIN {p}last l ON l.sid = g.sid
  WHERE g.idx = l.last_idx
),
{p}fit AS (
  SELECT n.sid,
         CASE WHEN k.sid IS NULL THEN n.mean_y ELSE k.c + n.mean_y * (1 - k.phi) END AS c,
         CASE WHEN k.sid IS NULL THEN 0.0 ELSE k.phi END AS phi,
         CASE WHEN k.sid IS NULL THEN 0.0 ELSE k.theta END AS theta,
         CASE WHEN k.sid IS NULL THEN (SELECT sum((s.value - n.mean_y) ^ 2) FROM {src} s WHERE s.sid = n.sid)
              ELSE k.css END AS css,
         n.n AS n_obs,
         CASE WHEN k.sid IS NULL THEN 'mean' ELSE 'ok' END AS status,
         l.y_last, coalesce(e.e_last, 0.0) AS e_last, l.last_idx
  FROM {p}n n LEFT JOIN {p}pick k USING (sid) LEFT JOIN {p}elast e USING (sid) JOIN {p}last l USING (sid)
),
{p}fc AS (
  WITH RECURSIVE f(sid, c, phi, step, v) AS (
    SELECT sid, c, phi, 1, c + phi * y_last + theta * e_last FROM {p}fit
    UNION ALL
    SELECT sid, c, phi, step + 1, c + phi * v FROM f WHERE step < 20
  )
  SELECT sid, CAST(step AS INTEGER) AS step, v AS f FROM f
)"""


def _daily_cte(value_sql: str) -> str:
    return f"""{COUNTED_SAMPLES_CTE},
daily AS (
  SELECT phub, cmts, macdomain, day, {value_sql} AS value FROM counted GROUP BY phub, cmts, macdomain, day
),
keys AS (SELECT phub, cmts, macdomain, dense_rank() OVER (ORDER BY phub, cmts, macdomain) AS sid
         FROM (SELECT DISTINCT phub, cmts, macdomain FROM daily)),
cap AS (SELECT phub, cmts, macdomain, max(capacity) AS capacity FROM telemetry GROUP BY ALL),
pts AS (
  SELECT keys.sid, d.day, d.value,
         row_number() OVER (PARTITION BY keys.sid ORDER BY d.day) - 1 AS idx
  FROM daily d JOIN keys USING (phub, cmts, macdomain)
)"""


PEAK = "greatest(max(traffic), 0.0)"
AVERAGE = "avg(traffic)"

ARIMA_FIT_SQL = f"""WITH {_daily_cte(PEAK)}, {css_fit_sql("pts", "a_")}
SELECT keys.phub, keys.cmts, keys.macdomain, f.c, f.phi, f.theta, f.css, f.n_obs, f.status
FROM a_fit f JOIN keys USING (sid)"""


def _forecast_sql(value_sql: str) -> str:
    return f"""WITH {_daily_cte(value_sql)}, {css_fit_sql("pts", "a_")},
lastday AS (SELECT sid, max(day) AS last_day FROM pts GROUP BY sid),
out AS (
  SELECT keys.phub, keys.cmts, keys.macdomain, fc.step, CAST(lastday.last_day + fc.step AS DATE) AS date,
         fc.f AS forecast, cap.capacity, f.status, lastday.last_day
  FROM a_fc fc JOIN a_fit f USING (sid) JOIN lastday USING (sid) JOIN keys USING (sid)
  LEFT JOIN cap USING (phub, cmts, macdomain)
)"""


ARIMA_CAPACITY_FORECAST_SQL = (_forecast_sql(PEAK)
                               + " SELECT phub, cmts, macdomain, step, date, forecast, capacity, status FROM out")

ARIMA_AVERAGE_CAPACITY_FORECAST_SQL = (_forecast_sql(AVERAGE)
                                       + " SELECT phub, cmts, macdomain, step, date, forecast, capacity, status"
                                       + " FROM out")

BREACH_CTE = """
rep AS (
  SELECT phub, cmts, macdomain, max(capacity) AS capacity, max(last_day) AS last_day,
         coalesce(bool_or(forecast > capacity), false) AS will_breach,
         min(CASE WHEN forecast > capacity THEN date END) AS first_breach_date,
         min(capacity - forecast) AS headroom, max(status) AS status
  FROM out GROUP BY phub, cmts, macdomain
)"""

CAPACITY_BREACH_REPORT_SQL = f"""{_forecast_sql(PEAK)}, {BREACH_CTE}
SELECT phub, cmts, macdomain, capacity, last_day, will_breach, first_breach_date, headroom, status FROM rep"""

HUB_BREACH_SUMMARY_SQL = f"""{_forecast_sql(PEAK)}, {BREACH_CTE}
SELECT phub, count(*) AS n_series, count(*) FILTER (WHERE will_breach) AS n_breaching,
       min(first_breach_date) AS earliest_breach, min(headroom) AS min_headroom
FROM rep GROUP BY phub"""

TOP_AT_RISK_SERIES_SQL = f"""{_forecast_sql(PEAK)}, {BREACH_CTE}
SELECT CAST(row_number() OVER (ORDER BY headroom, phub, cmts, macdomain) AS INTEGER) AS rank,
       phub, cmts, macdomain, headroom, will_breach, first_breach_date
FROM rep WHERE headroom IS NOT NULL
ORDER BY headroom, phub, cmts, macdomain LIMIT 20"""

ARIMA_TREND_CAPACITY_FORECAST_SQL = f"""WITH {_daily_cte(PEAK)},
ex AS (
  SELECT l.sid, l.value AS lo, l.day AS lo_day, h.value AS hi, h.day AS hi_day
  FROM (SELECT * FROM pts QUALIFY row_number() OVER (PARTITION BY sid ORDER BY value, idx) = 1) l
  JOIN (SELECT * FROM pts QUALIFY row_number() OVER (PARTITION BY sid ORDER BY value DESC, idx) = 1) h USING (sid)
),
r AS (SELECT *, {RAMP_N_30} AS rn FROM ex),
ramp AS (
  SELECT sid, j AS idx, CAST(lo_day + CAST(j + 1 AS INTEGER) AS DATE) AS day,
         CASE WHEN j = rn - 1 THEN hi ELSE lo + j * hi / (rn + 4) END AS value
  FROM r, unnest(range(CAST(rn AS BIGINT))) g(j) WHERE rn >= 1
),
{css_fit_sql("ramp", "a_")},
lastday AS (SELECT sid, max(day) AS last_day FROM ramp GROUP BY sid)
SELECT keys.phub, keys.cmts, keys.macdomain, fc.step, CAST(lastday.last_day + fc.step AS DATE) AS date,
       fc.f AS forecast, cap.capacity, f.status
FROM a_fc fc JOIN a_fit f USING (sid) JOIN lastday USING (sid) JOIN keys USING (sid)
LEFT JOIN cap USING (phub, cmts, macdomain)"""

ARIMA_BACKTEST_ERROR_SQL = f"""WITH {_daily_cte(PEAK)},
sizes AS (SELECT sid, count(*) AS n, (67 * count(*)) // 100 AS t FROM pts GROUP BY sid),
train AS (SELECT p.sid, p.idx, p.value FROM pts p JOIN sizes USING (sid)
          WHERE p.idx < sizes.t AND sizes.t >= 1 AND sizes.n - sizes.t >= 1),
{css_fit_sql("train", "a_")},
start AS (
  SELECT f.sid, f.c, f.phi, f.theta, f.status, CASE WHEN f.status = 'ok' THEN r.e ELSE 0.0 END AS e0
  FROM a_fit f JOIN (
    WITH RECURSIVE rr(sid, idx, y, e) AS (
      SELECT t.sid, t.idx, t.value, CAST(0 AS DOUBLE) FROM train t WHERE t.idx = 0
      UNION ALL
      SELECT t.sid, t.idx, t.value, t.value - (f.c + f.phi * rr.y + f.theta * rr.e)
      FROM rr JOIN train t ON t.sid = rr.sid AND t.idx = rr.idx + 1 JOIN a_fit f ON f.sid = rr.sid
    )
    SELECT rr.sid, rr.e FROM rr JOIN sizes USING (sid) WHERE rr.idx = sizes.t - 1
  ) r USING (sid)
),
bt AS (
  WITH RECURSIVE b(sid, idx, y, e) AS (
    SELECT s.sid, p.idx, p.value, s.e0 FROM start s JOIN sizes z USING (sid) JOIN pts p
      ON p.sid = s.sid AND p.idx = z.t - 1
    UNION ALL
    SELECT b.sid, p.idx, p.value, p.value - (s.c + s.phi * b.y + s.theta * b.e)
    FROM b JOIN pts p ON p.sid = b.sid AND p.idx = b.idx + 1 JOIN start s ON s.sid = b.sid
  )
  SELECT b.sid, b.e FROM b JOIN sizes USING (sid) WHERE b.idx >= sizes.t
)
SELECT keys.phub, keys.cmts, keys.macdomain, count(*) AS n, avg(bt.e ^ 2) AS mse, sqrt(avg(bt.e ^ 2)) AS rmse,
       max(start.status) AS status
FROM bt JOIN start USING (sid) JOIN keys USING (sid)
GROUP BY keys.phub, keys.cmts, keys.macdomain"""

UTILIZATION_FORECAST_SQL = (_forecast_sql(PEAK)
                            + " SELECT phub, cmts, macdomain, step, date, forecast, capacity,"
                            + " CASE WHEN capacity IS NULL OR capacity = 0 THEN NULL ELSE forecast / capacity END"
                            + " AS utilization FROM out")
