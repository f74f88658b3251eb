"""SQL statements of the registered-model scoring jobs, for checking them.

The network expression is generated from its definition (36 weights in
stored order, 1-based list indexing) rather than written out by hand.
"""

from __future__ import annotations

from headroom.functions.lstm_net import UNITS
from headroom.plans.rollups import COUNTED_SAMPLES_CTE


def net_sql(x: str, w: str = "w") -> str:
    """``sum(w * o * tanh(i * g)) + b`` over the units, as SQL on list ``w``."""
    terms = []
    for j in range(UNITS):
        wi, wg, wo = 1 + j, 1 + UNITS + j, 1 + 2 * UNITS + j
        bi, bg, bo = 1 + 3 * UNITS + j, 1 + 4 * UNITS + j, 1 + 5 * UNITS + j
        wout = 1 + 6 * UNITS + j
        i = f"(1.0 / (1.0 + exp(-({w}[{wi}] * ({x}) + {w}[{bi}]))))"
        g = f"tanh({w}[{wg}] * ({x}) + {w}[{bg}])"
        o = f"(1.0 / (1.0 + exp(-({w}[{wo}] * ({x}) + {w}[{bo}]))))"
        terms.append(f"{w}[{wout}] * {o} * tanh({i} * {g})")
    return "(" + " + ".join(terms) + f" + {w}[{7 * UNITS + 1}])"


# daily series of both bases, positions, and the last-120 window split into segments
WINDOWS_CTE = f"""{COUNTED_SAMPLES_CTE},
dailyb AS (
  SELECT phub, cmts, macdomain, 'peak' AS base, day, greatest(max(traffic), 0.0) AS value
  FROM counted GROUP BY phub, cmts, macdomain, day
  UNION ALL
  SELECT phub, cmts, macdomain, 'average' AS base, day, avg(traffic) AS value
  FROM counted GROUP BY phub, cmts, macdomain, day
),
posb AS (
  SELECT *, row_number() OVER (PARTITION BY phub, cmts, macdomain, base ORDER BY day) - 1 AS i,
         count(*) OVER (PARTITION BY phub, cmts, macdomain, base) AS n_all
  FROM dailyb
),
win AS (
  SELECT phub, cmts, macdomain, base, day, trunc(value) AS value,
         i - (n_all - least(n_all, 120)) AS idx, least(n_all, 120) AS n
  FROM posb WHERE i >= n_all - 120
),
seg AS (
  SELECT *, (67 * n) // 100 AS t,
         CASE WHEN idx < (67 * n) // 100 THEN 'train' ELSE 'backtest' END AS segment,
         CASE WHEN idx < (67 * n) // 100 THEN idx ELSE idx - (67 * n) // 100 END AS s,
         CASE WHEN idx < (67 * n) // 100 THEN (67 * n) // 100 ELSE n - (67 * n) // 100 END AS m,
         max(day) OVER (PARTITION BY phub, cmts, macdomain, base) AS last_day
  FROM win
),
lm AS (
  SELECT model_id, phub, cmts, macdomain, base, lo, hi, weights AS w,
         CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS rng
  FROM forecast_models
  WHERE kind = 'lstm' AND weights IS NOT NULL AND len(weights) = 36 AND lo IS NOT NULL AND hi IS NOT NULL
),
mw AS (
  SELECT lm.model_id, lm.lo, lm.hi, lm.w, lm.rng, seg.* EXCLUDE (phub, cmts, macdomain, base)
  FROM lm JOIN seg USING (phub, cmts, macdomain, base)
),
pairs AS (
  SELECT model_id, lo, rng, w, segment, s, m, value,
         lead(value) OVER (PARTITION BY model_id, segment ORDER BY s) AS label,
         lead(day) OVER (PARTITION BY model_id, segment ORDER BY s) AS label_day
  FROM mw
),
pred AS (
  SELECT model_id, segment, label_day AS day, label,
         {net_sql("(value - lo) / rng")} * rng + lo AS prediction
  FROM pairs WHERE s <= m - 3
),
fc AS (
  WITH RECURSIVE rec(model_id, lo, rng, w, last_day, step, p) AS (
    SELECT model_id, lo, rng, w, last_day, 1, {net_sql("(value - lo) / rng")}
    FROM mw WHERE idx = n - 1
    UNION ALL
    SELECT model_id, lo, rng, w, last_day, step + 1, {net_sql("p")}
    FROM rec WHERE step < 20
  )
  SELECT model_id, CAST(step AS INTEGER) AS step, CAST(last_day + CAST(step AS INTEGER) AS DATE) AS date,
         p * rng + lo AS forecast
  FROM rec
)"""

LSTM_MODEL_PREDICT_SQL = f"WITH {WINDOWS_CTE} SELECT model_id, segment, day, label, prediction FROM pred"

LSTM_MODEL_FORECAST_SQL = f"WITH {WINDOWS_CTE} SELECT model_id, step, date, forecast FROM fc"

LSTM_MODEL_REPLAY_FORECAST_SQL = f"""WITH {WINDOWS_CTE}
SELECT model_id, CAST(idx + 1 AS INTEGER) AS step, CAST(last_day + CAST(idx + 1 AS INTEGER) AS DATE) AS date,
       {net_sql("(value - lo) / rng")} * rng + lo AS forecast
FROM mw WHERE idx <= least(n, 100) - 3"""

BACKTEST_ERROR_SQL = f"""WITH {WINDOWS_CTE}
SELECT model_id, segment, count(*) AS n, avg((prediction - label) ^ 2) AS mse,
       sqrt(avg((prediction - label) ^ 2)) AS rmse
FROM pred GROUP BY model_id, segment"""

FORECAST_TIMELINE_SQL = f"""WITH {WINDOWS_CTE},
fits AS (
  SELECT model_id, day,
         max(CASE WHEN segment = 'train' THEN prediction END) AS train_fit,
         max(CASE WHEN segment = 'backtest' THEN prediction END) AS backtest_fit
  FROM pred GROUP BY model_id, day
)
SELECT mw.model_id, mw.day AS date, mw.value AS actual, fits.train_fit, fits.backtest_fit,
       CAST(NULL AS DOUBLE) AS forecast
FROM mw LEFT JOIN fits ON fits.model_id = mw.model_id AND fits.day = mw.day
UNION ALL
SELECT model_id, date, NULL, NULL, NULL, forecast FROM fc"""

# registered ARIMA models: the residual recursion over each history, then 20 steps
ARIMA_SCORES_CTE = f"""{COUNTED_SAMPLES_CTE},
dailyb AS (
  SELECT phub, cmts, macdomain, 'peak' AS base, day, greatest(max(traffic), 0.0) AS value
  FROM counted GROUP BY phub, cmts, macdomain, day
  UNION ALL
  SELECT phub, cmts, macdomain, 'average' AS base, day, avg(traffic) AS value
  FROM counted GROUP BY phub, cmts, macdomain, day
),
posb AS (
  SELECT *, row_number() OVER (PARTITION BY phub, cmts, macdomain, base ORDER BY day) - 1 AS idx,
         count(*) OVER (PARTITION BY phub, cmts, macdomain, base) AS n
  FROM dailyb
),
am AS (
  SELECT model_id, phub, cmts, macdomain, base, c, phi, theta FROM forecast_models
  WHERE kind = 'arima' AND c IS NOT NULL AND phi IS NOT NULL AND theta IS NOT NULL
),
pts AS (
  SELECT am.model_id, am.c, am.phi, am.theta, posb.idx, posb.day, posb.value, posb.n
  FROM am JOIN posb USING (phub, cmts, macdomain, base)
),
fit AS (
  WITH RECURSIVE rec(model_id, idx, y, fit, e) AS (
    SELECT model_id, idx, value, value, CAST(0 AS DOUBLE) FROM pts WHERE idx = 0
    UNION ALL
    SELECT p.model_id, p.idx, p.value, p.c + p.phi * r.y + p.theta * r.e,
           p.value - (p.c + p.phi * r.y + p.theta * r.e)
    FROM rec r JOIN pts p ON p.model_id = r.model_id AND p.idx = r.idx + 1
  )
  SELECT * FROM rec
),
fore AS (
  WITH RECURSIVE f(model_id, c, phi, n, last_day, k, v) AS (
    SELECT p.model_id, p.c, p.phi, p.n, p.day, 1, p.c + p.phi * r.y + p.theta * r.e
    FROM pts p JOIN fit r ON r.model_id = p.model_id AND r.idx = p.idx WHERE p.idx = p.n - 1
    UNION ALL
    SELECT model_id, c, phi, n, last_day, k + 1, c + phi * v FROM f WHERE k < 20
  )
  SELECT * FROM f
),
scored AS (
  SELECT fit.model_id, CAST(fit.idx AS INTEGER) AS idx, pts.day, 'fit' AS kind, fit.fit AS value,
         fit.e AS residual
  FROM fit JOIN pts ON pts.model_id = fit.model_id AND pts.idx = fit.idx
  UNION ALL
  SELECT model_id, CAST(n + k - 1 AS INTEGER), CAST(last_day + CAST(k AS INTEGER) AS DATE), 'forecast', v,
         CAST(NULL AS DOUBLE)
  FROM fore
)"""

ARIMA_MODEL_FORECAST_SQL = f"WITH {ARIMA_SCORES_CTE} SELECT model_id, idx, day, kind, value, residual FROM scored"

CAPACITY_BREACH_SQL = f"""WITH {ARIMA_SCORES_CTE},
cap AS (SELECT phub, cmts, macdomain, max(capacity) AS capacity FROM telemetry GROUP BY ALL),
mc AS (SELECT m.model_id, cap.capacity FROM forecast_models m LEFT JOIN cap USING (phub, cmts, macdomain))
SELECT s.model_id, mc.capacity,
       coalesce(bool_or(s.value > mc.capacity), false) AS will_breach,
       min(CASE WHEN s.value > mc.capacity THEN s.day END) AS first_breach_date,
       min(mc.capacity - s.value) AS headroom
FROM scored s JOIN mc USING (model_id)
WHERE s.kind = 'forecast'
GROUP BY s.model_id, mc.capacity"""
