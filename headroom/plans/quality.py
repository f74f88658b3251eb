"""Telemetry quality and monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom import SERIES_KEYS
from headroom.operators import approx, quality, rollup
from headroom.plans.rollups import COUNTED_SAMPLES_CTE, telemetry
from headroom.session import new_output
from headroom.sources.telemetry import counted_samples

K = list(SERIES_KEYS)


def run_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each series' samples, first and last day with data and share of days covered."""
    return quality.series_coverage(telemetry(spark, root))


SERIES_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM telemetry),
a AS (
  SELECT phub, cmts, macdomain, count(*) AS n_samples,
         min(CASE WHEN traffic IS NOT NULL AND NOT isnan(traffic) THEN CAST(ts AS DATE) END) AS first_day,
         max(CASE WHEN traffic IS NOT NULL AND NOT isnan(traffic) THEN CAST(ts AS DATE) END) AS last_day,
         count(DISTINCT CASE WHEN traffic IS NOT NULL AND NOT isnan(traffic) THEN CAST(ts AS DATE) END) AS n_days
  FROM d GROUP BY ALL
)
SELECT phub, cmts, macdomain, n_samples, first_day, last_day, n_days,
       CAST(last_day - first_day + 1 AS INTEGER) AS span_days,
       n_days / CAST(last_day - first_day + 1 AS DOUBLE) AS coverage
FROM a"""


def run_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days inside each series' history."""
    s = counted_samples(telemetry(spark, root), K + ["ts", "traffic"], dedupe=False)
    return quality.series_gaps(s.select(*K, "day").distinct())


SERIES_GAPS_SQL = f"""WITH {COUNTED_SAMPLES_CTE},
d AS (SELECT DISTINCT phub, cmts, macdomain, day FROM counted),
l AS (SELECT *, lag(day) OVER (PARTITION BY phub, cmts, macdomain ORDER BY day) AS prev FROM d)
SELECT phub, cmts, macdomain, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS gap_days
FROM l WHERE day - prev > 1"""


def run_telemetry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Samples delivered more than once and whether their copies agree."""
    return quality.telemetry_duplicates(telemetry(spark, root))


TELEMETRY_DUPLICATES_SQL = """
SELECT sample_id, sum(c) AS copies, count(*) > 1 AS values_differ
FROM (SELECT sample_id, cbu, phub, cmts, macdomain, ts, capacity, traffic, extra, ingest_ts, count(*) AS c
      FROM telemetry GROUP BY ALL)
GROUP BY sample_id HAVING sum(c) > 1"""


def run_late_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series and day, samples stored more than a day late or before their poll time."""
    return quality.late_sample_report(telemetry(spark, root))


LATE_SAMPLE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) *, CAST(ts AS DATE) AS day,
                  date_diff('second', ts, ingest_ts) AS delay FROM telemetry)
SELECT phub, cmts, macdomain, day, count(*) AS n_samples,
       count(*) FILTER (WHERE delay > 86400) AS n_late, count(*) FILTER (WHERE delay < 0) AS n_early,
       max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
HAVING count(*) FILTER (WHERE delay > 86400) > 0 OR count(*) FILTER (WHERE delay < 0) > 0"""


def run_series_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Series keys that differ only in case, white space or look-alike characters."""
    return quality.series_key_variants(telemetry(spark, root))


def run_telemetry_key_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Telemetry with one key per series: spelling variants rejoined; replaced keys are listed in a table beside it."""
    out = (out_dir or new_output(spark, "repaired-telemetry")).rstrip("/")
    samples = telemetry(spark, root)
    quality.replaced_keys(samples).write.parquet(f"{out}/replaced_keys")
    quality.repair_keys(samples, spark.read.parquet(f"{out}/replaced_keys")).write.parquet(f"{out}/telemetry")
    return spark.read.parquet(f"{out}/telemetry")


def run_traffic_spike_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose peak traffic is out of line with the four weeks of data before them."""
    return quality.spike_days(rollup.daily_values(telemetry(spark, root), "peak"))


TRAFFIC_SPIKE_DAYS_SQL = """
WITH d AS (SELECT phub, cmts, macdomain, CAST(ts AS DATE) AS day, greatest(max(traffic), 0.0) AS value
           FROM telemetry WHERE traffic IS NOT NULL AND NOT isnan(traffic) GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY phub, cmts, macdomain ORDER BY day) AS i FROM d),
m AS (SELECT a.phub, a.cmts, a.macdomain, a.i, a.day, a.value, median(b.value) AS expected, list(b.value) AS earlier
      FROM n a JOIN n b ON a.phub = b.phub AND a.cmts = b.cmts AND a.macdomain = b.macdomain AND b.i BETWEEN a.i - 28 AND a.i - 1
      WHERE a.i > 28 GROUP BY ALL),
s AS (SELECT *, 1.4826 * list_median(list_transform(earlier, lambda v: abs(v - expected))) AS spread FROM m)
SELECT phub, cmts, macdomain, day, value, expected, spread FROM s WHERE abs(value - expected) > 3 * spread
"""


def run_series_cbu_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Series whose samples carry more than one business-unit label."""
    return quality.series_cbu_conflicts(telemetry(spark, root))


SERIES_CBU_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM telemetry),
c AS (SELECT phub, cmts, macdomain, cbu, count(*) AS n FROM d GROUP BY ALL),
m AS (SELECT phub, cmts, macdomain, cbu AS main_cbu, n AS main_n FROM c WHERE cbu IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY phub, cmts, macdomain ORDER BY n DESC, cbu) = 1),
a AS (SELECT phub, cmts, macdomain, count(cbu) AS n_cbu,
             sum(CASE WHEN cbu IS NOT NULL THEN n END) AS labelled,
             coalesce(sum(CASE WHEN cbu IS NULL THEN n END), 0) AS n_null
      FROM c GROUP BY ALL)
SELECT phub, cmts, macdomain, n_cbu, main_cbu, CAST(labelled - main_n AS BIGINT) AS n_other,
       CAST(n_null AS BIGINT) AS n_null
FROM a JOIN m USING (phub, cmts, macdomain) WHERE n_cbu >= 2"""


def run_telemetry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: repeated rows and missing, invalid, negative or over-capacity values."""
    return quality.telemetry_quality_report(telemetry(spark, root))


TELEMETRY_QUALITY_REPORT_SQL = """
WITH r AS (SELECT phub, cmts, macdomain, count(*) AS n_rows FROM telemetry GROUP BY ALL),
d AS (SELECT DISTINCT ON (sample_id) * FROM telemetry),
q AS (
  SELECT phub, cmts, macdomain, count(*) AS n_samples,
    count(*) FILTER (WHERE traffic IS NULL) AS n_null_traffic,
    count(*) FILTER (WHERE traffic IS NOT NULL AND isnan(traffic)) AS n_nan_traffic,
    count(*) FILTER (WHERE traffic IS NOT NULL AND NOT isnan(traffic) AND traffic < 0) AS n_negative_traffic,
    count(*) FILTER (WHERE capacity IS NULL) AS n_null_capacity,
    count(*) FILTER (WHERE traffic IS NOT NULL AND NOT isnan(traffic) AND capacity IS NOT NULL
                     AND traffic > capacity) AS n_over_capacity
  FROM d GROUP BY ALL
)
SELECT phub, cmts, macdomain, CAST(n_rows AS BIGINT) AS n_rows, n_samples, n_null_traffic, n_nan_traffic,
       n_negative_traffic, n_null_capacity, n_over_capacity
FROM r JOIN q USING (phub, cmts, macdomain)"""


def run_capacity_changes(spark: SparkSession, root: str) -> DataFrame:
    """The moments each series' reported capacity changed, such as upgrades."""
    return quality.capacity_changes(telemetry(spark, root))


CAPACITY_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM telemetry WHERE capacity IS NOT NULL),
l AS (SELECT *, lag(capacity) OVER (PARTITION BY phub, cmts, macdomain ORDER BY ts, sample_id) AS prev FROM d)
SELECT sample_id, phub, cmts, macdomain, ts AS change_ts, prev AS old_capacity, capacity AS new_capacity
FROM l WHERE prev IS NOT NULL AND prev <> capacity"""


def run_approx_traffic_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile traffic per series."""
    return approx.traffic_quantiles(telemetry(spark, root))


def run_approx_daily_series_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of reporting series and exact samples per day."""
    return approx.daily_series_count(telemetry(spark, root))
