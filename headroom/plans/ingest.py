"""Ingest jobs: raw collector CSV lines and exported daily series files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators.rollup import floor_at_zero
from headroom.session import new_output
from headroom.sources import csv_lines, exports
from headroom.sources.tables import read_table

K = list(SERIES_KEYS)


def telemetry_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_lines")


def actual_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actual_exports")


def run_telemetry_scan(spark: SparkSession, root: str) -> DataFrame:
    """Collector CSV lines without their header lines, wherever these occur."""
    return csv_lines.scan(telemetry_lines(spark, root))


TELEMETRY_SCAN_SQL = """
SELECT l.file_name, l.line_no, l.value
FROM telemetry_lines l LEFT JOIN (SELECT file_name, value AS header FROM telemetry_lines WHERE line_no = 0) h
  USING (file_name)
WHERE h.header IS NULL OR l.value <> h.header
"""


def run_telemetry_line_errors(spark: SparkSession, root: str) -> DataFrame:
    """Collector CSV lines with enough fields whose numbers or date do not parse."""
    return csv_lines.bad_lines(csv_lines.parse(telemetry_lines(spark, root)))


# The parsing rules of the CSV ingest in SQL: scanned lines, trailing empty fields removed,
# at least 8 fields; numbers are trimmed decimal text; the day is a real M/d/yyyy prefix of ts.
PARSED_LINES_CTE = r"""
scanned AS (
  SELECT l.file_name, l.line_no, l.value
  FROM telemetry_lines l LEFT JOIN (SELECT file_name, value AS header FROM telemetry_lines WHERE line_no = 0) h
    USING (file_name)
  WHERE h.header IS NULL OR l.value <> h.header
),
f AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS fields FROM scanned
),
t AS (
  SELECT file_name, line_no, value, fields[1] AS cbu, fields[2] AS phub, fields[3] AS cmts,
         fields[4] AS macdomain, fields[5] AS ts,
         regexp_replace(fields[6], '^\s+|\s+$', '', 'g') AS cap_t,
         regexp_replace(fields[7], '^\s+|\s+$', '', 'g') AS tr_t,
         regexp_replace(fields[8], '^\s+|\s+$', '', 'g') AS ex_t
  FROM f WHERE len(fields) >= 8
),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(cap_t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(cap_t AS DOUBLE) END AS capacity,
    CASE WHEN regexp_matches(tr_t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(tr_t AS DOUBLE) END AS traffic,
    CASE WHEN regexp_matches(ex_t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(ex_t AS FLOAT) END AS extra,
    CASE WHEN regexp_matches(ts, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( |$)')
         THEN TRY_CAST(regexp_extract(ts, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})', 1) || '-' ||
                       lpad(regexp_extract(ts, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                       lpad(regexp_extract(ts, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') AS DATE) END AS day
  FROM t
),
parsed AS (
  SELECT *,
    CASE WHEN capacity IS NULL OR NOT isfinite(capacity) OR traffic IS NULL OR NOT isfinite(traffic)
              OR extra IS NULL THEN 'bad_number'
         WHEN day IS NULL THEN 'bad_date' END AS reason
  FROM p
)"""

TELEMETRY_LINE_ERRORS_SQL = f"WITH {PARSED_LINES_CTE} SELECT file_name, line_no, value, reason FROM parsed WHERE reason IS NOT NULL"


def run_telemetry_csv_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed telemetry table of the good collector CSV lines; the bad ones go to a quarantine table beside it."""
    table, _ = csv_lines.ingest(telemetry_lines(spark, root), out_dir or new_output(spark, "telemetry-ingest"))
    return spark.read.parquet(table)


TELEMETRY_CSV_INGEST_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, cbu, phub, cmts, macdomain, ts, day, capacity, traffic, extra
FROM parsed WHERE reason IS NULL"""


def csv_daily_peak(good: DataFrame) -> DataFrame:
    """``K, day, peak, capacity, last_day`` from typed CSV rows (every good line counts)."""
    daily = good.groupBy(*K, "day").agg(
        floor_at_zero(F.max("traffic")).alias("peak"), F.max("capacity").alias("_cap"))
    s = Window.partitionBy(*K)
    return daily.select(*K, "day", "peak", F.max("_cap").over(s).alias("capacity"),
                        F.max("day").over(s).alias("last_day"))


def run_csv_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak per series from raw CSV lines, with all-time capacity and last day."""
    return csv_daily_peak(csv_lines.good_rows(csv_lines.parse(telemetry_lines(spark, root))))


CSV_DAILY_PEAK_SQL = f"""WITH {PARSED_LINES_CTE},
g AS (SELECT * FROM parsed WHERE reason IS NULL),
d AS (SELECT phub, cmts, macdomain, day, greatest(max(traffic), 0.0) AS peak FROM g GROUP BY ALL),
s AS (SELECT phub, cmts, macdomain, max(capacity) AS capacity, max(day) AS last_day FROM g GROUP BY ALL)
SELECT phub, cmts, macdomain, day, peak, capacity, last_day FROM d JOIN s USING (phub, cmts, macdomain)"""


def run_series_export_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Exported daily series lines as a typed table, keys taken from each path; bad lines go to a quarantine table."""
    table, _ = exports.ingest(actual_exports(spark, root), out_dir or new_output(spark, "series-exports"))
    return spark.read.parquet(table)


EXPORT_PARSE_CTE = r"""
e AS (
  SELECT path, line_no, value,
    regexp_extract(path, '^([^/]*/[^/]*)/([^/]*)/([^/]*)/([^/]*)/(.*?)/_actual/[^/]*$', 1) AS root,
    regexp_extract(path, '^([^/]*/[^/]*)/([^/]*)/([^/]*)/([^/]*)/(.*?)/_actual/[^/]*$', 2) AS cbu,
    regexp_extract(path, '^([^/]*/[^/]*)/([^/]*)/([^/]*)/([^/]*)/(.*?)/_actual/[^/]*$', 3) AS phub,
    regexp_extract(path, '^([^/]*/[^/]*)/([^/]*)/([^/]*)/([^/]*)/(.*?)/_actual/[^/]*$', 4) AS cmts,
    regexp_extract(path, '^([^/]*/[^/]*)/([^/]*)/([^/]*)/([^/]*)/(.*?)/_actual/[^/]*$', 5) AS macdomain,
    strpos(value, ',') AS comma
  FROM actual_exports
),
e2 AS (
  SELECT *, CASE WHEN comma > 0 THEN substr(value, 1, comma - 1) END AS dt,
            CASE WHEN comma > 0 THEN regexp_replace(substr(value, comma + 1), '^\s+|\s+$', '', 'g') END AS vt
  FROM e
),
e3 AS (
  SELECT *,
    CASE WHEN regexp_matches(dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN TRY_CAST(regexp_extract(dt, '/([0-9]{4})$', 1) || '-' ||
                       lpad(regexp_extract(dt, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                       lpad(regexp_extract(dt, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') AS DATE) END AS date,
    CASE WHEN regexp_matches(vt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(vt AS DOUBLE) END AS num
  FROM e2
),
ex AS (
  SELECT *, CASE WHEN comma = 0 THEN 'bad_format' WHEN date IS NULL THEN 'bad_date'
                 WHEN num IS NULL OR NOT isfinite(num) THEN 'bad_value' END AS reason
  FROM e3
)"""

SERIES_EXPORT_LOAD_SQL = f"""WITH {EXPORT_PARSE_CTE}
SELECT path, line_no, root, cbu, phub, cmts, macdomain, date, num AS value FROM ex WHERE reason IS NULL"""


def run_export_line_errors(spark: SparkSession, root: str) -> DataFrame:
    """Exported daily series lines that cannot be loaded, with the reason."""
    return exports.errors(actual_exports(spark, root))


EXPORT_LINE_ERRORS_SQL = f"WITH {EXPORT_PARSE_CTE} SELECT path, line_no, value, reason FROM ex WHERE reason IS NOT NULL"
