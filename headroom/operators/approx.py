"""Approximate aggregates for sizing and coverage monitoring.

Both are mergeable sketches (quantile summaries and HyperLogLog++), combined
map-side, so their cost per group does not depend on how many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.sources.telemetry import counted_samples

K = list(SERIES_KEYS)

QUANTILES = (0.5, 0.95, 0.99)
QUANTILE_ACCURACY = 10000      # rank error at most n / 10000
DISTINCT_RSD = 0.01            # relative standard deviation of the distinct count


def traffic_quantiles(telemetry: DataFrame) -> DataFrame:
    """``K, n, p50, p95, p99``: approximate traffic percentiles of counted samples per series."""
    s = counted_samples(telemetry, K + ["sample_id", "ts", "traffic"])
    q = s.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("traffic", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"))
    return q.select(*K, "n", *[F.get("_q", i).alias(name) for i, name in enumerate(("p50", "p95", "p99"))])


def daily_series_count(telemetry: DataFrame) -> DataFrame:
    """``day, n_series, n_samples``: approximate distinct series and exact samples per day."""
    s = counted_samples(telemetry, K + ["sample_id", "ts", "traffic"])
    return s.groupBy("day").agg(
        F.approx_count_distinct(F.struct(*K), DISTINCT_RSD).alias("n_series"),
        F.count(F.lit(1)).alias("n_samples"))
