"""Daily rollups of telemetry per series.

Every rollup here is a hash aggregation with a map-side partial step, so a
series holding a large share of all rows is pre-aggregated inside each task
before anything is shuffled.  Rollups that copies cannot change (maximum,
distinct days) skip the de-duplication shuffle on ``sample_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators.numbering import numbered
from headroom.sources.telemetry import counted_samples, has_traffic

K = list(SERIES_KEYS)

BASES = ("peak", "average")


def floor_at_zero(col):
    """The peak rule: the greater of 0 and the value (an all-negative day peaks at 0)."""
    return F.greatest(col, F.lit(0.0))


def daily_peak(telemetry: DataFrame) -> DataFrame:
    """``K, day, peak``: greater of 0 and the day's largest counted traffic."""
    s = counted_samples(telemetry, K + ["ts", "traffic"], dedupe=False)
    return s.groupBy(*K, "day").agg(floor_at_zero(F.max("traffic")).alias("peak"))


def daily_average(telemetry: DataFrame) -> DataFrame:
    """``K, day, average, n``: mean traffic of the day's counted samples and their count."""
    s = counted_samples(telemetry, K + ["sample_id", "ts", "traffic"])
    return s.groupBy(*K, "day").agg(F.avg("traffic").alias("average"), F.count(F.lit(1)).alias("n"))


def daily_rollup(telemetry: DataFrame) -> DataFrame:
    """``K, day, peak, average, n_samples, capacity`` in one aggregation.

    ``capacity`` is the largest non-null capacity among the day's counted samples.
    """
    s = counted_samples(telemetry, K + ["sample_id", "ts", "traffic", "capacity"])
    return s.groupBy(*K, "day").agg(
        floor_at_zero(F.max("traffic")).alias("peak"),
        F.avg("traffic").alias("average"),
        F.count(F.lit(1)).alias("n_samples"),
        F.max("capacity").alias("capacity"),
    )


def daily_values(telemetry: DataFrame, base: str = "peak") -> DataFrame:
    """``K, day, value``: the daily series a model is fitted on.

    ``base`` is ``'peak'`` (floored daily maximum) or ``'average'`` (daily mean).
    """
    if base == "peak":
        return daily_peak(telemetry).withColumnRenamed("peak", "value")
    if base == "average":
        return daily_average(telemetry).select(*K, "day", F.col("average").alias("value"))
    raise ValueError(f"unknown base {base!r}; expected one of {BASES} (use raw_series for base 'raw')")


def daily_values_with_capacity(telemetry: DataFrame, base: str = "peak",
                               keys: list[str] | None = None) -> DataFrame:
    """``K, day, value, capacity`` from one scan: the model series and each day's capacity.

    ``value`` is the daily peak or average of the day's counted samples, null
    on days without one; ``capacity`` is the day's largest non-null capacity
    over *all* its rows, so the series' all-time capacity (the maximum over its
    days) comes out of the same aggregation instead of a second scan and a join.
    """
    keys = list(keys or K)
    traffic = F.when(has_traffic(), F.col("traffic"))
    if base == "peak":
        rows = telemetry.select(*keys, "ts", "traffic", "capacity")
        value = F.when(F.max(traffic).isNotNull(), floor_at_zero(F.max(traffic)))
    elif base == "average":
        rows = telemetry.select("sample_id", *keys, "ts", "traffic", "capacity").distinct()
        value = F.avg(traffic)
    else:
        raise ValueError(f"unknown base {base!r}; expected one of {BASES}")
    return rows.withColumn("day", F.to_date("ts")).groupBy(*keys, "day").agg(
        value.alias("value"), F.max("capacity").alias("capacity"))


def _by_base(daily: DataFrame, *extra: str) -> DataFrame:
    """``K, base, day, value, …extra`` from rows with a ``peak`` and an ``average``."""
    both = F.array(*[F.struct(F.lit(base).alias("base"), F.col(base).alias("value")) for base in BASES])
    return daily.select(*K, "day", *extra, F.inline(both)).select(*K, "base", "day", "value", *extra)


def daily_values_by_base(telemetry: DataFrame) -> DataFrame:
    """``K, base, day, value`` for both bases from one scan, for scoring models of either base."""
    s = counted_samples(telemetry, K + ["sample_id", "ts", "traffic"])
    return _by_base(s.groupBy(*K, "day").agg(
        floor_at_zero(F.max("traffic")).alias("peak"), F.avg("traffic").alias("average")))


def daily_values_by_base_with_capacity(telemetry: DataFrame) -> DataFrame:
    """``K, base, day, value, capacity``: both bases as in :func:`daily_values_with_capacity`, from one scan."""
    traffic = F.when(has_traffic(), F.col("traffic"))
    rows = telemetry.select(*K, "sample_id", "ts", "traffic", "capacity").distinct()
    return _by_base(rows.groupBy(*K, F.to_date("ts").alias("day")).agg(
        F.when(F.max(traffic).isNotNull(), floor_at_zero(F.max(traffic))).alias("peak"),
        F.avg(traffic).alias("average"), F.max("capacity").alias("capacity")), "capacity")


def daily_utilization(telemetry: DataFrame) -> DataFrame:
    """``K, day, peak, capacity, utilization``: the day's peak as a share of its capacity.

    ``capacity`` is the day's largest non-null capacity; utilization is null when
    that is null or 0.
    """
    s = counted_samples(telemetry, K + ["ts", "traffic", "capacity"], dedupe=False)
    d = s.groupBy(*K, "day").agg(
        floor_at_zero(F.max("traffic")).alias("peak"), F.max("capacity").alias("capacity"))
    return d.withColumn(
        "utilization",
        F.when(F.col("capacity").isNull() | (F.col("capacity") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("peak") / F.col("capacity")),
    )


def series_capacity(telemetry: DataFrame) -> DataFrame:
    """``K, capacity``: the all-time largest non-null capacity of every series in telemetry."""
    return telemetry.groupBy(*K).agg(F.max("capacity").alias("capacity"))


def last_observed_day(telemetry: DataFrame) -> DataFrame:
    """``K, last_day, n_days``: latest day with a counted sample and the number of such days."""
    s = counted_samples(telemetry, K + ["ts", "traffic"], dedupe=False)
    days = s.select(*K, "day").distinct()
    return days.groupBy(*K).agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days"))


def raw_series(telemetry: DataFrame) -> DataFrame:
    """Every counted sample, numbered in time order within its series (base ``'raw'``).

    ``idx`` is the 0-based position in order of ``(day, ts, traffic, sample_id)``.
    Samples are sorted by ranges of series and time, so a heavy series is
    spread over many tasks.
    """
    s = counted_samples(telemetry, K + ["sample_id", "ts", "traffic"]).where(F.col("day").isNotNull())
    return numbered(s, K, ["ts", "traffic", "sample_id"]).select(
        *K, F.col("place.idx").cast("int").alias("idx"), "sample_id", "day", "ts", "traffic")


def series_extract(telemetry: DataFrame, phub: str, cmts: str, macdomain: str) -> DataFrame:
    """All distinct samples of one series, keys matched exactly; nulls and NaN kept."""
    cond = (F.col("phub") == phub) & (F.col("cmts") == cmts) & (F.col("macdomain") == macdomain)
    return telemetry.where(cond).select("sample_id", "ts", "traffic", "capacity").distinct()
