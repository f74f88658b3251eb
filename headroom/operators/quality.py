"""Telemetry quality checks: coverage, gaps, copies, lateness, key spelling,
business-unit labels, invalid values and capacity changes.

Per-series work is done by aggregations with a map-side partial step, so a
series holding a large share of all rows is pre-aggregated in every task.
Ordered per-series work (capacity changes) is split into runs of samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.functions.text import normal_form_column
from headroom.operators.numbering import numbered
from headroom.session import ship_package
from headroom.sources.telemetry import distinct_samples, has_traffic

K = list(SERIES_KEYS)

COMPARED = 100_000  # samples of a series that are compared in one task


def series_coverage(telemetry: DataFrame) -> DataFrame:
    """``K, n_samples, first_day, last_day, n_days, span_days, coverage`` for every series."""
    s = distinct_samples(telemetry, K + ["sample_id", "ts", "traffic"])
    per_day = s.groupBy(*K, "day").agg(
        F.count(F.lit(1)).alias("n"), F.max(has_traffic()).alias("counted"))
    agg = per_day.groupBy(*K).agg(
        F.sum("n").alias("n_samples"),
        F.min(F.when(F.col("counted"), F.col("day"))).alias("first_day"),
        F.max(F.when(F.col("counted"), F.col("day"))).alias("last_day"),
        F.count(F.when(F.col("counted"), F.lit(1))).alias("n_days"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return agg.select(
        *K, "n_samples", "first_day", "last_day", "n_days", span.alias("span_days"),
        F.when(span.isNotNull(), F.col("n_days") / span).alias("coverage"))


def series_gaps(observed_days: DataFrame) -> DataFrame:
    """``K, gap_start, gap_end, gap_days``: runs of missing days between observed days."""
    prev = F.lag("day").over(Window.partitionBy(*K).orderBy("day"))
    d = observed_days.select(*K, "day").withColumn("_prev", prev)
    gap = F.datediff("day", "_prev") - 1
    return d.where(gap > 0).select(
        *K, F.date_add("_prev", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
        gap.cast("int").alias("gap_days"))


def telemetry_duplicates(telemetry: DataFrame) -> DataFrame:
    """``sample_id, copies, values_differ`` for samples delivered more than once.

    Rows are first grouped by all their columns (nulls equal nulls, NaN equals
    NaN), so any number of identical copies collapses map-side; the second
    step counts copies and distinct versions per ``sample_id``.
    """
    cols = telemetry.columns
    versions = telemetry.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_id = versions.groupBy("sample_id").agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("_versions"))
    return per_id.where(F.col("copies") > 1).select(
        "sample_id", "copies", (F.col("_versions") > 1).alias("values_differ"))


DAY_SECONDS = 86400


def late_sample_report(telemetry: DataFrame) -> DataFrame:
    """Per series and day with a late (over a day) or early (before poll time) sample."""
    s = distinct_samples(telemetry, K + ["sample_id", "ts", "ingest_ts"])
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("ingest_ts"))
    d = s.withColumn("_delay", delay).groupBy(*K, "day").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("_delay") > DAY_SECONDS, F.lit(1))).alias("n_late"),
        F.count(F.when(F.col("_delay") < 0, F.lit(1))).alias("n_early"),
        F.max("_delay").cast("long").alias("max_delay_seconds"),
    )
    return d.where((F.col("n_late") > 0) | (F.col("n_early") > 0))


def _keys_with_normal_form(telemetry: DataFrame) -> DataFrame:
    """``K, n_samples`` of every exact key, with the normal form of each part as ``norm_…``."""
    ship_package(telemetry.sparkSession)
    keys = telemetry.select(*K, "sample_id").distinct().groupBy(*K).agg(F.count(F.lit(1)).alias("n_samples"))
    return keys.select(*K, "n_samples", *[normal_form_column(F.col(k)).alias(f"norm_{k}") for k in K])


def series_key_variants(telemetry: DataFrame) -> DataFrame:
    """Exact keys whose normal form another exact key shares, with sample counts."""
    norm = _keys_with_normal_form(telemetry)
    nk = [f"norm_{k}" for k in K]
    counted = norm.withColumn("n_variants", F.count(F.lit(1)).over(Window.partitionBy(*nk)))
    return counted.where(F.col("n_variants") > 1).select(*K, *nk, "n_variants", "n_samples")


def replaced_keys(telemetry: DataFrame) -> DataFrame:
    """``K, main_phub, main_cmts, main_macdomain`` of every key that is another spelling of a series' main key.

    Keys with the same normal form are one series.  Its main key is the one with
    the most samples, of equals the smallest by code point.
    """
    norm = _keys_with_normal_form(telemetry)
    first = F.min(F.struct((-F.col("n_samples")).alias("order"), *K)).over(Window.partitionBy(*[f"norm_{k}" for k in K]))
    same = F.lit(True)
    for k in K:
        same &= F.col(k).eqNullSafe(F.col(f"main_{k}"))
    return norm.select(*K, first.alias("main")).select(*K, *[F.col(f"main.{k}").alias(f"main_{k}") for k in K]).where(~same)


def repair_keys(telemetry: DataFrame, replaced: DataFrame) -> DataFrame:
    """Every sample once, with the main key of its series, and ``repaired`` where that is another spelling."""
    new = replaced.select(*[F.col(k).alias(f"old_{k}") for k in K], *[f"main_{k}" for k in K], F.lit(True).alias("repaired"))
    same = F.lit(True)
    for k in K:
        same &= F.col(k).eqNullSafe(F.col(f"old_{k}"))
    repaired = F.coalesce("repaired", F.lit(False))
    columns = [F.when(repaired, F.col(f"main_{c}")).otherwise(F.col(c)).alias(c) if c in K else c for c in telemetry.columns]
    return telemetry.distinct().join(new, same, "left").select(*columns, repaired.alias("repaired"))


SPIKE_HISTORY = 28
MAD_TO_DEVIATION = 1.4826     # standard deviations in a median absolute deviation of normal values


def _median(values: Column) -> Column:
    """Median of ``SPIKE_HISTORY`` values: the mean of the middle two."""
    middle = F.slice(F.sort_array(values), SPIKE_HISTORY // 2, 2)
    return (F.get(middle, F.lit(0)) + F.get(middle, F.lit(1))) / 2


def spike_days(daily: DataFrame, spreads: float = 3.0) -> DataFrame:
    """``K, day, value, expected, spread`` of days far from the median of the 28 points before them.

    ``spread`` is those points' median distance from it, scaled to a standard
    deviation; days more than ``spreads`` of them away count.
    """
    before = Window.partitionBy(*K).orderBy("day").rowsBetween(-SPIKE_HISTORY, -1)
    d = daily.select(*K, "day", "value", F.collect_list("value").over(before).alias("before"))
    # As the argument of a function, and exploded, the median is computed once a row.
    judged = F.transform(F.array(_median(F.col("before"))), lambda expected: F.struct(
        expected.alias("expected"),
        (MAD_TO_DEVIATION * _median(F.transform("before", lambda v: F.abs(v - expected)))).alias("spread")))
    d = d.where(F.size("before") == SPIKE_HISTORY).select(*K, "day", "value", F.inline(judged))
    return d.where(F.abs(F.col("value") - F.col("expected")) > spreads * F.col("spread"))


def series_cbu_conflicts(telemetry: DataFrame) -> DataFrame:
    """Series labelled with two or more business units, the main one and the others' counts."""
    s = distinct_samples(telemetry, K + ["sample_id", "cbu", "ts"])
    per_cbu = s.groupBy(*K, "cbu").agg(F.count(F.lit(1)).alias("n"))
    labelled = F.col("cbu").isNotNull()
    agg = per_cbu.groupBy(*K).agg(
        F.count(F.when(labelled, F.lit(1))).alias("n_cbu"),
        F.min(F.when(labelled, F.struct((-F.col("n")).alias("neg_n"), F.col("cbu")))).alias("_main"),
        F.sum(F.when(labelled, F.col("n"))).alias("_labelled"),
        F.coalesce(F.sum(F.when(~labelled, F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
    )
    return agg.where(F.col("n_cbu") >= 2).select(
        *K, "n_cbu", F.col("_main.cbu").alias("main_cbu"),
        (F.col("_labelled") + F.col("_main.neg_n")).cast("long").alias("n_other"), "n_null")


def telemetry_quality_report(telemetry: DataFrame) -> DataFrame:
    """Per series: rows, distinct samples and counts of missing, invalid, negative or
    over-capacity values over distinct samples."""
    per_id = telemetry.groupBy(*K, "sample_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("traffic").alias("traffic"),
        F.first("capacity").alias("capacity"))
    t = F.col("traffic")
    c = F.col("capacity")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return per_id.groupBy(*K).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        n(t.isNull()).alias("n_null_traffic"),
        n(t.isNotNull() & F.isnan(t)).alias("n_nan_traffic"),
        n(t.isNotNull() & ~F.isnan(t) & (t < 0)).alias("n_negative_traffic"),
        n(c.isNull()).alias("n_null_capacity"),
        n(t.isNotNull() & ~F.isnan(t) & c.isNotNull() & (t > c)).alias("n_over_capacity"),
    )


def capacity_changes(telemetry: DataFrame) -> DataFrame:
    """Samples whose capacity differs from the previous sample of their series.

    Order is ``(ts, sample_id)``; samples with null capacity are skipped.  Samples
    are numbered in that order and compared inside runs of ``COMPARED`` at most,
    so a heavy series is spread over many tasks; the last sample of each full run
    comes first in the next one too.
    """
    s = distinct_samples(telemetry, K + ["sample_id", "ts", "capacity"]).where("capacity IS NOT NULL AND ts IS NOT NULL")
    idx = F.col("place.idx")
    runs = F.array(F.floor(idx / COMPARED))
    again = F.when((idx + 1) % COMPARED == 0, F.array(F.floor(idx / COMPARED) + 1)).otherwise(F.array().cast("array<bigint>"))
    s = numbered(s, K, ["ts", "sample_id"]).select(*K, "sample_id", "ts", "capacity", idx.alias("idx"), F.explode(F.concat(runs, again)).alias("run"))
    prev = F.lag("capacity").over(Window.partitionBy(*K, "run").orderBy("idx"))
    return s.withColumn("old_capacity", prev).where("old_capacity <> capacity").select(
        "sample_id", *K, F.col("ts").alias("change_ts"), "old_capacity", F.col("capacity").alias("new_capacity"))

