"""Synthetic trend ramps: a climb from a series' minimum to its maximum.

The ramp length follows a 30-day-month rule (years and direction ignored):  ``dm = M2 - M1``,
``n = 30 - D1 + D2 + (30 * dm if dm >= 2 else 0)``, where ``D``/``M`` are day
of month and month of the minimum's and maximum's days.  ``span='calendar'``
counts real days instead.  Point ``j = 0 .. n-1`` is dated ``lo_day + j + 1``
and is ``hi`` for the last point, else ``lo + j*hi/(n+4)``, so it may
overshoot ``hi`` before the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators.series import series_extremes

K = list(SERIES_KEYS)

SPANS = ("days30", "calendar")


def days30_span(lo_day: Column, hi_day: Column) -> Column:
    """Ramp length by the 30-day-month rule."""
    dm = F.month(hi_day) - F.month(lo_day)
    base = F.lit(30) - F.dayofmonth(lo_day) + F.dayofmonth(hi_day)
    return (base + F.when(dm >= 2, dm * 30).otherwise(F.lit(0))).cast("int")


def calendar_span(lo_day: Column, hi_day: Column) -> Column:
    """Ramp length in calendar days, negative when the maximum comes first."""
    return F.datediff(hi_day, lo_day).cast("int")


def trend_span(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``K, lo_day, hi_day, n_days30, n_calendar`` for every series with a point."""
    keys = keys or K
    ex = series_extremes(daily, keys)
    return ex.select(
        *keys, "lo_day", "hi_day",
        days30_span(F.col("lo_day"), F.col("hi_day")).alias("n_days30"),
        calendar_span(F.col("lo_day"), F.col("hi_day")).alias("n_calendar"),
    )


def trend_ramp(daily: DataFrame, span: str = "days30", keys: list[str] | None = None,
               carry_max: tuple[str, ...] = ()) -> DataFrame:
    """``K, j, date, value``: the ramp of every series with ``n >= 1``.

    Columns in ``carry_max`` ride along as their per-series maximum.  Ramps are
    generated from one row of extremes per series, so the work is
    proportional to the ramp length (at most about 400 points by the 30-day
    rule, the calendar span otherwise).
    """
    keys = keys or K
    if span not in SPANS:
        raise ValueError(f"unknown span {span!r}; expected one of {SPANS}")
    ex = series_extremes(daily, keys, carry_max)
    n = days30_span(F.col("lo_day"), F.col("hi_day")) if span == "days30" else \
        calendar_span(F.col("lo_day"), F.col("hi_day"))
    ex = ex.withColumn("n", n).where(F.col("n") >= 1)
    ramp = ex.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    value = F.when(F.col("j") == F.col("n") - 1, F.col("hi")).otherwise(
        F.col("lo") + F.col("j") * F.col("hi") / (F.col("n") + 4))
    return ramp.select(
        *keys, F.col("j").cast("int").alias("j"),
        F.date_add(F.col("lo_day"), F.col("j") + 1).alias("date"),
        value.alias("value"),
        *carry_max,
    )


def ramp_as_daily(ramp: DataFrame, carry: tuple[str, ...] = (), keys: list[str] | None = None) -> DataFrame:
    """View a ramp as a daily series ``K, day, value`` so models can be fitted to it."""
    return ramp.select(*(keys or K), F.col("date").alias("day"), "value", *carry)
