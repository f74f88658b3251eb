"""Per-series windows over daily values: positions, trimming, recent history,
scaling, train/back-test split, lag samples, extremes and future dates.

Input is a daily table ``K, day, value``.  A daily series has at most one row
per calendar day, so every window here is bounded by the calendar span, not by
how many raw samples a series has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom import SERIES_KEYS

K = list(SERIES_KEYS)

HISTORY = 120          # points kept for the LSTM window
TRAIN_PERCENT = 67     # first floor(0.67 * N) points train
HORIZON = 20           # forecast days


def by_series(keys: list[str] | None = None) -> Window:
    return Window.partitionBy(*(keys or K))


def positions(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``idx``: 0-based position of each point in day order (by date value)."""
    keys = keys or K
    w = Window.partitionBy(*keys).orderBy("day")
    return daily.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def trimmed(daily: DataFrame, head: int = 1, tail: int = 3, keys: list[str] | None = None) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` points; ``idx`` keeps the original position."""
    keys = keys or K
    p = positions(daily, keys).withColumn("_n", F.count(F.lit(1)).over(by_series(keys)))
    return p.where((F.col("idx") >= head) & (F.col("idx") < F.col("_n") - tail)).drop("_n")


def recent_history(daily: DataFrame, n: int = HISTORY, keys: list[str] | None = None) -> DataFrame:
    """Keep the last ``n`` points of each series; ``idx`` is 0-based within the kept window.

    The descending row number is a per-group top-k that Spark plans as a
    window group limit, so only ``n`` rows per series survive the sort.
    """
    keys = keys or K
    desc = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    kept = daily.withColumn("_rd", F.row_number().over(desc)).where(F.col("_rd") <= n)
    kept = kept.withColumn("_n", F.count(F.lit(1)).over(by_series(keys)))
    return kept.withColumn("idx", (F.col("_n") - F.col("_rd")).cast("int")).drop("_rd", "_n")


def train_size(n: Column) -> Column:
    """floor(0.67 * n) in exact integer arithmetic."""
    return F.floor(n * TRAIN_PERCENT / F.lit(100)).cast("int")


FIT_ON = ("window", "train")


def model_window(daily: DataFrame, n: int = HISTORY, keys: list[str] | None = None,
                 truncate: bool = True, fit_on: str = "window") -> DataFrame:
    """The LSTM input window: last ``n`` points, truncated, split and scaled.

    Adds ``idx``, ``value`` (truncated toward zero unless ``truncate=False``),
    ``lo``/``hi`` (minimum and maximum over the whole window, back-test
    included, or over the training part only with ``fit_on='train'``),
    ``scaled``, ``n_points``,
    ``last_day``, ``segment`` (``'train'`` for ``idx < floor(0.67 N)``) and
    ``pos`` (position within the segment).
    """
    keys = keys or K
    if fit_on not in FIT_ON:
        raise ValueError(f"unknown fit_on {fit_on!r}; expected one of {FIT_ON}")
    w = recent_history(daily, n, keys)
    if truncate:
        w = w.withColumn("value", F.when(F.abs("value") < 2 ** 53, F.col("value").cast("long").cast("double"))
                         .otherwise(F.col("value")))  # larger values have no fraction
    s = by_series(keys)
    w = w.withColumn("n_points", F.count(F.lit(1)).over(s)).withColumn("last_day", F.max("day").over(s))
    t = train_size(F.col("n_points"))
    fitted = F.col("value") if fit_on == "window" else F.when(F.col("idx") < t, F.col("value"))
    w = w.withColumn("lo", F.min(fitted).over(s)).withColumn("hi", F.max(fitted).over(s))
    w = w.withColumn("scaled", scale(F.col("value"), F.col("lo"), F.col("hi")))
    w = w.withColumn("segment", F.when(F.col("idx") < t, F.lit("train")).otherwise(F.lit("backtest")))
    return w.withColumn("pos", F.when(F.col("idx") < t, F.col("idx")).otherwise(F.col("idx") - t).cast("int"))


def scale(v: Column, lo: Column, hi: Column) -> Column:
    """Min-max scale into [0, 1]; with ``hi == lo`` divide by 1."""
    rng = hi - lo
    return (v - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def unscale(p: Column, lo: Column, hi: Column) -> Column:
    """Inverse of :func:`scale`: ``p * (hi - lo) + lo``, using 1 for a zero range."""
    rng = hi - lo
    return p * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + lo


def scaled_series(daily: DataFrame, n: int = HISTORY) -> DataFrame:
    """``K, idx, day, value, scaled, lo, hi`` over the last ``n`` points."""
    return model_window(daily, n).select(*K, "idx", "day", "value", "scaled", "lo", "hi")


def train_backtest_split(daily: DataFrame, n: int = HISTORY) -> DataFrame:
    """``K, idx, day, value, segment`` over the last ``n`` points (value not truncated)."""
    w = recent_history(daily, n)
    t = train_size(F.count(F.lit(1)).over(by_series()))
    return w.withColumn("segment", F.when(F.col("idx") < t, F.lit("train")).otherwise(F.lit("backtest"))) \
        .select(*K, "idx", "day", "value", "segment")


def lag_pairs(window: DataFrame, feature: str = "scaled", keys: list[str] | None = None,
              look_back: int = 1, drop_last: bool = True) -> DataFrame:
    """Supervised samples per segment: ``look_back`` values and the next one.

    Within a segment of ``M`` points, sample ``s`` has features points
    ``s .. s+L-1`` and label point ``s+L``; with ``drop_last`` the last valid
    pair of each segment is dropped.  Adds ``features``, ``label``, ``label_day``
    and ``label_value``; one row per sample, keyed by the feature's first point.
    """
    keys = keys or K
    seg = Window.partitionBy(*keys, "segment").orderBy("pos")
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys, "segment"))
    feats = F.array(*[F.lead(feature, j).over(seg) for j in range(look_back)])
    out = (window
           .withColumn("features", feats)
           .withColumn("label", F.lead(feature, look_back).over(seg))
           .withColumn("label_day", F.lead("day", look_back).over(seg))
           .withColumn("label_value", F.lead("value", look_back).over(seg))
           .withColumn("_m", m))
    last = F.col("_m") - look_back - (1 if drop_last else 0)
    return out.where(F.col("pos") < last).drop("_m")


def lag_samples(daily: DataFrame, n: int = HISTORY) -> DataFrame:
    """``K, segment, day, features, label``: look-back-1 samples of the scaled window."""
    pairs = lag_pairs(model_window(daily, n))
    return pairs.select(*K, "segment", F.col("label_day").alias("day"), "features", "label")


def series_extremes(daily: DataFrame, keys: list[str] | None = None,
                    carry_max: tuple[str, ...] = ()) -> DataFrame:
    """``K, lo, lo_day, lo_idx, hi, hi_day, hi_idx, n_points``; first occurrence wins ties.

    Rows with a null ``value`` are not points (positions count only points),
    but columns in ``carry_max`` take their maximum over all rows.
    """
    keys = keys or K
    has = F.col("value").isNotNull()
    idx = (F.count("value").over(Window.partitionBy(*keys).orderBy("day")) - 1).cast("int")
    p = daily.withColumn("idx", idx)
    agg = p.groupBy(*keys).agg(
        F.min(F.when(has, F.struct("value", "idx", "day"))).alias("_lo"),
        F.max(F.when(has, F.struct(F.col("value"), (-F.col("idx")).alias("nidx"), F.col("day")))).alias("_hi"),
        F.count("value").alias("n_points"),
        *[F.max(c).alias(c) for c in carry_max],
    ).where(F.col("n_points") > 0)
    return agg.select(
        *keys,
        F.col("_lo.value").alias("lo"), F.col("_lo.day").alias("lo_day"), F.col("_lo.idx").alias("lo_idx"),
        F.col("_hi.value").alias("hi"), F.col("_hi.day").alias("hi_day"),
        (-F.col("_hi.nidx")).cast("int").alias("hi_idx"),
        "n_points", *carry_max,
    )


def future_dates(anchors: DataFrame, horizon: int = HORIZON, anchor_col: str = "last_day") -> DataFrame:
    """Explode each anchor into ``step`` 1..h and ``date`` = anchor + step days.

    The anchor itself is excluded and ``horizon < 1`` gives no rows.
    """
    if horizon < 1:
        return anchors.withColumn("step", F.lit(None).cast("int")).withColumn(
            "date", F.lit(None).cast("date")).where(F.lit(False))
    return (anchors.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .withColumn("date", F.date_add(F.col(anchor_col), F.col("step"))))
