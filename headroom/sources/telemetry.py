"""Typed telemetry: the counted-sample rule shared by every rollup.

A sample counts once per ``sample_id`` (re-deliveries are identical copies) and
only when its traffic is neither null nor NaN.  Its day is the date of ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import SERIES_KEYS

K = list(SERIES_KEYS)


def has_traffic() -> Column:
    """True for samples whose traffic is a number (not null, not NaN)."""
    return F.col("traffic").isNotNull() & ~F.isnan("traffic")


def counted_samples(telemetry: DataFrame, columns: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Samples that count: traffic present, one row per ``sample_id``, with ``day``.

    The traffic filter runs before the de-duplication so it reaches the Parquet
    scan; that is safe because copies of a sample are identical.  For the same
    reason the de-duplication is a ``distinct`` over the narrowed columns (with
    ``sample_id`` among them): every column is a grouping key, so it stays a
    hash aggregation with a map-side partial step, where keeping the first row
    per ``sample_id`` would need a sort-based aggregate.  Pass ``dedupe=False``
    for rollups that copies cannot change (maximum, minimum, distinct days): the
    shuffle is then skipped entirely.
    """
    cols = columns or K + ["sample_id", "ts", "capacity", "traffic"]
    if "sample_id" not in cols and dedupe:
        cols = ["sample_id"] + cols
    df = telemetry.where(has_traffic()).select(*cols)
    if dedupe:
        df = df.distinct()
    return df.withColumn("day", F.to_date("ts"))


def distinct_samples(telemetry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``sample_id`` whatever its traffic, with ``day`` (copies are identical)."""
    cols = columns or telemetry.columns
    if "sample_id" not in cols:
        cols = ["sample_id"] + cols
    return telemetry.select(*cols).distinct().withColumn("day", F.to_date("ts"))

