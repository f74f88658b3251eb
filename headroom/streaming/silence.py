"""Alerts for series that have stopped sending.

A series is silent once ``SILENCE`` has passed since its last arrival, as told
by the arrivals of the others.  The alert is raised while the series is silent
and closed when it sends again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headroom import SERIES_KEYS
from headroom.streaming.upsert_log import batch_writer, latest_before, read_latest

K = list(SERIES_KEYS)
SILENCE = timedelta(days=7)


def series_arrivals(batch: DataFrame, before: DataFrame | None, silence: timedelta = SILENCE) -> DataFrame:
    """``K, last, known, ended``: each series' last arrival, the one known before, and the silences that ended.

    ``before`` holds ``K, last`` as of the previous batch.  Arrivals are reduced to
    the first and last of each series and day, between which no silence fits, so a
    busy series is a small group too.
    """
    daily = batch.where("ingest_ts IS NOT NULL").groupBy(*K, F.to_date("ingest_ts").alias("day")).agg(
        F.array(F.min("ingest_ts"), F.max("ingest_ts")).alias("ends"))
    arrivals = daily.select(*K, F.explode("ends").alias("at"), F.lit(None).cast("timestamp_ntz").alias("known"))
    if before is not None:
        arrivals = arrivals.unionByName(before.select(*K, F.col("last").alias("at"), F.col("last").alias("known")))
    series = Window.partitionBy(*K)
    steps = arrivals.withColumn("known", F.max("known").over(series.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    steps = steps.where("known IS NULL OR at >= known").withColumn("since", F.lag("at").over(series.orderBy("at")))
    ended = F.when(F.col("at") - F.col("since") > F.lit(silence), F.struct(F.col("since").alias("silent_since"), F.col("at").alias("resumed_at")))
    return steps.groupBy(*K).agg(F.max("at").alias("last"), F.max("known").alias("known"), F.collect_list(ended).alias("ended"))


def silence_writer(path: str, silence: timedelta = SILENCE) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs alerts in ``path`` and each series' last arrival in ``path/arrivals``.

    Rows have to arrive in the order of ``ingest_ts``; those without it are ignored.
    ``silence`` is at least a day.
    """
    arrivals = f"{path.rstrip('/')}/arrivals"
    keep, alert = batch_writer(arrivals, K), batch_writer(path, K + ["silent_since"])

    def write(batch: DataFrame, batch_id: int) -> None:
        series = series_arrivals(batch, latest_before(batch.sparkSession, arrivals, K, batch_id), silence).persist()
        try:
            now, then = series.agg(F.max("last"), F.max("known")).first()
            sent = F.col("known").isNull() | (F.col("last") > F.col("known"))
            silent_at = lambda clock: F.lit(clock).cast("timestamp_ntz") - F.col("last") > F.lit(silence)
            fallen_silent = silent_at(now) & (sent | ~silent_at(then))
            open_alerts = series.where(fallen_silent).select(
                *K, F.col("last").alias("silent_since"), F.lit(None).cast("timestamp_ntz").alias("resumed_at"))
            keep(series.where(sent).select(*K, "last"), batch_id)
            alert(series.select(*K, F.inline("ended")).unionByName(open_alerts), batch_id)
        finally:
            series.unpersist()

    return write


def start_silence_alerts(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Raise an alert when a series falls silent, and close it when the series sends again."""
    return (stream.select(*K, "ingest_ts").writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(silence_writer(table_path)).start())


def read_silence_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """``K, silent_since, resumed_at`` of every silence; ``resumed_at`` is null while it lasts."""
    return read_latest(spark, table_path, K + ["silent_since"])
