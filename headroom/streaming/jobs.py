"""Streaming jobs over telemetry read in arrival order.

* :func:`start_ingest` appends each sample once to a Parquet table; the file
  sink's commit log and the de-duplication state make it exactly-once across
  restarts.
* :func:`start_daily_rollup` keeps daily peak, average, count and capacity per
  series; no row is dropped for lateness.
* :func:`start_overload_alerts` flags series-days whose traffic exceeded that
  day's capacity.
* :func:`start_late_drop_rollup` keeps daily peaks but discards samples behind
  a two-day event-time watermark.

Each ``start_*`` returns the running query; ``read_*`` gives the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headroom import SERIES_KEYS
from headroom.operators.rollup import floor_at_zero
from headroom.sources.telemetry import has_traffic
from headroom.streaming.state import start_with_state_on_disk
from headroom.streaming.upsert_log import batch_writer, read_latest

K = list(SERIES_KEYS)
DAY_KEYS = K + ["day"]
LATE_KEYS = DAY_KEYS + ["window_start"]
LATE_WATERMARK = "2 days"


# ---- ingest ---------------------------------------------------------------------------------

def start_ingest(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append every sample once to ``table_path``, dropping ids already written.

    Nothing else is filtered: late rows, null or negative traffic and key
    variants are kept as they are.  The ids seen so far are streaming state in
    the checkpoint, so a restart neither loses nor repeats rows.
    """
    return start_with_state_on_disk(
        stream.sparkSession, stream.dropDuplicates(["sample_id"])
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint), table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table (only files committed by the stream are read)."""
    return spark.read.parquet(table_path)


# ---- daily rollup ---------------------------------------------------------------------------

def daily_rollup_stream(stream: DataFrame) -> DataFrame:
    """Running daily aggregates per series over counted samples, re-deliveries dropped.

    No sample is dropped for lateness, so the ids of all samples stay in the state.
    """
    counted = stream.where(has_traffic()).dropDuplicates(["sample_id"])
    return (counted.withColumn("day", F.to_date("ts")).groupBy(*DAY_KEYS).agg(
        floor_at_zero(F.max("traffic")).alias("peak"),
        F.avg("traffic").alias("average"),
        F.count(F.lit(1)).alias("n_samples"),
        F.max("capacity").alias("capacity")))


def start_daily_rollup(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the daily rollup current in ``table_path``, one update log folder per batch."""
    return start_with_state_on_disk(
        stream.sparkSession, daily_rollup_stream(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table_path, DAY_KEYS)))


def read_daily_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """``K, day, peak, average, n_samples, capacity`` as of the last committed batch."""
    return read_latest(spark, table_path, DAY_KEYS).select(
        *DAY_KEYS, "peak", "average", "n_samples", "capacity")


# ---- overload alerts --------------------------------------------------------------------------

def overload_stream(stream: DataFrame) -> DataFrame:
    """``K, day, peak, capacity, n_over, qualifies`` of each updated series-day with samples above capacity.

    Only samples above their own capacity, or without one, can exceed the day's
    largest; the state keeps these and two maxima.  A set of them with their ids
    counts re-deliveries once.  A day whose capacity rises above its peak later
    is given again, with ``qualifies`` false.
    """
    above = F.when(F.col("capacity").isNull() | (F.col("traffic") > F.col("capacity")), F.struct("sample_id", "traffic"))
    daily = stream.where(has_traffic()).withColumn("day", F.to_date("ts")).groupBy(*DAY_KEYS).agg(
        F.max("traffic").alias("peak"), F.max("capacity").alias("capacity"), F.collect_set(above).alias("above"))
    over = F.filter("above", lambda s: s["traffic"] > F.col("capacity"))
    return daily.where("capacity IS NOT NULL AND size(above) > 0").select(
        *DAY_KEYS, "peak", "capacity", F.size(over).cast("long").alias("n_over"),
        (F.col("peak") > F.col("capacity")).alias("qualifies"))


def start_overload_alerts(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Emit each series-day once it exceeds capacity, and again when its figures change or the alert is withdrawn."""
    return start_with_state_on_disk(
        stream.sparkSession, overload_stream(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table_path, DAY_KEYS, changes_only=True)))


def read_overload_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """``K, day, peak, capacity, n_over`` of series-days whose peak exceeds capacity."""
    latest = read_latest(spark, table_path, DAY_KEYS)
    return latest.where(F.col("qualifies")).select(*DAY_KEYS, "peak", "capacity", "n_over")


# ---- late-dropping rollup ---------------------------------------------------------------------

def late_drop_stream(stream: DataFrame, watermark: str = LATE_WATERMARK) -> DataFrame:
    """Daily peak and sample count per series; samples behind the event-time watermark are discarded.

    Each day is also kept by one-day event-time windows (on ``ts`` read as a
    timestamp; two of them where the session isn't in UTC), so a day's state is dropped once the watermark passes its end.
    Copies of a sample share its event time, so re-deliveries are dropped
    within the watermark too, with state that expires the same way.
    """
    counted = (stream.where(has_traffic())
               .withColumn("event_ts", F.col("ts").cast("timestamp"))
               .withWatermark("event_ts", watermark)
               .dropDuplicatesWithinWatermark(["sample_id"]))
    daily = counted.groupBy(*K, F.window("event_ts", "1 day").alias("w"), F.to_date("ts").alias("day")).agg(
        floor_at_zero(F.max("traffic")).alias("peak"), F.count(F.lit(1)).alias("n_samples"))
    return daily.select(*K, "day", F.col("w.start").alias("window_start"), "peak", "n_samples")


def start_late_drop_rollup(stream: DataFrame, table_path: str, checkpoint: str,
                           watermark: str = LATE_WATERMARK) -> StreamingQuery:
    return (late_drop_stream(stream, watermark).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(table_path, LATE_KEYS)).start())


def read_late_drop_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """``K, day, peak, n_samples`` as of the last committed batch."""
    parts = read_latest(spark, table_path, LATE_KEYS)
    return parts.groupBy(*DAY_KEYS).agg(F.max("peak").alias("peak"), F.sum("n_samples").alias("n_samples"))
