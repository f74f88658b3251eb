"""Telemetry as a stream of Parquet files, oldest file first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, FloatType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

TELEMETRY_SCHEMA = StructType([
    StructField("sample_id", LongType()),
    StructField("cbu", StringType()),
    StructField("phub", StringType()),
    StructField("cmts", StringType()),
    StructField("macdomain", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("capacity", DoubleType()),
    StructField("traffic", DoubleType()),
    StructField("extra", FloatType()),
    StructField("ingest_ts", TimestampNTZType()),
])


def telemetry_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over telemetry files arriving in ``path``.

    Files are picked up in order of modification time, ``files_per_trigger``
    per micro-batch; the schema is fixed, not inferred.
    """
    return (spark.readStream.schema(TELEMETRY_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))
