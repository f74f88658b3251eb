"""Writers for per-series outputs: actuals, forecasts and capacity.

Each output is a folder of CSV rows that start with the series' key and end with
``date,value`` (capacity: ``value`` alone).  Series are spread over a fixed number of
``bucket=N`` folders by a hash of their key, so the number of files doesn't grow with
the number of series and one series is found in one folder.  Dates are ISO
``yyyy-MM-dd`` unless another pattern is asked for.  By default an existing output is an
error; ``overwrite=True`` replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import SERIES_KEYS

K = list(SERIES_KEYS)

BUCKETS = 32
ISO_DATE = "yyyy-MM-dd"
# Keys are written and read exactly, with their outer spaces and quotes.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def _write(rows: DataFrame, path: str, overwrite: bool) -> None:
    writer = rows.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("bucket")
    writer.options(**EXACT_TEXT).csv(path)


def _bucketed(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).repartition("bucket")


def write_dated_values(df: DataFrame, path: str, value_col: str = "value", keys: list[str] | None = None,
                       overwrite: bool = False, date_format: str = ISO_DATE, buckets: int = BUCKETS) -> None:
    """Write ``keys…, date, value`` rows, each series in one file and in date order.

    ``date_format`` is a Spark datetime pattern, e.g. ``MM/dd/yyyy``.
    """
    keys = keys or K
    rows = _bucketed(df.select(*keys, "date", F.col(value_col).cast("double").alias("value")), keys, buckets)
    ordered = rows.sortWithinPartitions("bucket", *keys, "date")
    _write(ordered.withColumn("date", F.date_format("date", date_format)), path, overwrite)


def write_capacity(df: DataFrame, path: str, keys: list[str] | None = None, overwrite: bool = False,
                   buckets: int = BUCKETS) -> None:
    """Write ``keys…, value`` rows: the capacity of each series."""
    keys = keys or K
    rows = _bucketed(df.select(*keys, F.col("capacity").cast("double").alias("value")), keys, buckets)
    _write(rows.sortWithinPartitions("bucket", *keys), path, overwrite)


def _read(spark: SparkSession, path: str, columns: str, keys: list[str] | None) -> DataFrame:
    schema = ", ".join(f"`{k}` string" for k in keys or K) + f", {columns}, bucket int"
    return spark.read.schema(schema).options(**EXACT_TEXT).csv(path).drop("bucket")


def read_dated_values(spark: SparkSession, path: str, keys: list[str] | None = None) -> DataFrame:
    """Read back an output of :func:`write_dated_values` with ISO dates: ``keys…, date, value``."""
    return _read(spark, path, "date date, value double", keys)


def read_capacity(spark: SparkSession, path: str, keys: list[str] | None = None) -> DataFrame:
    """Read back an output of :func:`write_capacity`: ``keys…, value``."""
    return _read(spark, path, "value double", keys)
