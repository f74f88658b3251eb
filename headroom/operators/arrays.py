"""Per-series arrays: one row per series holding its daily points in day order.

Model fitting and scoring need a whole series at once.  A daily series has at
most one point per calendar day, so these arrays stay small however many raw
samples a series has.  The rows are hash-partitioned into a fixed number of
partitions so that adaptive execution cannot fold the CPU-heavy per-series
work into a handful of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from headroom import SERIES_KEYS
from headroom.session import ship_package, task_parallelism

K = list(SERIES_KEYS)


def series_arrays(daily: DataFrame, keys: list[str] | None = None, n_partitions: int | None = None,
                  carry_max: tuple[str, ...] = ()) -> DataFrame:
    """``keys, days array<date>, values array<double>, n_obs, last_day`` in day order.

    Days with a null ``value`` are left out of the arrays; series without any
    point are dropped.  Each column in ``carry_max`` is carried along as its
    maximum over all the series' rows (for example the series' capacity).
    """
    keys = keys or K
    n = n_partitions or task_parallelism(daily.sparkSession)
    point = F.when(F.col("value").isNotNull(),
                   F.struct("day", F.col("value").cast("double").alias("value")))
    pts = (daily.repartition(n, *keys)
           .groupBy(*keys)
           .agg(F.sort_array(F.collect_list(point)).alias("pts"), *[F.max(c).alias(c) for c in carry_max])
           .where(F.size("pts") > 0))
    return pts.select(
        *keys,
        F.col("pts.day").alias("days"),
        F.col("pts.value").alias("values"),
        F.size("pts").cast("long").alias("n_obs"),
        F.element_at("pts", -1)["day"].alias("last_day"),
        *carry_max,
    )


def map_rows(df: DataFrame, fn: Callable[[pd.Series], dict], new_fields: list[StructField],
             consumed: tuple[str, ...] = ("values",)) -> DataFrame:
    """Apply ``fn`` to every row in Arrow batches; add ``new_fields`` and drop ``consumed``.

    ``fn`` receives one row (a dict of column values) and returns a dict of
    the new fields.  Columns not consumed pass through unchanged.
    """
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name not in consumed]
    schema = StructType(kept + new_fields)
    kept_names = [f.name for f in kept]
    new_names = [f.name for f in new_fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({c: [] for c in kept_names + new_names})
                continue
            results = [fn(row) for row in pdf.to_dict("records")]
            out = pdf[kept_names].reset_index(drop=True)
            for name in new_names:
                out[name] = [r[name] for r in results]
            yield out

    return df.mapInPandas(run, schema)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], dict], new_fields: list[StructField],
                consumed: tuple[str, ...] = ("values",)) -> DataFrame:
    """Like :func:`map_rows`, but ``fn`` receives a whole Arrow batch of rows.

    ``fn`` returns a dict mapping each new field to a list with one value per
    row, so NumPy work can run over all the batch's series at once.
    """
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name not in consumed]
    schema = StructType(kept + new_fields)
    kept_names = [f.name for f in kept]
    new_names = [f.name for f in new_fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({c: [] for c in kept_names + new_names})
                continue
            pdf = pdf.reset_index(drop=True)
            results = fn(pdf)
            out = pdf[kept_names]
            for name in new_names:
                out[name] = results[name]
            yield out

    return df.mapInPandas(run, schema)
