"""The model registry: pick current models and validate registered parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.functions.lstm_net import N_WEIGHTS
from headroom.operators.arima import fit_arrays
from headroom.operators.arrays import series_arrays
from headroom.sources.telemetry import has_traffic

K = list(SERIES_KEYS)


def current_models(models: DataFrame) -> DataFrame:
    """Latest model per series, kind and base (ties to the larger ``model_id``).

    An aggregation rather than a window: a series with very many models is
    pre-aggregated inside each task.
    """
    latest = models.groupBy(*K, "kind", "base").agg(F.max(F.struct("fitted_at", "model_id")).alias("m"))
    return latest.select(*K, "kind", "base", F.col("m.model_id").alias("model_id"),
                         F.col("m.fitted_at").alias("fitted_at"))


def _finite(x):
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def validation_status():
    """The first failing check of a registered model, else ``'ok'``."""
    w = F.col("weights")
    bad_weights = (w.isNull() | (F.size(w) != N_WEIGHTS)
                   | F.exists(w, lambda x: ~_finite(x)))
    bad_scale = F.col("lo").isNull() | F.col("hi").isNull() | (F.col("hi") < F.col("lo"))
    return (F.when(F.col("kind") == "arima",
                   F.when(F.col("c").isNull() | F.col("phi").isNull() | F.col("theta").isNull(),
                          F.lit("missing_coefficient"))
                   .when(F.abs("phi") >= 1, F.lit("nonstationary"))
                   .otherwise(F.lit("ok")))
            .when(F.col("kind") == "lstm",
                  F.when(bad_weights, F.lit("bad_weights"))
                  .when(bad_scale, F.lit("bad_scale"))
                  .otherwise(F.lit("ok")))
            .otherwise(F.lit("unknown_kind")))


def model_validation(models: DataFrame, telemetry: DataFrame) -> DataFrame:
    """``model_id, kind, status, has_data`` for every registered model.

    ``has_data`` tells whether the model's exact series has a sample with
    traffic; the series with data are reduced to distinct keys before the join.
    """
    with_data = telemetry.where(has_traffic()).select(*K).distinct().withColumn("has_data", F.lit(True))
    return (models.join(with_data, K, "left")
            .select("model_id", "kind", validation_status().alias("status"),
                    F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data")))


def replacement_reason(last_day: Column) -> Column:
    """Why an ARIMA model should be refitted, given its series' last day with data; null if it needn't be."""
    finite = _finite(F.col("c")) & _finite(F.col("phi")) & _finite(F.col("theta"))
    return (F.when(~finite, "missing_coefficient")
            .when(F.abs("phi") >= 1, "nonstationary")
            .when(last_day > F.to_date("fitted_at"), "outdated"))


def refit_models(models: DataFrame, daily_by_base: DataFrame) -> DataFrame:
    """Refit every series and base whose current ARIMA model is unusable or older than its data.

    ``K, base, old_model_id, reason, c, phi, theta, n_obs, status, accepted``; a
    new model is accepted if it is stationary.  Series without data are left out.
    """
    arima_models = models.where(F.col("kind") == "arima")
    current = current_models(arima_models).select("model_id").join(
        arima_models.select("model_id", *K, "base", "c", "phi", "theta", "fitted_at"), "model_id")
    series = series_arrays(daily_by_base, K + ["base"])
    due = series.join(current, K + ["base"]).withColumn("reason", replacement_reason(F.col("last_day"))).where(
        F.col("reason").isNotNull()).select(*K, "base", F.col("model_id").alias("old_model_id"), "reason", "values", "n_obs")
    return fit_arrays(due, horizon=0).select(
        *K, "base", "old_model_id", "reason", "c", "phi", "theta", "n_obs", "status", (F.abs("phi") < 1).alias("accepted"))


def register_models(models: DataFrame, refitted: DataFrame) -> DataFrame:
    """The registry with all its models and the accepted ones of :func:`refit_models` under new ids.

    New ids follow the largest one; ``refitted`` must be a stored table, so that a
    task that runs again gives the same ids.
    """
    top = models.agg(F.max("model_id")).first()[0] or 0
    new = refitted.where("accepted").withColumn("row", F.monotonically_increasing_id())
    values = {"model_id": F.col("row") + top + 1, "kind": F.lit("arima"), "fitted_at": F.localtimestamp()}
    known = {*K, "base", "c", "phi", "theta", "n_obs"}
    columns = [(values.get(f.name, F.col(f.name) if f.name in known else F.lit(None))).cast(f.dataType).alias(f.name)
               for f in models.schema.fields]
    return models.union(new.select(*columns))
