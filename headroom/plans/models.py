"""Jobs over the registry of fitted models (``forecast_models``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom import SERIES_KEYS
from headroom.operators import arima, lstm, models as registry, rollup
from headroom.operators.arrays import series_arrays
from headroom.operators.evaluate import breach_of_forecast_array, error_metrics
from headroom.plans.rollups import telemetry
from headroom.session import new_output, written
from headroom.sources.tables import read_table

K = list(SERIES_KEYS)


def forecast_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_models")


def usable_arima_models(models: DataFrame) -> DataFrame:
    """ARIMA models with all coefficients."""
    return models.where((F.col("kind") == "arima") & F.col("c").isNotNull()
                        & F.col("phi").isNotNull() & F.col("theta").isNotNull())


def score_arima_models(models: DataFrame, tel: DataFrame) -> DataFrame:
    """In-sample fits then 20 forecasts of every ARIMA model with all coefficients."""
    arrays = series_arrays(rollup.daily_values_by_base(tel), K + ["base"])
    return arima.score_models(usable_arima_models(models), arrays)


def run_arima_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Registered ARIMA models scored: fitted values over each history, then 20 forecasts."""
    return score_arima_models(forecast_models(spark, root), telemetry(spark, root))


def run_capacity_breach(spark: SparkSession, root: str) -> DataFrame:
    """Per registered ARIMA model: does its 20-day forecast exceed the series' capacity."""
    daily = rollup.daily_values_by_base_with_capacity(telemetry(spark, root))
    arrays = series_arrays(daily, K + ["base"], carry_max=("capacity",))
    forecasts = arima.forecast_models(usable_arima_models(forecast_models(spark, root)), arrays)
    return breach_of_forecast_array(forecasts).select(
        "model_id", "capacity", "will_breach", "first_breach_date", "headroom")


def _daily_by_base(spark: SparkSession, root: str) -> DataFrame:
    return rollup.daily_values_by_base(telemetry(spark, root))


def run_lstm_model_predict(spark: SparkSession, root: str) -> DataFrame:
    """Registered LSTM models scored on the train and back-test samples of their window."""
    return lstm.model_predictions(forecast_models(spark, root), _daily_by_base(spark, root))


def run_lstm_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """20-day recursive forecast of every registered LSTM model."""
    return lstm.model_forecast(forecast_models(spark, root), _daily_by_base(spark, root))


def run_lstm_model_replay_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Replay forecast of every registered LSTM model: the window's first points re-scored as future days."""
    return lstm.model_replay_forecast(forecast_models(spark, root), _daily_by_base(spark, root))


def run_forecast_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: actuals, fits and forecast of every registered LSTM model by date."""
    return lstm.forecast_timeline(forecast_models(spark, root), _daily_by_base(spark, root))


def run_backtest_error(spark: SparkSession, root: str) -> DataFrame:
    """MSE and RMSE of every registered LSTM model per segment."""
    pred = lstm.model_predictions(forecast_models(spark, root), _daily_by_base(spark, root))
    return error_metrics(pred, ["model_id", "segment"])


def run_current_models(spark: SparkSession, root: str) -> DataFrame:
    """Each series' latest registered model of each kind and base."""
    return registry.current_models(forecast_models(spark, root))


CURRENT_MODELS_SQL = """
SELECT phub, cmts, macdomain, kind, base, model_id, fitted_at
FROM forecast_models
QUALIFY row_number() OVER (PARTITION BY phub, cmts, macdomain, kind, base
                           ORDER BY fitted_at DESC, model_id DESC) = 1
"""


def run_arima_model_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refit unusable and outdated ARIMA models; the registry with the accepted ones is written as a new table."""
    models = forecast_models(spark, root)
    refitted = written(registry.refit_models(models, _daily_by_base(spark, root)), "refitted-models")
    registry.register_models(models, refitted).write.parquet(out_dir or new_output(spark, "forecast-models"))
    return refitted


def run_model_validation(spark: SparkSession, root: str) -> DataFrame:
    """Usability checks of every registered model and whether its series has data."""
    return registry.model_validation(forecast_models(spark, root), telemetry(spark, root))


MODEL_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT phub, cmts, macdomain FROM telemetry
           WHERE traffic IS NOT NULL AND NOT isnan(traffic))
SELECT m.model_id, m.kind,
  CASE WHEN m.kind = 'arima' THEN
         CASE WHEN m.c IS NULL OR m.phi IS NULL OR m.theta IS NULL THEN 'missing_coefficient'
              WHEN abs(m.phi) >= 1 THEN 'nonstationary' ELSE 'ok' END
       WHEN m.kind = 'lstm' THEN
         CASE WHEN m.weights IS NULL OR len(m.weights) <> 36
                   OR len(list_filter(m.weights, lambda x: x IS NULL OR NOT isfinite(x))) > 0 THEN 'bad_weights'
              WHEN m.lo IS NULL OR m.hi IS NULL OR m.hi < m.lo THEN 'bad_scale' ELSE 'ok' END
       ELSE 'unknown_kind' END AS status,
  d.phub IS NOT NULL AS has_data
FROM forecast_models m LEFT JOIN d USING (phub, cmts, macdomain)
"""
