"""Every job that has a SQL statement of its result matches it on the sf0.01 and odd tables."""

import os

import pytest

from headroom.plans import arima_sql, forecast, ingest, models, models_sql, planning, quality, rollups, series_jobs
from tests.oracle import assert_same

CHECKED = [
    (rollups, "daily_peak"), (rollups, "daily_average"), (rollups, "series_capacity"),
    (rollups, "last_observed_day"), (rollups, "daily_utilization"), (rollups, "raw_series"),
    (rollups, "series_extract"), (rollups, "daily_rollup"),
    (series_jobs, "series_positions"), (series_jobs, "trimmed_series"), (series_jobs, "recent_history"),
    (series_jobs, "scaled_series"), (series_jobs, "train_backtest_split"), (series_jobs, "lag_samples"),
    (series_jobs, "series_extremes"), (series_jobs, "future_dates"), (series_jobs, "trend_span"),
    (series_jobs, "trend_ramp"), (series_jobs, "trend_ramp_calendar"),
    (models, "current_models"), (models, "model_validation"),
    (ingest, "telemetry_scan"), (ingest, "telemetry_line_errors"), (ingest, "telemetry_csv_ingest"),
    (ingest, "csv_daily_peak"), (ingest, "series_export_load"), (ingest, "export_line_errors"),
    (quality, "series_coverage"), (quality, "series_gaps"), (quality, "telemetry_duplicates"), (quality, "traffic_spike_days"),
    (quality, "late_sample_report"), (quality, "series_cbu_conflicts"),
    (quality, "telemetry_quality_report"), (quality, "capacity_changes"),
]


SCORED = ["lstm_model_predict", "lstm_model_forecast", "lstm_model_replay_forecast", "backtest_error",
          "forecast_timeline", "arima_model_forecast", "capacity_breach"]


FITTED = ["arima_fit", "arima_capacity_forecast", "arima_average_capacity_forecast",
          "arima_trend_capacity_forecast", "arima_backtest_error", "capacity_breach_report",
          "hub_breach_summary", "top_at_risk_series"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FITTED)
def test_arima_jobs_match_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(forecast, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(arima_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SCORED)
def test_model_scoring_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(models, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(models_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_matches_sql(spark, module, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, f"run_{name}")(spark, root)
    assert_same(df, root, getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_inputs_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(forecast.run_lstm_input_export(spark, root), root, series_jobs.LSTM_INPUT_EXPORT_SQL)
    assert_same(forecast.run_lstm_trend_input_export(spark, root), root, series_jobs.LSTM_TREND_INPUT_EXPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_planning_views_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(planning.run_utilization_forecast(spark, root), root, arima_sql.UTILIZATION_FORECAST_SQL)
    assert_same(planning.run_upgrade_effect(spark, root), root, planning.UPGRADE_EFFECT_SQL)
    assert_same(planning.run_series_headroom_trend(spark, root), root, planning.SERIES_HEADROOM_TREND_SQL)
