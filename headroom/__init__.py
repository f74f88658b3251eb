"""headroom: capacity forecasting for network telemetry on Spark.

Raw traffic telemetry is rolled up to daily per-series values, turned into
model inputs (windows, scaled values, lag samples, synthetic trend ramps),
fitted with ARIMA(1,0,1) or a small LSTM per series, and reported as dated
forecasts, back-test errors and capacity-breach dates.  Every operator works on
all series at once and is a plain ``DataFrame -> DataFrame`` function.
"""

SERIES_KEYS = ("phub", "cmts", "macdomain")

__all__ = ["SERIES_KEYS"]
