"""DataFrame operators: rollups, per-series windows, trend ramps, models, quality checks."""
