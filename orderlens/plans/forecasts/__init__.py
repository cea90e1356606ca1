"""Monthly series, backtests and forecasts."""
